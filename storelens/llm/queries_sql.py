"""Brute-force DuckDB reference SQL for the exact corpus queries. Assumes `doc_id` is unique."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

DOCUMENT_QUALITY = f"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
    FROM (FROM windows QUALIFY count(shingle) OVER (PARTITION BY doc_id, shingle) > 1)
), measured AS (
    SELECT doc_id, source, len(words) AS n_words,
        length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(DISTINCT covered) FROM repeated WHERE repeated.doc_id = texts.doc_id) AS n_repeat_words
    FROM texts
), ruled AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 10 * word_chars OR 100 * n_dup_lines > 3 * n_words AS any_failed
    FROM measured
), hosts AS (
    SELECT source, count(*)::DOUBLE AS n_docs, count_if(any_failed)::DOUBLE AS n_failed
    FROM ruled WHERE source IS NOT NULL GROUP BY source
), moments AS (
    SELECT sum(n_failed) / sum(n_docs) AS mean_rate, sum(n_failed * n_failed / n_docs) AS explained,
        (explained - sum(n_failed) * mean_rate) / nullif(count(*) - 1, 0) AS between_hosts,
        (sum(n_failed) - explained) / nullif(sum(n_docs) - count(*), 0) AS within_hosts,
        (sum(n_docs) - sum(n_docs * n_docs) / sum(n_docs)) / nullif(count(*) - 1, 0) AS typical_size
    FROM hosts
), verdicts AS (
    SELECT source,
        CASE WHEN between_hosts > within_hosts
            THEN least(greatest(typical_size * within_hosts / (between_hosts - within_hosts), 2), 1000)
            ELSE 1000 END AS strength,
        (n_failed + mean_rate * strength) / (n_docs + strength) AS rate,
        rate - 2 * sqrt(rate * (1 - rate) / (n_docs + strength + 1)) > greatest(0.5, mean_rate) AS rejected
    FROM hosts, moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND rejected IS NOT TRUE AS kept, rate AS host_failure_rate, rejected IS TRUE AS host_rejected
FROM ruled LEFT JOIN verdicts USING (source)
"""

NEAR_DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body,
        regexp_extract_all(body, {_WORD_PATTERN}) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word, 3) OVER text IS NOT NULL
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, two.doc_id AS other_id, count(*) AS n_shared
    FROM shingles AS one JOIN shingles AS two ON one.shingle = two.shingle AND one.doc_id <> two.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes AS one ON one.doc_id = shared.doc_id JOIN sizes AS two ON two.doc_id = other_id
    WHERE 100 * n_shared >= 85 * (one.n_shingles + two.n_shingles - n_shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
