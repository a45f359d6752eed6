"""Test repeated-substring removal and its index against brute-force sliding-window counts."""

import os
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storelens.llm.repeats import remove_repeats
from storelens.llm.run_index import RunLengthIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def brute_force(rows, min_bytes):
    """Yield the document ID, size in bytes, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + min_bytes]
        for text in texts
        for pos in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - min_bytes + 1):
            if window_counts[text[pos : pos + min_bytes]] > 1:
                removal_mask[pos : pos + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def normalize_result(result):
    rows = result.select("doc_id", "n_bytes", "removed_spans", "kept_bytes").collect()
    return sort_rows(
        (doc_id, size, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, size, spans, kept_bytes in rows
    )


@settings(deadline=None)
@given(st.lists(st.text("ab\0", max_size=24).map(str.encode), min_size=1, max_size=5))
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(texts):
    index = RunLengthIndex(texts)
    suffixes = {
        start + pos: text[pos:]
        for start, text in zip(index.starts, texts)
        for pos in range(len(text))
    }
    statistics = index.matching_statistics()
    for pos, suffix in suffixes.items():
        lcp_lengths = [
            len(os.path.commonprefix([suffix, other]))
            for other_pos, other in suffixes.items()
            if other_pos != pos
        ]
        assert statistics[pos] == max(lcp_lengths, default=0)


def test_duplicate_texts_add_few_index_runs():
    text = generate_text(1, 300).encode()
    assert RunLengthIndex([text] * 20).n_runs <= RunLengthIndex([text]).n_runs + 20


def test_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 30)
    long_text = generate_text(2, 15_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[30_000:33_000],
        replace_random_words(long_text[:3000], 3, 20),
        "a" * 500,
        "xyz" * 13 + "x",
        f"{generate_text(4, 20)} {passage} {generate_text(5, 20)} {passage}",
        "<" + "0123456789" * 2 + "ABCDEFGHIJKLMNOPQRST>",
        "(" + "0123456789" * 2 + "ABCDEFGHIJKLMNOPQRST)",
        "[" + "0123456789" * 2 + "ABCDEFGHIJKLMNOPQRS]",
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (90, generate_text(6, 40)),
        (90, generate_text(6, 40)),
        (90, generate_text(7, 40)),
    ]
    result = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), min_bytes=40
    )
    assert normalize_result(result) == sort_rows(brute_force(rows, 40))
    assert result.columns.count("kept_text") == 1 and result.first()["spans"] == "extra"


def test_removal_is_exact_when_frequent_passage_exceeds_index_size(
    spark, many_partitions
):
    common = generate_text(1, 40)
    below_threshold = generate_text(2, 40)[:58]
    rows = [
        (
            n,
            f"{generate_text(n, 9)}{common}{generate_text(-n, 9)} {n}{below_threshold}{n * 7919}",
        )
        for n in range(10, 160)
    ]
    result = remove_repeats(documents(spark, rows), min_bytes=64, index_bytes=600)
    assert normalize_result(result) == sort_rows(brute_force(rows, 64))


def test_kept_text_has_no_partial_utf8_characters(spark):
    # The two accented letters share their first UTF-8 byte, so the repeat ends mid-character.
    rows = [(1, "one 0123456789abcdefghijé end"), (2, "two-0123456789abcdefghijè stop")]
    result = remove_repeats(documents(spark, rows), min_bytes=16)
    assert sort_rows(result.select("doc_id", "kept_text")) == [
        (1, "one  end"),
        (2, "two- stop"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_rejects_min_bytes_below_anchor_length(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(documents(spark, []), min_bytes=4)


def test_decoding_drops_only_characters_split_by_removal(spark):
    # These synthetic texts already contain replacement characters, at their ends and next to the removed span.
    marker = "\N{REPLACEMENT CHARACTER}"
    passage = generate_text(1, 20)
    rows = [
        (1, f"{marker}one{marker}é{passage}🙂{marker}two{marker}"),
        (2, f"{marker}six©{passage}🙃ten"),
    ]
    result = remove_repeats(documents(spark, rows), 50).select("doc_id", "kept_text")
    assert sort_rows(result) == [
        (1, f"{marker}one{marker}{marker}two{marker}"),
        (2, f"{marker}sixten"),
    ]


@pytest.mark.parametrize("report_bytes", [24, 64])
def test_reporting_shorter_repeats_removes_the_same_bytes(
    spark, many_partitions, report_bytes
):
    long_text = generate_text(1, 15_000)
    common = generate_text(2, 40)
    covered_text = generate_text(3, 40)[:90]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{generate_text(4, 30)} {long_text[5_000:45_000]}",
        replace_random_words(long_text[:3000], 5, 60),
        "a" * 64,
        "b" * 65,
        # Two overlapping repeats cover this entire text, but neither reaches min_bytes.
        *(covered_text, covered_text[:50], covered_text[40:]),
        *(
            f"{delimiter}{generate_text(size, 40).replace('é', 'e')[:size]}{delimiter}"
            for size in (23, 24, 63, 64)
            for delimiter in "<>"
        ),
        *(f"{generate_text(n, 9)}{common[n % 7 :]}{n * 7919}" for n in range(100, 140)),
    ]
    rows = [
        *enumerate(texts),
        (None, common),
        (90, generate_text(6, 40)),
        (90, generate_text(6, 40)),
        (90, generate_text(7, 40)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = remove_repeats(
        docs, min_bytes=64, index_bytes=600, report_bytes=report_bytes
    )
    assert normalize_result(result) == sort_rows(brute_force(rows, 64))
    reported = [
        (row.doc_id, list(map(tuple, row.repeated_spans))) for row in result.collect()
    ]
    assert sort_rows(reported) == sort_rows(
        (doc_id, spans) for doc_id, _, spans, _ in brute_force(rows, report_bytes)
    )


def test_corpus_without_repeats_reports_no_spans(spark):
    result = remove_repeats(
        documents(spark, [(1, generate_text(1, 200)), (2, None)]), report_bytes=200
    )
    assert sort_rows(result.select("doc_id", "removed_spans", "repeated_spans")) == [
        (1, [], []),
        (2, [], []),
    ]


def test_rejects_report_bytes_above_min_bytes(spark):
    with pytest.raises(ValueError, match="report_bytes"):
        remove_repeats(documents(spark, []), min_bytes=40, report_bytes=41)
