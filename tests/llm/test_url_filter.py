"""Test URL parsing, rule precedence, and the templates learned from a synthetic crawl."""

import pytest

from storelens.llm.queries import URL_RULES
from storelens.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from storelens.runtime import staging
from storelens.sources.tables import create_small_dataframe
from tests.llm.corpora import sort_rows, with_conflicting_columns


def pages(spark, rows):
    return create_small_dataframe(spark, list(rows), "url string, is_bad boolean")


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    long_path = "/a" * 20_000
    expected = [
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        (
            "http://Example.COM/en/x?to=http://b/#c",
            "example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?/en/", "example.com", "", None, ALLOW),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, ALLOW),
        ("://NET/fr/\né#x", "net", "/fr/\né", "net/fr/", BLOCK),
        ("x://É.tie/", "É.tie", "/", "tie/", BLOCK),
        (f"x://long.example{long_path}", "long.example", long_path, None, ALLOW),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [(url, None) for url, *_ in expected])
    )
    result = filter_urls(pages_df, [*URL_RULES, Rule(ALLOW, "tie"), Rule(BLOCK, "tie")])
    assert sort_rows(
        result.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(expected)


@pytest.mark.parametrize("broadcast_limit", [staging.MAX_BROADCAST_ROWS, 0])
def test_merges_similar_branches_and_blocks_bad_page_templates(
    spark, monkeypatch, capsys, broadcast_limit
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", broadcast_limit)
    sections = {"news": False, "sport": False, "deals": True, "prizes": True}
    rows = [
        (f"http://a.example/{name}/{n}.html", is_bad)
        for name, is_bad in sections.items()
        for n in range(30)
    ]
    rows += [
        (f"http://a.example/tag/{first}{second}/feed", True)
        for first in "klmnop"
        for second in "rstuv"
    ]
    unlabelled = {
        "http://a.example/sport/777.html": ("/{news,...}/{n}.html", ALLOW),
        "http://a.example/prizes/777.html": ("/{deals,...}/*", BLOCK),
        "http://a.example/tag/unseen/feed": ("/{deals,...}/*/feed", BLOCK),
        "http://a.example/deals/778.html": ("/{deals,...}/*", ALLOW),
        "http://b.example/prizes/777.html": ("/*/*", ALLOW),
    }
    rules = [Rule(ALLOW, "a.example", "/deals/778")]
    result = filter_urls(
        pages(spark, rows + [(url, None) for url in unlabelled]), rules
    )
    assert {
        row.url: (row.template, row.verdict)
        for row in result.filter("is_bad IS NULL").collect()
    } == unlabelled
    result.explain()
    assert "Python" not in capsys.readouterr().out


def test_distinguishes_sections_at_any_path_depth(spark):
    roots = ["http://a.example/a/b/c/d/e", "http://b.example" + "/a" * 2000]
    rows = [
        (f"{root}/{name}/{n}", name == "spam")
        for root in roots
        for name in ("spam", "news")
        for n in range(30)
    ]
    result = filter_urls(pages(spark, rows))
    assert sort_rows(result.select("url", "verdict")) == sort_rows(
        (url, BLOCK if is_bad else ALLOW) for url, is_bad in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(pages(spark, []), URL_RULES).collect() == []
