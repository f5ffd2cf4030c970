"""Tests for URL filtering: rules take precedence, and path templates propagate labels to similar pages. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from clickloom.llm import url_filter
from clickloom.llm.url_filter import ALLOW, BLOCK, Rule
from tests.llm.corpus import assert_native_plan, collect_by_id, with_conflicting_columns
from tests.support import to_multiset, create_df

PAGE_SCHEMA = "url string, is_bad boolean"


def test_templates_generalise_merge_and_block(spark, either_plan):
    def make_pages(pattern, count, bad_count):
        return [
            (f"https://shop.test{pattern.format(n)}", n < bad_count)
            for n in range(count)
        ]

    names = [first + second for first in "ghijkl" for second in "uvwxyz"]
    labelled_pages = [
        *make_pages("/news/{}.html", 60, bad_count=3),
        *make_pages("/blog/{}.html", 60, bad_count=4),
        *make_pages("/help/{}.html", 60, bad_count=2),
        *make_pages("/tag/{}.html", 40, bad_count=39),
        *(
            (f"https://forum.test/{name}/{page}", page == "ads")
            for name in names
            for page in ("ads", "posts", "about")
        ),
        ("https://tiny.test/1", True),
    ]
    expected = {
        "https://shop.test/tag/777.html?page=2": ("/tag/{n}.html", BLOCK),
        "https://shop.test/news/777.html": ("/*/{n}.html", ALLOW),
        "https://shop.test/blog/777.html": ("/*/{n}.html", ALLOW),
        "https://other.test/tag/777.html": ("/*/*", ALLOW),
        "https://forum.test/newcomer/ads": ("/*/ads", BLOCK),
        "https://forum.test/newcomer/posts": ("/*/*", ALLOW),
        "https://tiny.test/2": ("/*", ALLOW),
    }
    classified_df = url_filter.judge(
        create_df(
            spark, PAGE_SCHEMA, labelled_pages + [(url, None) for url in expected]
        ),
        col("is_bad"),
    )
    rows_by_url = collect_by_id(
        classified_df.select("url", "template", "verdict", "purity")
    )
    assert {url: rows_by_url[url][1:3] for url in expected} == expected
    prior = sum(is_bad for _, is_bad in labelled_pages) / len(labelled_pages)
    assert rows_by_url["https://shop.test/news/777.html"].purity == pytest.approx(
        (9 + 2 * prior) / (180 + 2)
    )
    assert rows_by_url["https://other.test/tag/777.html"].purity is None
    assert_native_plan(classified_df)


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark):
    rules = [
        Rule(BLOCK, "net", "/"),
        Rule(ALLOW, "example.net", "/en/"),
        Rule(ALLOW, "b.test", "/"),
        Rule(BLOCK, "test", "/x/"),
    ]
    deep_path = "/a" * 1500
    expected = [
        (
            "http://WWW.Example.NET/en/A?q=/x#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?to=http://b.test/", "example.net", "", None, ALLOW),
        ("http://planet/", "planet", "/", None, ALLOW),
        ("http://b.test/x/", "b.test", "/x/", "test/x/", BLOCK),
        ("http://É.org:80/a\nb#c", "É.org:80", "/a\nb", None, ALLOW),
        (f"://h{deep_path}", "h", deep_path, None, ALLOW),
        *((url, "", "", None, ALLOW) for url in (None, None, "", "example.net/en/")),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, [(row[0], None) for row in expected]),
        "Host",
        "verdict",
        "key",
    )
    classified_df = url_filter.judge(pages_df, col("is_bad"), rules)
    assert to_multiset(
        classified_df, "url", "host", "path", "rule", "verdict", "key"
    ) == to_multiset([(*row, "mine") for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert (
        url_filter.judge(create_df(spark, PAGE_SCHEMA, []), col("is_bad")).collect()
        == []
    )
