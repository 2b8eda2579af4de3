"""Tests for URL rules and path templates. All URLs are synthetic."""

from __future__ import annotations

import pytest

from chartlake.llm import queries
from chartlake.llm.urls import Rule, filter_urls
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, bad boolean"


def test_applies_longest_rule_matching_host_or_parent_domain(frame):
    expected = {
        "http://WWW.Example.ORG/es/1?a#b": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://com/de/x://org/": ("com", "/de/x://org/", "com/de/", "block"),
        "x://É.com/fr/\n#": ("É.com", "/fr/\n", "com/fr/", "allow"),
        "x://telecom/de/": ("telecom", "/de/", None, "allow"),
        "x://deep" + "/a" * 50_000: ("deep", "/a" * 50_000, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = frame(
        PAGE_SCHEMA, [(page_id, url, None) for page_id, url in enumerate(expected)]
    )
    actual = collect_sorted_rows(filter_urls(pages_df, queries.URL_RULES))
    assert [row[1:5] for row in actual] == list(expected.values())


def test_templates_propagate_labels_to_unlabelled_pages(frame):
    rows = []
    for n in range(40):
        rows += [
            (f"x://a/{section}/{n}", n % 20 == 0)
            for section in ("news", "sport", "arts")
        ]
        rows += [(f"x://a/tag/{chr(0x4E00 + n)}/list", n % 20 > 0)]
        rows += [(f"x://b/{language}/ads/{n}.html", True) for language in ("en", "fr")]
        rows += [
            (f"x://b/{language}/docs/{n**9:032x}", False) for language in ("en", "fr")
        ]
    rows += [("x://c/once", True)] + [("x://b/about", None)] * 5
    expected = {
        "x://a/tag/unseen/list": ("/tag/*/list", "block"),
        "x://a/tag/pardoned/list": ("/tag/*/list", "allow"),
        "x://a/news/777": ("/news/{n}", "allow"),
        "x://b/fr/ads/777.html": ("/*/ads/{n}.html", "block"),
        "x://b/de/ads/777.html": ("/*/ads/{n}.html", "block"),
        f"x://b/de/docs/{'c0ffee' * 4}": ("/*/docs/{id}", "allow"),
        "x://b/about": ("/about", "allow"),
        "x://c/other": ("/*", "allow"),
    }
    unlabelled = [(page_id, url, None) for page_id, url in enumerate(expected)]
    pages_df = frame(PAGE_SCHEMA, [(None, *row) for row in rows] + unlabelled)
    verdicts_df = filter_urls(pages_df, [Rule("allow", "a", "/tag/pardoned")]).dropna(
        subset=["page_id"]
    )
    actual = collect_sorted_rows(verdicts_df, "page_id", "template", "verdict")
    assert [row[1:] for row in actual] == list(expected.values())


@pytest.mark.parametrize("depth", [5, 2_000])
def test_subpaths_under_deep_wildcard_get_separate_verdicts(frame, depth):
    prefix = "/a" * depth
    rows = [
        (None, f"x://h{prefix}/{chr(0x4E00 + n)}/{section}", section == "ads")
        for n in range(40)
        for section in ("ads", "docs")
    ]
    suffixes = ["ads", "docs", "rare/and/deeper"]
    unlabelled = [
        (page_id, f"x://h{prefix}/unseen/{suffix}", None)
        for page_id, suffix in enumerate(suffixes)
    ]
    verdicts_df = filter_urls(frame(PAGE_SCHEMA, rows + unlabelled)).dropna(
        subset=["page_id"]
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "template", "verdict") == [
        (0, f"{prefix}/*/ads", "block"),
        (1, f"{prefix}/*/docs", "allow"),
        (2, f"{prefix}/*/*/*/*", "allow"),
    ]


def test_handles_duplicate_rows_extra_columns_and_empty_input(frame):
    pages_df = frame(PAGE_SCHEMA, [(1, "x://a/b", False)] * 2).selectExpr(
        "*", "1 AS host", "2 AS shape"
    )
    assert (
        collect_sorted_rows(filter_urls(pages_df), "host", "verdict")
        == [("a", "allow")] * 2
    )
    assert collect_sorted_rows(filter_urls(pages_df.limit(0))) == []


def test_every_sample_page_gets_a_verdict(spark, sample_delivery):
    verdicts = queries.url_verdicts(spark, sample_delivery).toArrow()
    pages_df = queries.read_table(spark, sample_delivery, "pages")
    assert collect_sorted_rows(verdicts, "page_id") == collect_sorted_rows(
        pages_df, "page_id"
    )
    assert set(verdicts["verdict"].to_pylist()) == {"allow", "block"}
    assert all(0 < share < 1 for share in verdicts["bad_share"].to_pylist())
