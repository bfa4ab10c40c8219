"""Tests for URL rules and the path template tree. All URLs are fictitious."""

import pytest

from tablewarden.frames import create_local_dataframe
from tablewarden.llm.jobs import URL_RULES
from tablewarden.llm.url_filter import ALLOW, TreeConfig, UrlRule, filter_urls
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, is_bad boolean"


def pages(spark, rows):
    return create_local_dataframe(
        spark, [(n, *row) for n, row in enumerate(rows)], PAGES_SCHEMA
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://Example.COM/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "x://a.www.example.com/en/?q": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/#/en/": ("example.com", "/EN/", "com/", ALLOW),
        "http://net/es/x://y": ("net", "/es/x://y", "net/es/", "block"),
        "http://Ä.net:80/es/": ("Ä.net:80", "/es/", None, ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    result = filter_urls(pages(spark, [(url, None) for url in expected]), URL_RULES)
    assert_rows_equal(
        result.drop("template", "purity"),
        [(n, *row) for n, row in enumerate(expected.values())],
    )


@pytest.fixture(scope="module")
def learned(spark):
    def make_slug(number):
        return "".join("ghijklmnop"[int(digit)] for digit in str(number))

    rows = [
        *((f"http://a.test/news/{n}.html", n % 10 == 0) for n in range(60)),
        *((f"http://a.test/blog/{n}.html", n % 9 == 0) for n in range(60)),
        *((f"http://a.test/wiki/{n}.html", n % 11 == 0) for n in range(60)),
        *((f"http://a.test/tag/{make_slug(n)}", n % 10 > 0) for n in range(30)),
        *((f"http://b.test/tag/{make_slug(n)}", False) for n in range(30)),
        ("http://a.test/tag/unseen", None),
        ("http://a.test/tag/excused", None),
        ("http://a.test/blog/777.html", None),
        ("http://b.test/tag/unseen", None),
        ("http://c.test/0123456789abcdef0123", True),
        *(
            (f"http://c.test/{n}23e4567-e89b-12d3-a456-426614174000", None)
            for n in range(4)
        ),
    ]
    result = filter_urls(pages(spark, rows), [UrlRule(ALLOW, "a.test", "/tag/excused")])
    return {row.host + row.path: row for row in result.collect()}


def test_bad_template_blocks_unlabelled_pages_on_same_host_only(learned):
    assert learned["a.test/tag/unseen"][-3:-1] == ("block", "/tag/*")
    assert learned["b.test/tag/unseen"][-3:-1] == (ALLOW, "/tag/*")
    assert learned["a.test/tag/excused"].verdict == ALLOW


def test_similar_branches_share_template_and_smoothed_purity(learned):
    merged = {
        learned[f"a.test/{branch}/7.html"][-3:] for branch in ("news", "blog", "wiki")
    }
    ((verdict, template, purity),) = merged | {learned["a.test/blog/777.html"][-3:]}
    host_purity = (164 + 10 * 194 / 241) / 220
    branch_purity = (161 + 10 * host_purity) / 190
    assert (verdict, template) == (ALLOW, "/{alike}/{n}.html")
    assert purity == pytest.approx((161 + 10 * branch_purity) / 190)


def test_bad_and_rare_branches_merge_separately_from_good_branches(spark):
    rows = [
        (f"a://h/{name}/{n}", False) for name in ("news", "blog") for n in range(60)
    ]
    rows += [(f"a://h/{name}/{n}", True) for name in ("ads", "bets") for n in range(12)]
    rows += [(f"a://h/{letter}/1", True) for letter in "ghijklmnopqr"]
    assert_rows_equal(
        filter_urls(pages(spark, rows)).groupBy("template", "verdict").count(),
        [("/{better}/{n}", ALLOW, 120), ("/{worse}/{n}", "block", 36)],
    )


def test_single_bad_label_does_not_block_template(learned):
    assert learned["c.test/0123456789abcdef0123"][-3:-1] == (ALLOW, "/{id}")


def test_edge_case_rows(spark):
    deep_path = "/x" * 20_000
    rows = [(None, None, None), (1, "", True), *[(2, f"a://h{deep_path}", False)] * 2]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, PAGES_SCHEMA)
    )
    assert_rows_equal(
        filter_urls(pages_df, tree=TreeConfig(levels=2)).select(
            "page_id", "template", "verdict"
        ),
        [(None, "", ALLOW), (1, "", ALLOW), (2, "/*/*", ALLOW), (2, "/*/*", ALLOW)],
    )


def test_empty_input(spark):
    assert filter_urls(pages(spark, []), URL_RULES).collect() == []
