"""Tests for URL classification. All URLs and labels are synthetic."""

import pytest

from rotorwatch.llm.url_filters import UrlRule, TreeSettings, classify_urls
from rotorwatch.session import create_small_dataframe
from tests.llm.support import with_colliding_columns
from tests.support import rows

PAGES = "page_id long, url string"
LABELS = "url string, bad boolean"


def test_templates_generalise_to_unlabelled_urls(cluster):
    shops = ("http://shop.test/en", "http://shop.test/de")
    labels = [(f"{shop}/item/{n}", False) for shop in shops for n in range(30)]
    labels += [(f"{shop}/ads/{n}", True) for shop in shops for n in range(6)]
    labels += [(f"http://shop.test/tag/{'x' * n}", n != 1) for n in range(1, 9)]
    labels += [(f"http://spam.test/a/{n}", True) for n in range(20)]
    labels += [("http://tiny.test/post/1", True), ("http://shop.test/en/item/1", None)]
    expected = {
        "http://shop.test/en/item/999": ("allow", "/*/item/{n}"),
        "http://shop.test/fr/ads/77?x=1": ("block", "/*/ads/{n}"),
        "http://shop.test/tag/never-seen": ("block", "/tag/*"),
        "http://other.test/en/ads/3": ("allow", "/*/*/*"),
        "http://spam.test/elsewhere": ("block", "/*"),
        "http://tiny.test/post/2": ("allow", "/*/*"),
    }
    pages_df = create_small_dataframe(cluster, list(enumerate(expected)), PAGES)
    classified_df = classify_urls(
        pages_df, create_small_dataframe(cluster, labels, LABELS)
    )
    actual = rows(classified_df, "page_id", "verdict", "template", "purity")
    assert [row[1:3] for row in actual] == list(expected.values())
    assert actual[-1][3] == pytest.approx((1 + 2 * 0.1) / (1 + 2))


def test_longest_matching_rule_overrides_tree_including_edge_cases(spark):
    rules = [
        UrlRule("block", "net"),
        UrlRule("allow", "site.net", "/en/"),
        UrlRule("allow", "tie.org"),
        UrlRule("block", "tie.org"),
    ]
    deep_path = "/x" * 50_000
    cases = [
        (None, "ftp://tie.org/", ("tie.org", "/", "tie.org/", "block")),
        *[
            (
                1,
                "http://M.Site.NET/en/A?q=/#",
                ("m.site.net", "/en/A", "site.net/en/", "allow"),
            )
        ]
        * 2,
        (2, "http://site.net/EN/", ("site.net", "/EN/", "net/", "block")),
        (3, "http://offsite.net/en/", ("offsite.net", "/en/", "net/", "block")),
        (4, "http://site.net?next=http://a.net/", ("site.net", "", None, "allow")),
        (5, "://Ärger.planet/a\nb", ("Ärger.planet", "/a\nb", None, "allow")),
        (6, "site.net/en/", ("", "", None, "allow")),
        (7, None, ("", "", None, "allow")),
        (8, f"http://deep.test{deep_path}", ("deep.test", deep_path, None, "allow")),
    ]
    pages_df = with_colliding_columns(
        create_small_dataframe(spark, [case[:2] for case in cases], PAGES)
    )
    labels_df = create_small_dataframe(
        spark, [("http://m.site.net/en/A", True)] * 20 + [(None, False)], LABELS
    )
    classified_df = classify_urls(pages_df, labels_df, rules, TreeSettings(max_depth=2))
    actual = rows(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert actual == [(page_id, *expected) for page_id, _, expected in cases]


def test_handles_empty_pages_and_labels(spark):
    assert classify_urls(
        create_small_dataframe(spark, [], PAGES),
        create_small_dataframe(spark, [], LABELS),
    ).isEmpty()
