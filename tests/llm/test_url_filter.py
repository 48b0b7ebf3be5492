"""Tests for URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    get_executed_plan,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tripmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    BlockedBloomFilter,
    UrlRule,
    canonical_url,
    classify_urls,
)
from tripmart.sources.tables import create_small_dataframe

RULES = [
    UrlRule(BLOCK, "test", "/"),
    UrlRule(ALLOW, "docs.test", "/en/"),
    UrlRule(ALLOW, "a.example", "/tie"),
    UrlRule(BLOCK, "a.example", "/tie"),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string")
    )


def make_numbered_urls_df(spark, *range_args):
    return spark.range(*range_args).selectExpr(
        "id AS page_id", "'http://a.example/' || id AS url"
    )


def test_normalizes_url_variants_to_canonical_form(spark):
    canonical_by_url = {
        "HTTPS://user@WWW.A.example.:443/Path/?b=2&utm_source=x&a=1#top": "a.example/Path?a=1&b=2",
        "http://a.example:8080/?": "a.example:8080",
        "http://a.example?reference=1&ref=2": "a.example?reference=1",
        "http://a.example/x#y?z": "a.example/x",
        "a.example/x": None,
        "file:///x": None,
        None: None,
    }
    result_df = make_pages_df(spark, enumerate(canonical_by_url)).select(
        "url", canonical_url(col("url"))
    )
    assert dict(result_df.collect()) == canonical_by_url


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/" + "x" * 100_000
    cases = {
        "http://a.test/x?q=/en/": ("a.test", "/x", "test/", BLOCK, False),
        "http://M.DOCS.Test/en/1": (
            "m.docs.test",
            "/en/1",
            "docs.test/en/",
            ALLOW,
            True,
        ),
        "http://docs.test/EN/1": ("docs.test", "/EN/1", "test/", BLOCK, False),
        "http://mydocs.test/en/": ("mydocs.test", "/en/", "test/", BLOCK, False),
        "http://a.test#/x": ("a.test", "", None, ALLOW, False),
        "x://Ä.contest/?u=http://b.test/": ("Ä.contest", "/", None, ALLOW, False),
        "http://a.example/tied": ("a.example", "/tied", "a.example/tie", BLOCK, False),
        "https://www.b.example/bad/#top": ("www.b.example", "/bad/", None, BLOCK, True),
        f"http://b.example{long_path}": ("b.example", long_path, None, ALLOW, False),
        "b.example/bad": ("", "", None, ALLOW, False),
        "": ("", "", None, ALLOW, False),
        None: ("", "", None, ALLOW, False),
    }
    blocklist = [
        "http://b.example/bad",
        "http://b.example/bad",
        "http://m.docs.test/en/1",
        "",
        None,
    ]
    rows = [*enumerate(cases), *enumerate(cases), *((None, url) for url in cases)]
    classified_df = classify_urls(
        make_pages_df(spark, rows), make_pages_df(spark, enumerate(blocklist)), RULES
    )
    assert to_sorted_tuples(classified_df) == to_sorted_tuples(
        (page_id, *cases[url]) for page_id, url in rows
    )
    assert "ShuffledHashJoin" in get_executed_plan(classified_df)
    assert not any(
        keyword in get_executed_plan(classified_df)
        for keyword in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = make_numbered_urls_df(spark, 100_000).withColumnRenamed(
        "url", "canonical"
    )
    probed_df = BlockedBloomFilter.of(urls_df.where("page_id < 5000"), 16).probed(
        urls_df
    )
    hit_counts = dict(
        probed_df.where("is_possible").groupBy(col("page_id") < 5000).count().collect()
    )
    assert hit_counts[True] == 5000 and 0 < hit_counts[False] < 0.003 * 95_000


def test_join_removes_false_positives_with_saturated_bloom_filter_and_skewed_keys(
    spark,
):
    skewed_df = spark.range(3000, 9000).selectExpr(
        "id", "'http://a.example/' || id % 2"
    )
    pages_df = make_numbered_urls_df(spark, 3000).union(skewed_df)
    blocklist_df = make_numbered_urls_df(spark, 0, 3000, 3)
    classified_df = classify_urls(pages_df, blocklist_df, bits_per_url=1).select(
        "page_id", "verdict"
    )
    assert to_sorted_tuples(classified_df) == to_sorted_tuples(
        (page_id, ALLOW if page_id % (3 if page_id < 3000 else 2) else BLOCK)
        for page_id in range(9000)
    )


def test_handles_empty_inputs_and_rejects_invalid_rule(spark):
    urls_df = make_numbered_urls_df(spark, 3)
    empty_df = make_pages_df(spark, [])
    assert (
        to_sorted_tuples(classify_urls(urls_df, empty_df).select("verdict"))
        == [(ALLOW,)] * 3
    )
    assert classify_urls(empty_df, urls_df, RULES).count() == 0
    with pytest.raises(ValueError, match="deny"):
        classify_urls(empty_df, empty_df, [UrlRule("deny", "test", "/")])
