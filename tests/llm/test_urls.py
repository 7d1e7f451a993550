"""Tests for URL classification and the blocklist's Bloom prefilter. All URLs are fictional."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricewright.llm.bloom import BloomFilter
from pricewright.llm.queries import SITE_RULES
from pricewright.llm.urls import UrlRule, canonical_url, classify_urls
from tests.llm.corpus import CONFLICTING_COLUMNS, create_df, with_conflicting_columns

LISTED_URLS = [
    "bad.example/x",
    "https://bad.example/x",
    None,
    "",
    "http://a.example.net/en/listed",
]

# url: expected (host, path, rule, verdict)
CASES = {
    "https://A.Example.NET/de/1?x=/y": ("a.example.net", "/de/1", "net/", "block"),
    "http://example.net/en/1#top": ("example.net", "/en/1", "example.net/en/", "allow"),
    "http://a.example.net/en/listed": (
        "a.example.net",
        "/en/listed",
        "example.net/en/",
        "allow",
    ),
    "http://notexample.net/en/1": ("notexample.net", "/en/1", "net/", "block"),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?x=/": ("example.net", "", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://x.example.com/de/": ("x.example.com", "/de/", "example.com/de/", "block"),
    "http://x.example.com/de": ("x.example.com", "/de", None, "allow"),
    "ftp://É.org/fr/a://b": ("É.org", "/fr/a://b", "org/fr/", "allow"),
    "HTTP://www.BAD.example:80/y/../x/?utm_source=z#f": (
        "www.bad.example:80",
        "/y/../x/",
        None,
        "block",
    ),
    "http://bad.example/x?page=2": ("bad.example", "/x", None, "allow"),
    "http://line\nbreak/%zz": ("line\nbreak", "/%zz", None, "allow"),
    f"http://long.example/{'a' * 200_000}": (
        "long.example",
        f"/{'a' * 200_000}",
        None,
        "allow",
    ),
    "bad.example/x": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def create_urls_df(spark, urls):
    return create_df(
        spark, [{"url": url} for url in urls], pa.schema({"url": pa.string()})
    )


def test_rules_take_precedence_over_blocklist(cluster_like):
    pages_df = with_conflicting_columns(
        create_urls_df(cluster_like, [*CASES] * 2)
    ).withColumn("verdict", F.lit(7))
    classified_rows = classify_urls(
        pages_df, create_urls_df(cluster_like, LISTED_URLS), SITE_RULES
    ).collect()
    actual = Counter(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in classified_rows
    )
    assert actual == {(url, *expected): 2 for url, expected in CASES.items()}
    assert all(
        row[name] == name for row in classified_rows for name in CONFLICTING_COLUMNS
    )


def test_block_rule_overrides_allow_rule_of_equal_length(spark):
    rules = [UrlRule("allow", "a.example"), UrlRule("block", "example", "/x/")]
    row = classify_urls(
        create_urls_df(spark, ["http://a.example/x/1"]),
        create_urls_df(spark, []),
        rules,
    ).first()
    assert (row.rule, row.verdict, row.listed) == ("example/x/", "block", False)


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(
        create_urls_df(spark, []), create_urls_df(spark, LISTED_URLS)
    ).isEmpty()


def test_canonicalizes_url_variants(spark):
    cases = {
        "https://user:pw@WWW.a.example.:443//b/./c/../%64/?z=1&utm_medium=x&a=2#f": "a.example/b/d?a=2&z=1",
        "http://m.a.example": "a.example/",
        "http://m.example/a+b/../../A+B": "m.example/A+B",
        "http://a.example:8080/?ref=x": "a.example:8080/",
        "no scheme": None,
    }
    assert (
        dict(
            create_urls_df(spark, cases)
            .select("url", canonical_url(F.col("url")))
            .collect()
        )
        == cases
    )


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    cluster_like, capsys
):
    pages_df = cluster_like.range(3000).select(
        "id", F.format_string("http://a.example/%d", "id").alias("url")
    )
    classified_df = classify_urls(pages_df, pages_df.where("id % 3 = 0"), max_blocks=1)
    assert sorted(
        row.id for row in classified_df.collect() if row.verdict == "block"
    ) == list(range(0, 3000, 3))
    classified_df.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out


@pytest.mark.parametrize("bits_per_key, most_false", [(16, 0.003), (8, 0.05)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, bits_per_key, most_false
):
    candidates_df, absent_df = BloomFilter.of(
        spark.range(10_000), ["id"], bits_per_key
    ).split(spark.range(110_000))
    assert (
        absent_df.where("id < 10000").isEmpty()
        and candidates_df.count() + absent_df.count() == 110_000
    )
    assert 0 < candidates_df.count() - 10_000 < most_false * 100_000
