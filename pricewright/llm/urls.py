"""Allow or block URLs using site rules and a blocklist of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.bloom import MAX_BLOCKS, sparse_lookup
from pricewright.llm.expressions import ascii_lower, empty_if_null

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_HOST_STRIP_PATTERN = r"(?s)^(.*@)?((www|m)\.(?=.*\.))?|\.*(:80|:443)?\z"
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w*|ref|fbclid|gclid|msclkid)(=|\z)|^\z"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return F.concat(F.lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(empty_if_null(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(empty_if_null(url), _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, default port, ``www.`` or ``m.`` prefix, fragment, tracking parameters,
    and empty or dot segments. The path is percent-decoded and the query parameters are sorted.
    """

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment.isin("", "."), acc)
            .when(segment == "..", parent)
            .otherwise(child)
        )

    path = extract_path(url)
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    segments = F.aggregate(
        F.split(decoded, "/"), F.array().cast("array<string>"), resolve_segment
    )
    parameters = F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    query = F.array_join(
        F.sort_array(
            F.filter(parameters, lambda x: ~x.rlike(_TRACKING_PARAMETER_PATTERN))
        ),
        "&",
    )
    host = F.nullif(
        F.regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, ""), F.lit("")
    )
    resource = F.concat_ws("?", F.array_join(segments, "/"), F.nullif(query, F.lit("")))
    return F.concat(host, F.lit("/"), resource)


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` for each ``url``.

    The longest matching rule applies, with ties going to a block rule. If no rule matches, a page is
    blocked when its canonical URL equals that of a ``url`` in ``blocklist``, where the scheme is
    optional. A Bloom filter of at most ``max_blocks`` blocks prefilters candidates for an exact join,
    so the results do not depend on its size.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null and duplicate
    blocklist entries are ignored. Each input row is returned exactly once; added columns overwrite
    existing columns of the same name.
    """
    url = F.col("url")
    entry_url = F.when(url.rlike(r"^\w+://"), url).otherwise(
        F.concat(F.lit("://"), url)
    )
    entries = blocklist.select(
        canonical_url(entry_url).alias("canonical_url"), F.lit(True).alias("listed")
    )
    keyed_pages = pages.select(
        F.struct("*").alias("row"),
        empty_if_null(canonical_url(url)).alias("canonical_url"),
    )
    joined = sparse_lookup(
        keyed_pages,
        entries.distinct().dropna(),
        ["canonical_url"],
        max_blocks=max_blocks,
    )

    joined = joined.withColumns(
        {"host": extract_host(F.col("row.url")), "path": extract_path(F.col("row.url"))}
    )
    joined = joined.withColumn(
        "rule", _longest_matching_rule(F.col("host"), F.col("path"), rules)
    )
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule.name"),
        "verdict": F.coalesce(
            "rule.verdict", F.when(F.col("listed"), "block"), F.lit("allow")
        ),
        "canonical_url": F.nullif("canonical_url", F.lit("")),
        "listed": F.isnotnull("listed"),
    }
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return joined.select(row.alias("row")).select("row.*")


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    def to_struct(rule: UrlRule) -> Column:
        return F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )

    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    matches = [F.when(rule.fits(host, path), to_struct(rule)) for rule in ranked_rules]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
