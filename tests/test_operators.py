"""Test the generic operators and column functions against simple reference implementations."""

from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricewright.functions.codes import normalize_code, parse_codes, split_codes
from pricewright.functions.money import CENT, extended_price, percent_of
from pricewright.operators import joins
from pricewright.operators.components import find_connected_components
from pricewright.operators.ordered import (
    next_non_null,
    prepare_ordered_rows,
    previous_non_null,
    running_sum,
)
from tests.orders import decimals
from tests.support import assert_same_rows, to_row_multiset


def test_money_is_rounded_once_at_full_precision(spark):
    rng = Random(1)
    ctx = Context(prec=60, rounding=ROUND_HALF_UP)

    def sample_decimal():
        limit = 10 ** rng.randrange(1, 19)
        return Decimal(rng.randrange(1 - limit, limit)).scaleb(-4)

    rounding_edge_cases = [
        decimals("0.05 10"),
        decimals("-0.05 10"),
        decimals("4999.9999 0.0001"),
    ]
    pairs = rounding_edge_cases + [
        [sample_decimal(), sample_decimal()] for _ in range(2000)
    ]
    df = spark.createDataFrame(pairs, "a decimal(18,4), b decimal(19,4)")
    for a, b, extended, share in df.select(
        "*", extended_price("a", "b"), percent_of("a", "b")
    ).collect():
        assert extended == ctx.quantize(ctx.multiply(a, b), CENT)
        assert share == ctx.quantize(ctx.divide(ctx.multiply(a, b), 100), CENT)


@pytest.mark.parametrize(
    "text, tokens",
    [
        (" 01 ,02", ["01", "02"]),
        ("4,,\t7,4", ["4", "", "\t7", "4"]),
        ("", [""]),
        ("1;2", ["1;2"]),
        (None, None),
    ],
)
def test_split_codes_and_parse_codes_tokenize_consistently(spark, text, tokens):
    assert (
        spark.range(1).select(split_codes(F.lit(text).cast("string"))).first()[0]
        == tokens
    )
    assert parse_codes(text) == list(dict.fromkeys(tokens or []))


def test_normalize_code_changes_only_ascii_letters_and_trailing_spaces(spark):
    assert (
        spark.range(1).select(normalize_code(F.lit(" aüß\t  "))).first()[0] == " Aüß\t"
    )


@pytest.mark.parametrize(
    "key, only_hot", [(["k"], True), (["k"], False), ([], False)], ids=str
)
def test_partitioned_scans_match_window_functions(cluster_like, key, only_hot):
    rng = Random(2)
    keys = ["hot"] * 300 + [
        f"{rng.choice('az')}{rng.randrange(30)}" for _ in range(100)
    ]
    # Keep `mark` sparse so that some partitions of the hot key contain only nulls.
    data = [
        (k, i, rng.randrange(-5, 9), i if i % 170 == 3 else None)
        for i, k in enumerate(keys)
    ]
    df = cluster_like.createDataFrame(
        rng.sample(data, len(data)), "k string, at int, n int, mark int"
    )
    n = F.col("n")
    mark = F.col("mark")
    window = Window.partitionBy(*key).orderBy("at")
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing

    scanned = prepare_ordered_rows(
        df, key, ["at"], df.select(key) if only_hot else None
    ).scan(
        so_far=running_sum(n),
        to_go=running_sum(n, backwards=True),
        before=previous_non_null(mark),
        after=next_non_null(mark),
    )

    expected_df = df.select(
        "*",
        F.sum(n).over(window.rowsBetween(first, 0)).alias("so_far"),
        F.sum(n).over(window.rowsBetween(0, last)).alias("to_go"),
        F.last(mark, True).over(window.rowsBetween(first, -1)).alias("before"),
        F.first(mark, True).over(window.rowsBetween(1, last)).alias("after"),
    )
    assert_same_rows(scanned.rows, expected_df)


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = Random(3).sample(range(-50, 150), 200)
    chain = nodes[:120]
    star = nodes[120:190]
    cycle = nodes[190:199]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle * 2),
        (nodes[-1],) * 2,
    ]
    result_df = find_connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    components = (chain, star, cycle)
    assert to_row_multiset(result_df) == {
        (node, min(c)): 1 for c in components for node in c if node != min(c)
    }


@pytest.mark.parametrize("keep_others", [False, True])
def test_update_from_preserves_duplicates_and_can_assign_null(spark, keep_others):
    target_df = spark.sql(
        "FROM VALUES ('a', 1), ('a', 1), ('b', 2), ('c', 3), (NULL, 4) AS t(k, v)"
    )
    source_df = spark.sql(
        "FROM VALUES ('a', 10), ('b', NULL), ('x', 0), (NULL, 0) AS t(k, step)"
    )
    updated_df = joins.update_from(
        target_df, source_df, ["k"], {"v": F.col("v") + F.col("step")}, keep_others
    )
    unmatched = {("c", 3): 1, (None, 4): 1} if keep_others else {}
    assert to_row_multiset(updated_df.select("k", "v")) == {
        ("a", 11): 2,
        ("b", None): 1,
        **unmatched,
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster_like, how):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END AS k"
    )
    skewed_df = cluster_like.range(400, numPartitions=7).selectExpr(key_expr)
    lookup_df = cluster_like.range(200).selectExpr("id div 2 AS k", "id")
    assert_same_rows(
        joins.salted_lookup(skewed_df, lookup_df, ["k"], how),
        skewed_df.join(lookup_df, "k", how),
    )


def test_prefilter_applies_only_within_broadcast_limit(spark):
    df, keys_df = spark.range(100), spark.range(3)
    assert joins.prefilter(df, keys_df, 3, ["id"]).count() == 3
    assert joins.prefilter(df, keys_df, joins.MAX_BROADCAST_KEYS + 1, ["id"]) is df
