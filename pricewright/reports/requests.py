"""Reports for reviewing queued repricing requests before they run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.codes import split_codes
from pricewright.functions.money import zero_if_null
from pricewright.operators.components import find_connected_components, with_components
from pricewright.operators.joins import lookup, union_all
from pricewright.operators.requests import get_affected_orders_by_request
from pricewright.operators.targets import TARGET_TABLES
from pricewright.schema import LINES, ORDER_KEY, PRICE_LISTS, REQUESTS
from pricewright.sources.book import Book, Source, open_book
from pricewright.sources.scratch import materialize

# Maps each list parameter to the table and column its tokens are matched against.
LIST_PARAMETERS = {
    "divisions": (LINES, "division_id"),
    "order_types": (LINES, "order_type"),
    "price_lists": (PRICE_LISTS, "price_list_id"),
}


def request_token_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows matching each token in each request's list parameters. Zero suggests a typo."""
    book = open_book(spark, source).require(REQUESTS, LINES, PRICE_LISTS)
    list_params = (
        book[REQUESTS]
        .distinct()
        .unpivot("request_id", [*LIST_PARAMETERS], "list_name", "text")
    )
    tokens = list_params.select(
        "*", F.posexplode(split_codes("text")).alias("offset", "token")
    )
    codes = union_all(
        book[table].select(F.lit(name).alias("list_name"), F.col(column).alias("token"))
        for name, (table, column) in LIST_PARAMETERS.items()
    )
    return lookup(
        tokens, codes.groupBy(codes.columns).count(), codes.columns, "left"
    ).select(
        "request_id",
        "list_name",
        (F.col("offset") + 1).alias("token_position"),
        "token",
        zero_if_null("count").alias("matching_rows"),
    )


def request_batch_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Count each request's targets and affected orders on the same snapshot, in one pass over the lines."""
    book = open_book(spark, source).require(REQUESTS, *TARGET_TABLES)
    orders = get_affected_orders_by_request(book[REQUESTS], book, with_pairs=True)
    counts_by_request = orders.groupBy("request_id").agg(
        F.sum("target_lines").alias("target_lines"),
        F.sum("targets").alias("targets"),
        F.count("*").alias("affected_orders"),
    )
    return (
        _get_request_ids(book).join(counts_by_request, "request_id", "left").fillna(0)
    )


def request_conflict_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group requests that affect the same orders, directly or transitively.

    Each group is a connected component identified by its lowest request id.
    """
    book = open_book(spark, source).require(REQUESTS, *TARGET_TABLES)
    request_orders = get_affected_orders_by_request(book[REQUESTS], book).select(
        "request_id", *ORDER_KEY
    )
    request_orders = materialize(request_orders, "touched-orders")
    # Linking each request to the order's lowest request id yields the same components as linking all pairs.
    min_request_ids = request_orders.groupBy(ORDER_KEY).agg(
        F.min("request_id").alias("lowest")
    )
    components = find_connected_components(
        lookup(request_orders, min_request_ids, ORDER_KEY).select(
            "request_id", "lowest"
        )
    )
    members = with_components(
        _get_request_ids(book), "request_id", components, "group_id"
    )
    non_root_counts = components.groupBy(F.col("low").alias("group_id")).count()
    group_size = (zero_if_null("count") + 1).alias("group_size")
    return lookup(members, non_root_counts, ["group_id"], "left").select(
        "request_id", "group_id", group_size
    )


def _get_request_ids(book: Book) -> DataFrame:
    return book[REQUESTS].select("request_id").distinct()
