"""Match a batch of repricing requests, each with its own seven parameters, against the book.

Requests stay in a DataFrame and are joined to the lines, so the book is read once regardless of
queue length. Requests with the same price lists in the same order share a *selection*, whose
candidate prices are computed only once.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.codes import is_in_codes, split_codes
from pricewright.operators import prices
from pricewright.operators.amounts import PRICE
from pricewright.operators.joins import MAX_PUSHED_CODES, lookup, salted_lookup
from pricewright.operators.lines import join_products
from pricewright.operators.targets import get_open_lines
from pricewright.params import FULL_REPRICE_PARAMS
from pricewright.schema import (
    COUNT,
    HEADERS,
    ID,
    LINE_KEY,
    LINES,
    MEASURE,
    ORDER_KEY,
    PRICE_LISTS,
    PRODUCTS,
)
from pricewright.sources.book import Book
from pricewright.sources.scratch import materialize

SCOPE_KEY = ["division_id", "order_type"]
CANDIDATE_KEY = ["product_id", "selection"]

# A request's *kind* is its most selective filter column, or this value if it has no order or product filter.
_BROAD_FILTER_KIND = "broad"

# Maps each optional request filter to the line column it is compared with.
OPTIONAL_FILTERS = {
    "order_number": "order_number",
    "product_code": "product_id",
    "product_type": "product_type",
}


@dataclass(frozen=True)
class RequestScope:
    """Combined scope of a request batch: the requested ``codes`` per column, unless too many to push down."""

    codes: dict[str, list[str]]
    start_date: date | None

    @classmethod
    def of(cls, requests: DataFrame) -> RequestScope:
        kind, code = _most_selective_filter(F.struct("*"))
        code_arrays = {
            "kind": F.array(kind),
            "division_id": split_codes("divisions"),
            "order_type": split_codes("order_types"),
            "price_list_id": split_codes("price_lists"),
            **{
                column: F.when(kind == column, F.array(code))
                for column in ("order_number", "product_id")
            },
        }
        code_map = F.map_from_arrays(
            F.lit(list(code_arrays)), F.array(*code_arrays.values())
        )
        code_rank = F.row_number().over(Window.partitionBy("column").orderBy("code"))
        code_rows = (
            requests.dropna(subset=["start_date", "price_lists"])
            .select("start_date", F.explode(code_map).alias("column", "codes"))
            .withColumn("code", F.explode("codes"))
            .groupBy("column", "code")
            .agg(F.min("start_date").alias("start_date"))
            .withColumn("place", code_rank)
            .where(F.col("place") <= MAX_PUSHED_CODES + 1)
            .collect()
        )
        codes_by_column = defaultdict(list)
        for row in code_rows:
            codes_by_column[row.column].append(row.code)
        codes = {
            column: codes_by_column[column]
            for column in code_arrays
            if len(codes_by_column[column]) <= MAX_PUSHED_CODES
        }
        return cls(codes, min((row.start_date for row in code_rows), default=None))

    def narrow(self, book: Book) -> Book:
        """Return the book with this scope's filters pushed down to its table scans."""
        kinds = self.codes["kind"]
        book = book.where(self._named("division_id") & self._named("order_type"))
        book = book.where(
            F.col("issue_date") > F.lit(self.start_date).cast("date"), [HEADERS]
        )
        book = book.where(self._named("price_list_id"), [PRICE_LISTS])
        if kinds == ["order_number"]:
            return book.where(self._named("order_number"))
        if kinds == ["product_id"]:
            return book.where(self._named("product_id"), [LINES, PRODUCTS, PRICE_LISTS])
        if _BROAD_FILTER_KIND not in kinds:
            return book.where(
                self._named("order_number") | self._named("product_id"), [LINES]
            )
        return book

    def _named(self, column: str) -> Column:
        return (
            is_in_codes(column, self.codes[column])
            if column in self.codes
            else F.lit(True)
        )


def request_scopes(requests: DataFrame, book: Book) -> DataFrame:
    """Return one row per distinct ``request`` and requested (division, order type) pair in the book.

    Unknown codes are dropped here, so long lists of them do not cause a row explosion.
    """
    valid_requests = requests.dropna(subset=["start_date", "price_lists"]).distinct()
    parsed = valid_requests.withColumn(
        "list_ids", F.array_distinct(split_codes("price_lists"))
    )
    selections = parsed.groupBy("list_ids").agg(F.min("request_id").alias("selection"))
    request = F.struct(
        "requested_at", "request_id", "selection", "start_date", *OPTIONAL_FILTERS
    )
    by_division = lookup(parsed, selections, ["list_ids"]).select(
        request.alias("request"),
        "list_ids",
        split_codes("order_types").alias("order_types"),
        F.explode(F.array_distinct(split_codes("divisions"))).alias("division_id"),
    )
    scopes = lookup(
        by_division, book[HEADERS].select(SCOPE_KEY).distinct(), ["division_id"]
    )
    matched_scopes = scopes.where(F.array_contains("order_types", F.col("order_type")))
    return materialize(matched_scopes.drop("order_types"), "request-scopes")


def get_affected_orders_by_request(
    requests: DataFrame, book: Book, with_pairs: bool = False
) -> DataFrame:
    """Return one row per request and order it would affect, with the line count as ``targets``.

    Requests are evaluated independently. ``with_pairs`` adds ``target_lines``, the number of
    (target line, list row) pairs whose prices differ.
    """
    batch_scope = RequestScope.of(requests)
    book = batch_scope.narrow(book)
    scopes = request_scopes(requests, book)
    ranked_items = _select_list_items(scopes, book)
    price_ranges = lookup(
        prices.aggregate_price_ranges(ranked_items, CANDIDATE_KEY),
        book[PRODUCTS],
        prices.PRODUCT_KEY,
    )
    mispriced = join_products(
        get_open_lines(book, FULL_REPRICE_PARAMS), price_ranges, book
    ).where(prices.has_price_drift())

    # Include each request's most selective filter in the join key and explode lines by filter kind,
    # so a line is never joined to requests that target a different order or product.
    request = F.col("request")
    keyed_requests = scopes.select(
        *SCOPE_KEY, request, "request.selection", *_most_selective_filter(request)
    )
    kinds = batch_scope.codes["kind"] or [_BROAD_FILTER_KIND]
    codes = F.array(
        *(F.lit("") if kind == _BROAD_FILTER_KIND else F.col(kind) for kind in kinds)
    )
    keyed_lines = mispriced.select(
        "*", F.explode(F.map_from_arrays(F.lit(kinds), codes)).alias("kind", "code")
    )
    joined = _join_requests(
        keyed_lines, keyed_requests, [*SCOPE_KEY, "selection", "kind", "code"], book
    )
    targets = joined.where(_matches_request_filters(request))
    aggregates = [F.count("*").alias("targets")]
    if with_pairs:
        targets = prices.with_matching_price_count(
            targets, ranked_items, book, CANDIDATE_KEY
        )
        aggregates.append(
            F.sum(F.col("list_rows") - F.col("equal_rows")).alias("target_lines")
        )
    return targets.groupBy(request["request_id"].alias("request_id"), *ORDER_KEY).agg(
        *aggregates
    )


def apply_requests_sequentially(requests: DataFrame, book: Book) -> DataFrame:
    """Apply a bounded batch of requests in order, each to the previous result, and return the repriced lines.

    Each line gets its final ``new_price``, ``times_repriced``, ``last_request_id`` and
    ``peak_price``, the largest absolute price assigned to it. Line prices are independent of each
    other, so instead of scanning the book once per request, each line folds over the requests for
    its division and order type. The arrays collected for this hold at most one entry per request
    in the batch.
    """
    book = RequestScope.of(requests).narrow(book)
    scopes = request_scopes(requests, book)
    queues = scopes.groupBy(SCOPE_KEY).agg(
        F.sort_array(F.collect_list("request")).alias("queue")
    )
    map_entry = F.struct("selection", F.struct("best_price", "second_price"))
    product_candidates = (
        prices.offers(_select_list_items(scopes, book), CANDIDATE_KEY)
        .groupBy("product_id")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("offers"))
        .join(book[PRODUCTS], "product_id")
    )

    def build_step(request: Column) -> Column:
        list_prices = F.try_element_at("offers", request["selection"])
        return F.struct(
            request["request_id"].alias("request_id"), list_prices.alias("listed")
        )

    def build_state(
        price: Column, peak_price: Column, times_repriced: Column, request_id: Column
    ) -> Column:
        return F.struct(
            price.alias("new_price"),
            peak_price.cast(MEASURE).alias("peak_price"),
            times_repriced.cast(COUNT).alias("times_repriced"),
            request_id.cast(ID).alias("last_request_id"),
        )

    def apply_step(state: Column, step: Column) -> Column:
        list_prices = step["listed"]
        price = state["new_price"]
        candidates = prices.PriceCandidates(
            list_prices["best_price"], list_prices["second_price"]
        )
        new_price = candidates.new_price(price)
        peak_price = F.greatest(state["peak_price"], F.abs(new_price))
        new_state = build_state(
            new_price, peak_price, state["times_repriced"] + 1, step["request_id"]
        )
        return F.when(
            list_prices.isNotNull() & candidates.misprice(price), new_state
        ).otherwise(state)

    lines = join_products(
        get_open_lines(book, FULL_REPRICE_PARAMS), product_candidates, book
    )
    steps = F.transform(F.filter("queue", _matches_request_filters), build_step)
    final_state = F.aggregate(
        steps, build_state(F.col(PRICE), F.lit(0), F.lit(0), F.lit(None)), apply_step
    )
    # A generator evaluates the fold once per line; filtering on a regular column would re-evaluate it.
    processed_lines = _join_requests(lines, queues, SCOPE_KEY, book).select(
        "*", F.inline(F.array(final_state))
    )
    return processed_lines.where(F.col("times_repriced") > 0).drop("queue", "offers")


def _most_selective_filter(request: Column) -> tuple[Column, Column]:
    """Return the ``kind`` and value (``code``) of a request's most selective filter."""
    order_number = request["order_number"]
    product_code = request["product_code"]
    kind = (
        F.when(order_number.isNotNull(), "order_number")
        .when(product_code.isNotNull(), "product_id")
        .otherwise(_BROAD_FILTER_KIND)
    )
    return kind.alias("kind"), F.coalesce(order_number, product_code, F.lit("")).alias(
        "code"
    )


def _join_requests(
    lines: DataFrame, requests: DataFrame, key: list[str], book: Book
) -> DataFrame:
    """Join lines to requests with salting: there are few divisions and order types, so nearly every key is hot."""
    return salted_lookup(
        lines, requests, key, origin=book.unpatched[LINES], distinct_by=LINE_KEY
    )


def _select_list_items(scopes: DataFrame, book: Book) -> DataFrame:
    selections = scopes.select("request.selection", "list_ids").distinct()
    list_ranks = selections.select(
        "selection", F.posexplode("list_ids").alias("list_rank", "price_list_id")
    )
    return salted_lookup(book[PRICE_LISTS], list_ranks, ["price_list_id"])


def _matches_request_filters(request: Column) -> Column:
    """Check whether a line already matched on division and order type passes the request's other filters."""
    condition = F.col("issue_date") > request["start_date"]
    for filter_name, column in OPTIONAL_FILTERS.items():
        condition &= request[filter_name].isNull() | (
            request[filter_name] == F.col(column)
        )
    return condition
