"""Parameters for a repricing run."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import date
from enum import Enum
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.codes import is_in_codes, parse_codes


class Wildcard(Enum):
    """Sentinel that disables a required filter. By contrast, a ``None`` list or date matches nothing."""

    ANY = "*"

    def __str__(self) -> str:
        return self.value


ANY = Wildcard.ANY


class PriceRule(Enum):
    """How a line's price is chosen when several price list rows match its product.

    All rules rank rows by price list priority, then by ascending price. Rows with a null price
    rank last.
    """

    ANY_DIFFERING = "any-differing"
    """A line is a target if any row differs from its stored price; the top-ranked differing row is used.
    Products with two prices therefore alternate between them on every run."""

    FIRST_LIST = "first-list"
    """Use only the top-ranked row, which makes the run idempotent."""

    ASSIGNED_LIST = "assigned-list"
    """Use only the top-ranked row of the list assigned in the order header; ``price_lists`` is
    ignored."""

    def __str__(self) -> str:
        return self.value


@dataclass(frozen=True)
class RepriceParams:
    """Filters that select a run's open lines, and the price lists to compare them against.

    Attributes:
        start_date: include only orders issued strictly after this date.
        divisions: comma-separated division ids. Codes are trimmed, then matched exactly.
        order_types: comma-separated order types.
        price_lists: comma-separated price list ids, highest priority first.
        product_type: only products of this type, if given.
        order_number: only orders with this number, if given.
        product_code: only this product, if given.
        rule: how to choose among several prices.
    """

    start_date: date | Wildcard | None
    divisions: str | Wildcard | None
    order_types: str | Wildcard | None
    price_lists: str | None
    product_type: str | None = None
    order_number: str | None = None
    product_code: str | None = None
    rule: PriceRule = PriceRule.ANY_DIFFERING

    @property
    def list_ids(self) -> list[str]:
        """The selected price list ids in priority order."""
        return parse_codes(self.price_lists)

    def fingerprint(self) -> str:
        """Return a short hash of the parameters that is stable across processes."""
        return sha256(repr(astuple(self)).encode()).hexdigest()[:12]

    def first_list_filter(self) -> Column:
        """Return the ``price_list_id`` predicate for jobs that use only the highest-priority list."""
        return F.col("price_list_id").isin(self.list_ids[:1])

    def order_filter(self, fold: bool = False) -> Column:
        """Return the order key predicate, which can be pushed down to any order table scan.

        Here and in the filters below, ``fold`` ignores case and trailing spaces when matching codes.
        """
        return (
            _code_list_filter("division_id", self.divisions, fold)
            & _code_list_filter("order_type", self.order_types, fold)
            & _optional_code_filter("order_number", self.order_number, fold)
        )

    def date_filter(self) -> Column:
        """Return the predicate on the header's ``issue_date``."""
        if self.start_date is ANY:
            return F.col("issue_date").isNotNull()
        return F.col("issue_date") > F.lit(self.start_date).cast("date")

    def product_filter(self, fold: bool = False) -> Column:
        """Return the predicate on ``product_id``."""
        return _optional_code_filter("product_id", self.product_code, fold)

    def product_type_filter(self, fold: bool = False) -> Column:
        """Return the predicate on ``product_type``."""
        return _optional_code_filter("product_type", self.product_type, fold)


STANDARD_RUN = RepriceParams(
    start_date=date(2025, 1, 1), divisions="01,02", order_types="NP", price_lists="4,7"
)
"""Parameters for the scheduled run, and the default for all run reports."""

FULL_REPRICE_PARAMS = RepriceParams(
    start_date=ANY, divisions=ANY, order_types=ANY, price_lists="4"
)
"""Parameters for a general price revision: reprice all orders with an issue date from the main list."""


def _code_list_filter(column: str, codes: str | Wildcard | None, fold: bool) -> Column:
    return (
        F.lit(True) if codes is ANY else is_in_codes(column, parse_codes(codes), fold)
    )


def _optional_code_filter(column: str, code: str | None, fold: bool) -> Column:
    return F.lit(True) if code is None else is_in_codes(column, [code], fold)
