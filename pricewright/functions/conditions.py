"""Order line predicates and helpers for labelling rows by the first matching condition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_pending() -> Column:
    """Whether a line is neither fully invoiced nor fully delivered; not true with a null."""
    qty_ordered = F.col("qty_ordered")
    return (F.col("qty_invoiced") < qty_ordered) & (
        F.col("qty_delivered") < qty_ordered
    )


def holds(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false so that it is safe to negate."""
    return F.coalesce(condition, F.lit(False))


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none matches."""
    labels = [F.when(condition, label) for label, condition in cases.items()]
    return F.coalesce(*labels, F.lit(otherwise))
