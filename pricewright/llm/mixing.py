"""Mix the sources of a corpus to target weights, without sorting or shuffling any text.

Each document has a sampling hash (``draw``) that gives it a pseudorandom order within its source.
A source's target is met by a number of full ``passes`` over it, plus one extra copy of the documents
whose hash is below a ``threshold``. The threshold is found by radix selection, using word count
histograms bucketed by the leading bits of the hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.expressions import word_count
from pricewright.operators.joins import salted_lookup, union_all
from pricewright.operators.ordered import prepare_ordered_rows, running_sum
from pricewright.sources.scratch import materialize

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """Result of ``plan_mix``: document ``sizes`` and sampling cutoffs (``cuts``) per source and budget."""

    sizes: DataFrame
    cuts: DataFrame
    budgets: Sequence[float]
    seed: int

    def shares(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size`` and the per-budget arrays ``targets`` and ``copies``."""
        return salted_lookup(self.sizes, self.cuts, ["source"]).select(
            "doc_id",
            "size",
            "source_size",
            F.col("cuts.target").alias("targets"),
            F.transform("cuts", _copies).alias("copies"),
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Sample ``docs`` as planned for ``budget``, with one row per copy, numbered from 1 in ``epoch``.

        An existing ``epoch`` column is overwritten.
        """
        hashed_docs = docs.select(
            F.struct("*").alias("row"), _source(), _sample_hash(self.seed)
        )
        num_copies = _copies(F.col("cuts")[list(self.budgets).index(budget)])
        sampled = salted_lookup(hashed_docs, self.cuts, ["source"]).where(
            num_copies > 0
        )
        repeated = sampled.withColumn(
            "epoch", F.explode(F.sequence(F.lit(1), num_copies))
        )
        return repeated.select(
            F.col("row").withField("epoch", F.col("epoch")).alias("row")
        ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_repeats: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix for each of the ``budgets``, given as multiples of the total word count of ``docs``.

    Each budget is allocated to sources in proportion to their ``weights`` (source, weight). A source
    is capped at ``max_repeats`` times its size; the excess is redistributed to the others, up to their
    caps. The sample for a smaller budget is a subset of the sample for a larger one, and a target is
    missed by at most half the size of the document at its threshold. The result does not depend on
    input partitioning or row order.

    A null source is treated like any other. Sources without a positive weight are not sampled, and
    multiple weights for one source are summed. Null and empty texts have size zero. Rows with the same
    id and text are sampled together as a single document. Empty input produces empty output.
    """
    sizes = docs.select(
        "doc_id", _source(), word_count(F.col("text")).alias("size"), _sample_hash(seed)
    )
    sizes = materialize(sizes, "sizes")
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_source()).agg(F.sum("weight").alias("weight")),
            "source",
            "left",
        )
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * max_repeats)
    )
    targets = _allocate_targets(materialize(sources, "sources"), budgets)
    cut = F.struct(
        "budget",
        "target",
        "passes",
        F.coalesce("threshold", F.lit(0)).alias("threshold"),
    )
    cuts = (
        targets.join(_find_thresholds(sizes, targets), ["source", "budget"], "left")
        .groupBy("source", "source_size")
        .agg(F.sort_array(F.collect_list(cut)).alias("cuts"))
    )
    return MixPlan(sizes, materialize(cuts, "cuts"), budgets, seed)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(F.isnull("source").alias("missing"), "source").distinct()
    ranked = (
        prepare_ordered_rows(sources, [], ["missing", "source"])
        .scan(rank=running_sum(F.lit(1)))
        .rows
    )
    return ranked.select(
        "source", F.lit(list(cycle))[(F.col("rank") - 1) % len(cycle)].alias("weight")
    )


def _source() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("source")


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    ).alias("draw")


def _copies(cut: Column) -> Column:
    return (cut["passes"] + (F.col("draw") < cut["threshold"]).cast("int")).cast("int")


def _allocate_targets(sources: DataFrame, budgets: Sequence[float]) -> DataFrame:
    """Compute the word ``target``, full ``passes`` and remaining words ``needed`` per source and budget.

    Uses water-filling: sources saturate in order of their cap-to-weight ratio. Treating each prefix of
    that order as saturated gives a candidate level (words per unit of weight) for the remaining
    sources, and the actual level is the maximum of these candidates.
    """
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    weighted = sources.where("weight > 0").withColumn(
        "full_at", F.try_divide("cap", "weight")
    )
    running_totals = prepare_ordered_rows(weighted, [], ["full_at", "source"]).scan(
        filled=running_sum(F.col("cap")),
        open_weight=running_sum(F.col("weight"), backwards=True),
    )
    preceding_caps = F.col("filled") - F.col("cap")
    level_exprs = [
        F.max((budget * total_words - preceding_caps) / F.col("open_weight"))
        for budget in budgets
    ]
    levels = [level or 0.0 for level in running_totals.rows.agg(*level_exprs).first()]

    targets = F.array(*(F.least("cap", F.col("weight") * level) for level in levels))
    target_sql = "bigint(round(target))"
    size_sql = "greatest(source_size, 1)"
    by_budget = sources.select(
        "source", "source_size", F.posexplode(targets).alias("budget", "target")
    )
    return by_budget.selectExpr(
        "*",
        f"{target_sql} div {size_sql} AS passes",
        f"{target_sql} % {size_sql} AS needed",
    )


def _find_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each target's threshold by refining its boundary bucket until it holds a single hash value."""
    unresolved = targets.where("needed > 0").selectExpr(
        "source", "budget", "needed", "0L AS prefix"
    )
    resolved = []
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = materialize(
            _refine_boundary_buckets(sizes, unresolved, shift), "boundaries"
        )
        resolved.append(boundaries.where("lowest = highest"))
        unresolved = boundaries.where("lowest < highest").select(
            "source", "budget", "needed", "prefix"
        )
        if unresolved.isEmpty():
            break
    return union_all(resolved).selectExpr(
        "source", "budget", "lowest + int(2 * needed > words) AS threshold"
    )


def _refine_boundary_buckets(
    sizes: DataFrame, unresolved: DataFrame, shift: int
) -> DataFrame:
    """Split each unresolved bucket and keep the first sub-bucket whose cumulative word count exceeds ``needed``."""
    by_prefix = sizes.withColumn("prefix", F.shiftright("draw", shift + _BUCKET_BITS))
    histogram = (
        salted_lookup(by_prefix, unresolved, ["source", "prefix"])
        .groupBy(
            "source", "budget", "needed", F.shiftright("draw", shift).alias("prefix")
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("prefix")
    ) - F.col("words")
    return histogram.withColumn("needed", F.col("needed") - preceding_words).where(
        "needed >= 0 AND needed < words"
    )
