"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the session, the previous stage's output, and the input table directory. All columns
are nullable, extra columns pass through regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.llm import queries
from pricewright.llm.cli import run_job_cli
from pricewright.llm.decontamination import drop_contaminated
from pricewright.llm.mixing import plan_mix, assign_cyclic_weights
from pricewright.llm.quality import drop_low_quality
from pricewright.llm.secret_scan import redact_secrets
from pricewright.llm.simhash import drop_near_duplicates
from pricewright.sources.scratch import new_scratch_path, temporary_scratch


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects or that contain no words.

    Duplicate rows are kept or dropped together. Without labels, every text containing words is kept.
    """
    return drop_low_quality(
        docs, queries.read(spark, sf_dir, "labels"), *queries.default_site_columns()
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row per near-duplicate group: the document with the smallest id.

    Null and empty texts form one group.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, including all their duplicate rows.

    Null and empty texts are kept. If the benchmark is empty, nothing is dropped.
    """
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight; ``epoch`` numbers the repetitions.

    A null source sorts last, null and empty texts have zero weight, and duplicate rows are sampled together.
    """
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return plan_mix(docs, weights, [queries.MIX_BUDGET], queries.MAX_REPEATS).take(
        docs, queries.MIX_BUDGET
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each is written below ``spark.checkpoint.dir`` and read again."""
    return _run_stages(spark, sf_dir, STAGES)


def _run_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Run ``stages``, cleaning up each one's scratch input so at most two corpus copies exist at once."""
    if not stages:
        return queries.read(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    output_path = new_scratch_path(spark, name)
    with temporary_scratch():
        stage(spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir).write.parquet(
            output_path
        )
    return spark.read.parquet(output_path)


if __name__ == "__main__":
    run_job_cli(run)
