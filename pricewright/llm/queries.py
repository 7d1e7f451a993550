"""Jobs that run each operator with production settings on a folder of ``<table>.parquet`` datasets."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.decontamination import find_leaks
from pricewright.llm.language_id import identify_languages, train_profiles
from pricewright.llm.language_model import score_documents, train_language_model
from pricewright.llm.mixing import plan_mix, assign_cyclic_weights
from pricewright.llm.neighbours import nearest_neighbours
from pricewright.llm.pseudonyms import pseudonymize
from pricewright.llm.quality import score_quality
from pricewright.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, scan_secrets
from pricewright.llm.simhash import near_duplicate_groups
from pricewright.llm.urls import UrlRule, classify_urls

log = logging.getLogger(__name__)

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
SMALLER_BUDGETS = (0.5, 1.0)
MAX_REPEATS = 2

SITE_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

SECRET_CONFIG_KEY = "spark.pricewright.pseudonym.secret"
TRIAL_KEY = "for trial runs only"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def default_site_columns() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as the host and path columns for documents that have no URL."""
    return F.col("source"), F.col("lang")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on six of seven folds."""
    docs = read(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, folder: str, listed: DataFrame) -> DataFrame:
    """Classify each page as allowed or blocked, using the site rules and the ``listed`` URLs."""
    classified = classify_urls(
        read(spark, folder, "pages").select("page_id", "url"), listed, SITE_RULES
    )
    return classified.drop("url")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on four of five folds."""
    docs = read(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    predicted = identify_languages(docs, train_profiles(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key configured under ``SECRET_CONFIG_KEY``."""
    if not (key := spark.conf.get(SECRET_CONFIG_KEY, None)):
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", SECRET_CONFIG_KEY
        )
    docs = pseudonymize(
        read(spark, folder, "documents").select("doc_id", "text"), key or TRIAL_KEY
    )
    return docs.withColumn("n_pii", F.size("pii").cast("long"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix and to its nested smaller mixes."""
    docs = read(spark, folder, "documents")
    mix = plan_mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        [MIX_BUDGET, *SMALLER_BUDGETS],
        MAX_REPEATS,
    )
    word_counts = F.transform("copies", lambda copies: copies * F.col("size"))
    return mix.shares().select(
        "doc_id",
        "size",
        "source_size",
        F.col("targets")[0].alias("target"),
        word_counts[0].alias("taken"),
        F.slice(word_counts, 2, len(SMALLER_BUDGETS)).alias("taken_by_smaller_mixes"),
    )


def quality_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, based on its text and site, and whether to keep it."""
    return score_quality(
        read(spark, folder, "documents"),
        read(spark, folder, "labels"),
        *default_site_columns(),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the benchmark items that it quotes."""
    return find_leaks(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's pattern-matched secrets, plus all its secret spans."""
    spans = F.col("spans")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    digest = F.sha2(
        format_spans(F.filter(spans, lambda span: span.kind != RANDOM_KIND)), 256
    )
    findings = scan_secrets(read(spark, folder, "documents"))
    return findings.select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        digest.alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth vector, with recall measured on a query sample."""
    vectors = read(spark, folder, "embeddings")
    result = nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
    return result.neighbours.withColumn("sample_recall", F.lit(result.recall))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
