"""Predict which open lines will be invoiced soon, so their prices can be corrected first."""

from __future__ import annotations

from datetime import date
from functools import partial
from operator import add

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.conditions import holds, is_pending
from pricewright.functions.money import zero_if_null
from pricewright.functions.times import utc_day
from pricewright.operators.joins import lookup, union_all, join_aggregates
from pricewright.operators.lines import join_orders, join_products
from pricewright.schema import HEADERS, LINE_KEY, LINES, ORDER_KEY, POSTINGS, PRODUCTS
from pricewright.session import run_concurrently
from pricewright.sources.book import Source, open_book
from pricewright.sources.scratch import materialize

FOLDS = 3

_AGE_STEP_DAYS = 14
_MAX_AGE_DAYS = 730
# Issue dates older than this are placeholders.
_MAX_PLAUSIBLE_DAYS = 3650


def invoice_soon_model(
    spark: SparkSession,
    source: Source,
    start: date = date(2026, 1, 1),
    end: date = date(2026, 2, 1),
) -> DataFrame:
    """Return each open line with an ``invoiced`` label for the UTC range [``start``, ``end``) and
    its ``probability``, predicted from the order book alone.

    Predictions are out-of-fold: orders are hashed into folds, and each fold is scored by a logistic
    regression trained on the others, which prevents label leakage within an order. Lines with
    identical features are aggregated into one weighted *profile*. Training and scoring use only
    profiles, so their cost does not grow with the number of lines.
    """
    book = open_book(spark, source).require(LINES, HEADERS, PRODUCTS, POSTINGS)
    posting_date = utc_day("posted_at")
    is_invoice = (F.col("posting_type") == "invoice") & (F.col("qty") > 0)
    invoices = book[POSTINGS].where(
        is_invoice & (posting_date >= start) & (posting_date < end)
    )

    features = _build_features(start)
    lines = join_orders(book[LINES].where(is_pending()), book[HEADERS], book, "left")
    lines = join_products(lines, book[PRODUCTS], book, "left")
    examples = join_aggregates(
        lines, invoices, LINE_KEY, F.count("*").alias("invoices")
    ).select(
        *LINE_KEY,
        F.col("invoices").isNotNull().alias("invoiced"),
        F.pmod(F.xxhash64(*ORDER_KEY), F.lit(FOLDS)).alias("fold"),
        *(value.alias(name) for name, value in features.items()),
    )
    examples = materialize(examples, "examples")

    profile_key = ["fold", *features]
    profiles = examples.groupBy(
        *profile_key, F.col("invoiced").cast("double").alias("label")
    ).count()
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=1 << 12
    )
    profiles = hasher.transform(materialize(profiles, "profiles"))
    fold_scores = run_concurrently(
        spark, *(partial(_score_fold, profiles, fold) for fold in range(FOLDS))
    )
    profile_scores = (
        union_all(fold_scores)
        .groupBy(profile_key)
        .agg(F.max("score").alias("probability"))
    )
    return lookup(examples, profile_scores, profile_key).select(
        *LINE_KEY, "invoiced", "probability"
    )


def _build_features(as_of_date: date) -> dict[str, Column]:
    """Build non-null feature columns for a line joined to its header and product."""
    age_days = F.datediff(F.lit(as_of_date), "issue_date")
    has_valid_date = holds(age_days <= _MAX_PLAUSIBLE_DAYS)
    age_bucket = F.floor(
        F.greatest(F.least(age_days, F.lit(_MAX_AGE_DAYS)), F.lit(0)) / _AGE_STEP_DAYS
    )
    return {
        "kind_of_order": F.upper("order_type"),
        "kind_of_product": F.coalesce(F.upper("product_type"), F.lit("")),
        "is_dated": has_valid_date,
        "age": F.when(has_valid_date, age_bucket).otherwise(0),
        "partly_delivered": F.col("qty_delivered") > 0,
        "partly_invoiced": F.col("qty_invoiced") > 0,
        "has_quantity": F.col("qty_ordered") > 0,
    }


def _score_fold(profiles: DataFrame, fold: int) -> DataFrame:
    """Return one fold's profiles with a ``score`` from a model trained on the other folds."""
    held_out = profiles.where(F.col("fold") == fold)
    training = profiles.where(F.col("fold") != fold)
    if training.isEmpty():
        return held_out.withColumn("score", F.lit(0.5))
    estimator = LogisticRegression(
        weightCol="count", family="binomial", regParam=1e-3, tol=1e-4
    )
    return held_out.withColumn("score", _predict_probability(estimator.fit(training)))


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Compute the probability for the sparse ``features`` column directly from the model coefficients.

    ``model.transform`` would serialize the training summary, and with it the session, to the executors,
    which fails in Spark 4.1 once the session has observed any metric.
    """
    weights = [
        (index, weight)
        for index, weight in enumerate(model.coefficients.toArray())
        if weight
    ]
    weight_map = F.create_map(*(F.lit(item) for entry in weights for item in entry))
    weight_map, features = weight_map.cast("map<int, double>"), F.unwrap_udt("features")
    terms = F.zip_with(
        features["indices"],
        features["values"],
        lambda index, value: zero_if_null(F.try_element_at(weight_map, index)) * value,
    )
    return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(model.intercept), add)))
