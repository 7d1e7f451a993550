"""Score document quality by combining a text classifier with host and path priors.

A logistic classifier gives the *evidence* from the text, as a log likelihood ratio. The *prior* is the
expected fraction of good documents at the same host and path, from a hierarchical beta-binomial model:
each path is shrunk towards its host and each host towards the corpus, with more shrinkage for smaller
groups. The prior strengths are estimated from the observed variation between paths and between hosts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import map_texts, text_as_string
from pricewright.llm.documents import DOC_KEY, key_columns, exclude_documents
from pricewright.llm.text_features import FEATURES, extract_features
from pricewright.llm.urls import extract_host, extract_path
from pricewright.operators.joins import lookup, salted_lookup
from pricewright.sources.scratch import materialize

MAX_EXAMPLES = 50_000
"""Default maximum number of labelled documents used to fit the classifier."""

_RIDGE_PENALTY = 1.0
_MIN_STDDEV = 0.05
_NEWTON_STEPS = 50
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic model of document quality, with log odds linear in the features and their square roots."""

    weights: np.ndarray
    intercept: float
    training_log_odds: float

    def log_odds(self, features: Column) -> Column:
        terms = [features[i] for i in range(len(FEATURES))]
        terms += [F.sqrt(term) for term in terms]
        return sum(
            (float(weight) * term for weight, term in zip(self.weights, terms)),
            F.lit(self.intercept),
        )


def extract_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's host and top-level directory, for use as the documents' ``host`` and ``path``."""
    return extract_host(url), F.regexp_extract(extract_path(url), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``host_prior``, ``path_prior``, ``score`` and ``keep`` per document.

    ``labels`` assigns a ``quality`` of 0 or 1 to a subset of ``doc_id``s. The classifier is fitted on at
    most ``max_examples`` of them, sampled by hash; the priors use all documents. ``text_score`` is the
    probability of being good given the text alone, and ``score`` also conditions on host and path.
    ``keep`` is true if ``score`` is at least ``threshold``. Each document is left out of its own prior.

    A text that is null or has no words scores 0 and is excluded from the priors. A null host or path is
    treated as its own group. Null labels are ignored and conflicting ones averaged. Without labels every
    text scores 0.5. Empty input returns no rows.
    """
    scored = _compute_scores(docs, labels, host, path, max_examples)
    keep = (F.col("score") >= threshold).alias("keep")
    return scored.select(
        "id.doc_id", "text_score", "host_prior", "path_prior", "score", keep
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Drop the documents that ``score_quality`` rejects, along with any rows that have the same id and text."""
    return exclude_documents(
        docs,
        _compute_scores(docs, labels, host, path, max_examples).where(
            F.col("score") < threshold
        ),
    )


def fit_classifier(features: np.ndarray, quality: np.ndarray) -> QualityClassifier:
    """Fit a ridge logistic regression on standardised terms using Newton's method."""
    terms = np.hstack([features, np.sqrt(features)])
    if not len(terms):
        return QualityClassifier(np.zeros(terms.shape[1]), 0.0, 0.0)
    mean = terms.mean(axis=0)
    stddev = np.maximum(terms.std(axis=0), _MIN_STDDEV)
    design = np.column_stack([np.ones(len(terms)), (terms - mean) / stddev])
    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = (design.T * probs * (1 - probs)) @ design + _RIDGE_PENALTY * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(
            hessian, design.T @ (quality - probs) - _RIDGE_PENALTY * coefs
        )
        coefs += step / max(np.abs(step).max(), 1.0)
        if np.abs(step).max() < 1e-9:
            break
    weights = coefs[1:] / stddev
    odds = (quality.sum() + 1) / ((1 - quality).sum() + 1)
    return QualityClassifier(weights, float(coefs[0] - weights @ mean), math.log(odds))


def _compute_scores(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, max_examples: int
) -> DataFrame:
    def extract_batch_features(texts: list[str]) -> dict[str, pa.Array]:
        return {
            "features": pa.array(
                [extract_features(text) for text in texts], pa.list_(pa.float32())
            )
        }

    site_cols = [
        F.struct(host.alias("name")).alias("host"),
        F.struct(path.alias("name")).alias("path"),
    ]
    rows = map_texts(
        docs.select(*key_columns(), *site_cols, text_as_string()),
        extract_batch_features,
        "features array<float>",
    )
    rows = materialize(rows, "features")
    classifier = fit_classifier(*_sample_training_examples(rows, labels, max_examples))
    rows = rows.select(
        *DOC_KEY,
        "host",
        "path",
        classifier.log_odds(F.col("features")).alias("log_odds"),
    )
    rows = rows.withColumn("text_score", _sigmoid(F.col("log_odds")))

    paths, strength = _paths_with_host_priors(rows)
    doc_good = F.coalesce("text_score", F.lit(0.0))
    doc_n = F.isnotnull("text_score").cast("int")
    prior = _shrink_to_prior(
        F.col("good") - doc_good, F.col("n") - doc_n, F.col("host_prior"), strength
    )
    evidence = F.col("log_odds") - classifier.training_log_odds
    score = F.coalesce(
        F.round(_sigmoid(evidence + _logit(F.col("path_prior"))), 9), F.lit(0.0)
    )
    with_priors = salted_lookup(rows, paths, ["host", "path"]).withColumn(
        "path_prior", prior
    )
    return with_priors.withColumns({"score": score, "text_score": doc_good})


def _sample_training_examples(
    rows: DataFrame, labels: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and labels of the ``limit`` labelled documents with the lowest hashes."""
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("quality"))
        .dropna()
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64(*DOC_KEY), 11) / 2**53
    doc_features = (
        rows.select("id.doc_id", "features", uniform_hash.alias("draw"))
        .dropna()
        .distinct()
    )
    labelled = materialize(doc_features.join(mean_labels, "doc_id"), "examples")
    candidates = labelled.where(F.col("draw") * labelled.count() < 2 * limit + 100)
    sample = candidates.orderBy("draw").limit(limit).toArrow()
    features = sample["features"].combine_chunks().flatten().to_numpy().astype(float)
    return features.reshape(-1, len(FEATURES)), sample["quality"].to_numpy()


def _paths_with_host_priors(rows: DataFrame) -> tuple[DataFrame, float]:
    """Return each path's ``n``, expected ``good`` count and ``host_prior``, plus that prior's strength."""
    good = F.coalesce(F.sum("text_score"), F.lit(0.0)).alias("good")
    paths = materialize(
        rows.groupBy("host", "path").agg(F.count("text_score").alias("n"), good),
        "paths",
    )
    path_strength = _estimate_prior_strength(paths, ["host"])

    weight = _effective_weight(path_strength)
    paths = paths.withColumns(
        {"told": F.col("n") * weight, "told_good": F.col("good") * weight}
    )
    hosts = paths.groupBy("host").agg(
        F.sum("told").alias("n"), F.sum("told_good").alias("good")
    )
    hosts = materialize(hosts, "hosts")
    host_strength = _estimate_prior_strength(hosts, [])
    weight = _effective_weight(host_strength)
    corpus_prior = hosts.agg(
        (F.sum(F.col("good") * weight) + 1) / (F.sum(F.col("n") * weight) + 2)
    ).first()[0]

    host_totals = hosts.selectExpr("host", "n AS host_n", "good AS host_good")
    sibling_totals = F.col("host_good") - F.col("told_good"), F.col("host_n") - F.col(
        "told"
    )
    prior = _shrink_to_prior(
        *sibling_totals, F.lit(corpus_prior or 0.5), host_strength
    ).alias("host_prior")
    priors = lookup(paths, host_totals, ["host"]).select(
        "host", "path", "n", "good", prior
    )
    return materialize(priors, "priors"), path_strength


def _estimate_prior_strength(groups: DataFrame, parent_keys: list[str]) -> float:
    """Estimate the strength of a parent's prior on each of its ``groups``, as a pseudo-count of documents.

    Uses the method of moments: the overdispersion between groups gives the intraclass correlation,
    which is 1 / (1 + strength).
    """
    n, good = F.col("n").cast("double"), F.col("good")
    total, dof = F.sum(n), F.count("*") - 1
    variance = F.sum(good) / total * (1 - F.sum(good) / total)
    excess = F.sum(good * good / n) - F.sum(good) * F.sum(good) / total - dof * variance
    max_excess = variance * (total - F.sum(n * n) / total - dof)
    parents = (
        groups.where(n > 0)
        .groupBy(*parent_keys)
        .agg(excess.alias("excess"), max_excess.alias("possible"))
    )
    excess, max_excess = (
        value or 0.0
        for value in parents.agg(F.sum("excess"), F.sum("possible")).first()
    )
    correlation = excess / max_excess if max_excess > _MIN_PROBABILITY else 0.0
    return 1 / min(max(correlation, _MIN_PROBABILITY), 0.5) - 1


def _effective_weight(strength: float) -> Column:
    """Return each document's weight in the parent estimate, discounted for correlation in its group of ``n``."""
    return (1 + strength) / (F.col("n") + strength)


def _shrink_to_prior(good: Column, n: Column, prior: Column, strength: float) -> Column:
    return (good + strength * prior) / (n + strength)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    return F.log(
        (probability + _MIN_PROBABILITY) / (1 - probability + _MIN_PROBABILITY)
    )
