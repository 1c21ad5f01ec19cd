"""Predict a spell's school from its description using naive Bayes with chi-squared feature selection.

The model is stored as a DataFrame, so there is no limit on vocabulary size or the number of schools.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from tomegraph.operators.catalogue import explode_description_words
from tomegraph.operators.skew import skew_join
from tomegraph.scratch import save

# Scores are fixed-point integers in this unit, because floating-point sums would depend on partitioning.
_FIXED_POINT_UNIT = 1e-9

_SMOOTHING_PSEUDOCOUNT = 8
_SIGNIFICANCE_Z_SCORE = 3


class SchoolModel(NamedTuple):
    """``weights`` has ``word``, ``label``, ``weight`` and the log ``prior`` relative to the majority class, ``commonest``."""

    weights: DataFrame
    commonest: str | None


def train_school_model(training_data: DataFrame) -> SchoolModel:
    """Train a naive Bayes model to predict ``school`` from the words in ``description``.

    A word is selected if a chi-squared test finds that its frequency depends on the school. Its weight for a
    school is the log ratio of its smoothed likelihood to the likelihood it would have with a zero count there.
    """
    examples = training_data.selectExpr("school AS label", "description")
    word_counts = save(
        explode_description_words(examples).groupBy("word", "label").count(),
        n_uses=expr("nvl(sum(count), 1)"),
    )
    token_shares = word_counts.rows.groupBy("label").agg(
        (F.sum("count") / word_counts.totals["n_uses"]).alias("share")
    )
    label_stats = save(
        examples.groupBy("label")
        .agg(count("*").alias("n_docs"))
        .join(token_shares, "label", "left"),
        commonest=expr("min(struct(-n_docs, label)).label"),
        most_docs=expr("nvl(max(n_docs), 1)"),
    )
    weights = skew_join(word_counts.rows, label_stats, "label").selectExpr(
        "word",
        "label",
        f"bigint(log1p(count / ({_SMOOTHING_PSEUDOCOUNT} * share)) / {_FIXED_POINT_UNIT}) AS weight",
        f"bigint(ln(n_docs / {label_stats.totals['most_docs']}) / {_FIXED_POINT_UNIT}) AS prior",
        "sum(count) OVER (PARTITION BY word) AS total",
        "sum(rint(pow(count, 2) / share)) OVER (PARTITION BY word) AS squares",
    )
    degrees_of_freedom = max(label_stats.n_rows - 1, 0)
    threshold = (
        degrees_of_freedom + _SIGNIFICANCE_Z_SCORE * (2 * degrees_of_freedom) ** 0.5
    )
    selected_weights = weights.filter(f"squares / total - total > {threshold}D").drop(
        "total", "squares"
    )
    return SchoolModel(selected_weights, label_stats.totals["commonest"])


def predict_schools(spells: DataFrame, model: SchoolModel) -> DataFrame:
    """Add ``predicted``: the top-scoring school per ``doc_id``, or the majority class if no score is positive."""
    tokens = save(
        explode_description_words(spells.select("doc_id", "description"))
    ).rows
    weighted_tokens = skew_join(tokens, model.weights, "word")
    scores = weighted_tokens.groupBy("doc_id", "label").agg(
        expr("sum(weight) + max(prior) AS score")
    )
    predictions = (
        scores.filter("score > 0")
        .groupBy("doc_id")
        .agg(expr("min(struct(-score, label)).label AS predicted"))
    )
    return spells.join(predictions, "doc_id", "left").withColumn(
        "predicted", coalesce("predicted", lit(model.commonest))
    )
