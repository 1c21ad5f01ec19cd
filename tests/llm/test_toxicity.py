"""Tests for training the toxicity classifier on confirmed positives. All toxic terms are synthetic."""

import random
import zlib
from statistics import mean

import numpy as np
from pyspark.sql.functions import col, explode, lit, sequence, when

from tests.llm import plain
from tests.support import Tables, data_folder
from tomegraph.llm.queries import toxicity_scores
from tomegraph.llm.tables import is_held_out, fit_toxicity_model
from tomegraph.llm.toxicity import drop_toxic, train_toxicity


def _make_corpus(n_docs):
    """Generate (doc_id, text) rows in which every fifth document contains toxic terms."""
    rng = random.Random(3)
    toxic_terms = ["grumbuggle", "grumbuggler", "snarf", "Dolt!", "wretchling"]
    return [
        (
            n,
            " ".join(
                [
                    plain.generate_text(n, rng.randint(20, 300)),
                    *rng.choices(toxic_terms, k=3 * (n % 5 == 0)),
                ]
            ),
        )
        for n in range(n_docs)
    ]


def test_held_out_accuracy(spark):
    tables = Tables(data_folder("sf0.1"))
    rows = {row.doc_id: row for row in toxicity_scores(spark, tables.folder).collect()}
    assert len(rows) == len(tables.rows("documents"))
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labeled_rows = [
        (label["toxic"], rows[label["doc_id"]]) for label in tables.rows("labels")
    ]
    assert (
        mean(row.predicted for toxic, row in labeled_rows if row.held_out and toxic)
        >= 0.85
    )
    assert (
        mean(row.predicted for toxic, row in labeled_rows if row.held_out and not toxic)
        <= 0.01
    )


def test_drops_unlabeled_toxic_documents_and_keeps_edge_case_rows(spark, frame):
    edge_cases = [
        (None, None),
        (None, "harmless"),
        (-1, ""),
        (-1, ""),
        (-2, plain.generate_text("long", 100_000)),
    ]
    docs = frame(_make_corpus(1500) + edge_cases, "id", "toxic")
    positives = spark.range(0, 1500, 20).selectExpr(
        "explode(array(id, id, NULL)) AS doc_id"
    )
    filtered = drop_toxic(
        docs, train_toxicity(docs, positives, prior=0.2, shard_documents=800)
    )
    assert filtered.columns == docs.columns
    ids = [row.doc_id for row in filtered.select("doc_id").collect()]
    false_negatives = set(ids) & set(range(0, 1500, 5))
    assert [n for n in ids if n not in false_negatives] == [
        n for n, _ in _make_corpus(1500) + edge_cases if n is None or n % 5
    ]
    assert len(false_negatives) <= 0.02 * 300


def test_held_out_labels_do_not_leak_into_training(spark, frame):
    docs = frame(_make_corpus(500))
    labels = spark.range(500).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    flipped = labels.withColumn(
        "toxic", when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    model = fit_toxicity_model(docs, labels)
    retrained = fit_toxicity_model(docs.repartition(3), flipped)
    assert (
        len(model.weights)
        and np.array_equal(model.weights, retrained.weights)
        and model.bias == retrained.bias
    )


def test_keeps_all_documents_without_confirmed_positives(frame):
    docs = frame(_make_corpus(10))
    assert (
        drop_toxic(docs, train_toxicity(docs, docs.limit(0), prior=0.1)).count() == 10
    )


def test_all_positive_labels_do_not_flag_every_document(frame):
    docs = frame([(n, "dolt") for n in range(1, 4)] + [(4, "harmless"), (5, None)])
    model = fit_toxicity_model(
        docs, docs.filter("doc_id < 4").selectExpr("doc_id", "1 AS toxic")
    )
    assert {4, 5} <= {row.doc_id for row in drop_toxic(docs, model).collect()}


def test_labels_are_deduplicated(spark, frame):
    docs = frame(_make_corpus(500))
    labels = spark.range(500).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    duplicates = labels.filter("doc_id IN (5, 10, 15)").withColumn(
        "copy", explode(sequence(lit(1), lit(200)))
    )
    model = fit_toxicity_model(docs, labels)
    retrained = fit_toxicity_model(docs, labels.union(duplicates.drop("copy")))
    assert (
        len(model.weights)
        and np.array_equal(model.weights, retrained.weights)
        and model.bias == retrained.bias
    )


def test_feature_selection_prefers_rare_toxic_term_to_frequent_words(frame):
    common_text = " ".join(f"w{n} w{n}" for n in range(50))
    docs = frame([(n, common_text + " dolt dolt" * (n < 20)) for n in range(400)])
    model = train_toxicity(
        docs, docs.filter("doc_id < 30"), prior=0.075, max_features=2
    )
    assert len(model.features) == 2
    assert {row.doc_id for row in drop_toxic(docs, model).collect()} == set(
        range(20, 400)
    )
