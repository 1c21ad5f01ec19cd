"""Jobs that train, apply and evaluate models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tomegraph.jobs.outcome import JobResult, finish_job
from tomegraph.operators import archetypes, classifier, suggestions
from tomegraph.operators.linking import school_profiles
from tomegraph.operators.repertoires import Repertoires
from tomegraph.scratch import save
from tomegraph.sources.documents import parse_valid_documents
from tomegraph.sources.json_files import write_json_lines


def classify_schools(docs: DataFrame, test_every: int = 5) -> JobResult:
    """Predict every document's school from its description, and report the accuracy on held-out documents.

    Labelled documents whose ``doc_id`` is a multiple of ``test_every`` are held out as the test set.
    """
    spells = parse_valid_documents(docs, "school", "description").selectExpr(
        "doc_id", "nullif(school.value, '') AS school", "description"
    )
    split = f"CASE WHEN school IS NULL THEN 'unlabelled' WHEN doc_id % {test_every} = 0 THEN 'test' ELSE 'train' END"
    examples = save(spells.withColumn("role", expr(split))).rows
    model = classifier.train_school_model(examples.filter("role = 'train'"))
    predictions = save(
        classifier.predict_schools(examples, model).select(
            "doc_id", "role", "school", "predicted"
        ),
        n_test=expr("count_if(role = 'test')"),
        accuracy=expr("avg(if(role = 'test', int(predicted <=> school), NULL))"),
    )
    return finish_job("classify_schools", predictions.rows, **predictions.totals)


def suggest_spells(creatures: DataFrame, n: int = 10) -> JobResult:
    """Recommend ``n`` spells for each creature and report the hit rate on held-out spells."""
    holdout = suggestions.hold_out_spells(creatures)
    training_data = Repertoires.of(
        holdout.visible.withColumnRenamed("creature", "link")
    )
    top_n_df = suggestions.suggest_spells(training_data, n).withColumnRenamed(
        "link", "creature"
    )
    recommendations = save(
        top_n_df.join(holdout.creatures.rows, "creature").select(
            "link", "position", "spell", "hidden_spell"
        ),
        n_recovered=expr("count_if(spell = hidden_spell)"),
    )
    n_held_out = holdout.creatures.totals["n_hidden"]
    hit_rate = (
        recommendations.totals["n_recovered"] / n_held_out if n_held_out else None
    )
    return finish_job(
        "suggest_spells",
        recommendations.rows,
        n_hidden=n_held_out,
        share_recovered=hit_rate,
    )


def find_archetypes(
    creatures: DataFrame, docs: DataFrame, output: str, k: int = 8
) -> JobResult:
    """Cluster creatures by school profile and write each cluster's size and centroid to a new directory."""
    profiles = school_profiles(
        creatures, parse_valid_documents(docs, "title", "school")
    )
    assignments, clusters, iterations = archetypes.cluster_profiles(profiles, k)
    write_json_lines(clusters, output)
    return finish_job(
        "find_archetypes",
        assignments,
        settled_after_iterations=iterations,
        output=output,
    )
