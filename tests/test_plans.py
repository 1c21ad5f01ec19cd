"""Tests for physical plan properties that matter at scale, and for invariants shared by all queries."""

import pytest
from pyspark.sql.functions import count

from tests.support import assert_same_rows, parametrize_queries
from tomegraph.operators import index, spells
from tomegraph.operators.graph import aggregate_messages, partitioned_links
from tomegraph.operators.skew import skew_join
from tomegraph.plans import (
    bestiary,
    creatures,
    inputs,
    pages,
    spell_documents,
    spell_graph,
)
from tomegraph.plans.catalog import all_queries
from tomegraph.scratch import checkpoint
from tomegraph.session import HOT_KEY_ROWS, temporary_settings
from tomegraph.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    """Yield a function returning a DataFrame's physical plan. Input repartitioning is skipped, as for large inputs."""
    monkeypatch.setattr(inputs, "spread", lambda df: df)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with temporary_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        yield explain


def test_inverted_index_prunes_unused_columns(spark, odd, plan_of):
    plan = plan_of(index.build_inverted_index(inputs.creatures(spark, odd.folder)))
    assert (
        "ReadSchema: struct<name:string,spells:array<string>>" in plan
        and "partial_collect_list" in plan
    )


def test_build_spells_scans_and_parses_pages_once(spark, odd, plan_of):
    plan = plan_of(spells.build_spells(read_table(spark, odd.folder, "spell_pages")))
    assert (
        plan.count("FileScan")
        == plan.count("ArrowEvalPython")
        == plan.count("ReusedExchange")
        == 1
    )
    assert not any("html" in line for line in plan.splitlines() if "max_by" in line)


def test_link_queries_avoid_python_udfs_and_push_down_url_filters(spark, odd, plan_of):
    assert "Python" not in plan_of(pages.broken_links(spark, odd.folder))
    assert "StringEndsWith(url,/monster-listings/)" in plan_of(
        bestiary.bestiary_seed_audit(spark, odd.folder)
    )


def test_anti_join_is_not_pushed_below_skew_reducing_aggregate(
    spark, as_on_large_data, plan_of
):
    distinct_ids = spark.range(99).selectExpr("id % 2 AS id").distinct()
    plan = plan_of(skew_join(distinct_ids, spark.range(1), "id", "left_anti"))
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate")


def test_send_shuffles_only_the_hub_vertex_rank(spark):
    edges = spark.range(900).selectExpr("if(id % 3 = 0, 0, id) AS src", "id AS dst")
    with temporary_settings(spark, {HOT_KEY_ROWS: 10}), partitioned_links(
        edges, 900
    ) as links:
        messages = links.send(
            checkpoint(aggregate_messages(links.rows, count("*").alias("n")))
        )
        assert len(messages.collect()) == 900
        assert _count_shuffled_rows(messages._jdf.queryExecution().executedPlan()) == 3


def _count_shuffled_rows(node):
    n_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return n_written + sum(
        _count_shuffled_rows(node.children().apply(n))
        for n in range(node.children().size())
    )


@parametrize_queries(
    creatures.creature_archetypes,
    spell_documents.spell_school_classifier,
    spell_graph.spell_graph_communities,
)
@pytest.mark.parametrize("tables", ["delivered"], indirect=True)
def test_model_results_do_not_depend_on_partitioning(spark, result, query, tables):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    ):
        assert_same_rows(query(spark, tables.folder), result.collect())


@parametrize_queries(*all_queries().values())
@pytest.mark.parametrize("tables", ["empty"], indirect=True)
def test_empty_input_returns_no_rows(result, query):
    is_summary_query = query is spell_documents.spell_search_funnel
    assert (
        result.filter("n_passing > 0") if is_summary_query else result
    ).collect() == []
