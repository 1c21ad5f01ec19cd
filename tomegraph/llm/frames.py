"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    struct,
)

from tomegraph.operators.skew import SALT_COLUMN, HotKeys
from tomegraph.scratch import MaterializedTable, save
from tomegraph.session import get_hot_key_threshold, temporary_settings

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_bytes(name: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(column(name).cast("string"), lit("")).cast("binary")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores as needed to avoid a collision with the columns of ``rows``."""
    existing_names = {col_name.lower() for col_name in rows.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def expand_struct(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of ``struct_expr`` as top-level columns, replacing any with the same names.

    The struct is evaluated once per row, even if the caller later filters on one of its fields.
    """
    temp_col = unique_column_name(rows, "record")
    df = rows.select("*", explode(array(struct_expr)).alias(temp_col))
    field_names = {name.lower() for name in df.schema[temp_col].dataType.names}
    return df.select(
        *(column(name) for name in rows.columns if name.lower() not in field_names),
        f"{temp_col}.*",
    )


def deduplicate_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deduplicate ``docs`` by ID, keeping the row whose text sorts last. All rows with a null ID are kept.

    The duplicate check reads only the ID column, so a table with unique IDs avoids a full shuffle.
    """
    doc_id = column(id_col)
    duplicate_ids = (
        docs.filter(doc_id.isNotNull())
        .groupBy(doc_id.alias("id"))
        .count()
        .filter("count > 1")
    )
    if not duplicate_ids.count():
        return docs
    row_num = unique_column_name(docs, "place")
    window = Window.partitionBy(doc_id).orderBy(
        column(text_col).desc(), struct("*").cast("string")
    )
    deduped = (
        docs.filter(doc_id.isNotNull())
        .withColumn(row_num, row_number().over(window))
        .filter(col(row_num) == 1)
    )
    return materialize(
        deduped.drop(row_num).unionByName(docs.filter(doc_id.isNull()))
    ).rows


def materialize(rows: DataFrame, **metrics: Column) -> MaterializedTable:
    """Write ``rows`` to the shared scratch directory and clean up the upstream shuffle files.

    A multi-step job then needs only enough disk space for its largest step, rather than for all steps combined.
    """
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return save(rows, **metrics)


def materialize_groups(groups: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize a table with one row per key and the group size in ``count``, for ``skew_join_groups``."""
    return materialize(groups, largest=expr("nvl(max(count), 0)"), **metrics)


def skew_join_groups(
    members: DataFrame,
    groups: MaterializedTable,
    keys: Sequence[str],
    how: str = "inner",
    details: DataFrame | None = None,
) -> DataFrame:
    """Join ``members`` to ``groups``, or to ``details`` if given, salting hot keys to mitigate skew."""
    details = groups.rows if details is None else details
    hot_key_threshold = get_hot_key_threshold(members.sparkSession)
    if groups.totals["largest"] <= hot_key_threshold:
        return members.join(details, list(keys), how)
    hot_keys = HotKeys.among(groups.rows, keys, hot_key_threshold)
    return (
        hot_keys.split(members)
        .join(hot_keys.replicate(details), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )
