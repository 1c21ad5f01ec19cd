"""Per-key aggregations that reduce each key's rows map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
)

from tomegraph.operators.ordering import number_rows
from tomegraph.operators.skew import skew_join
from tomegraph.scratch import save

PAGE_COLUMNS = ("page", "n_pages")


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by the ``order`` columns."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("_newest")
    return rows.groupBy(*keys).agg(latest_row).select(*keys, "_newest.*")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based ``position``.

    Spark applies the limit before the shuffle, so a key's task receives ``n`` rows per upstream task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(f"position <= {n}")


def collect_sorted_lists(
    pairs: DataFrame,
    keys: Sequence[str],
    value_col: str,
    list_col: str,
    count_col: str,
    *extra_aggs: Column,
    page_size: int = 0,
) -> DataFrame:
    """Collect each key's values into the sorted array ``list_col``, with their ``count_col`` and any ``extra_aggs``.

    Deduplicate ``pairs`` first, so that a key's task processes no more values than it returns. Each list is
    one row and must fit in memory. Setting ``page_size`` lifts that limit: each key then has ``n_pages`` rows
    of at most ``page_size`` values, which form the full list when ordered by the 0-based ``page``.
    """
    if page_size:
        pairs = _with_page_numbers(pairs, keys, value_col, page_size)
        keys = [*keys, *PAGE_COLUMNS]
    list_agg = sort_array(collect_list(value_col)).alias(list_col)
    return pairs.groupBy(*keys).agg(
        list_agg, count(value_col).alias(count_col), *extra_aggs
    )


def _with_page_numbers(
    pairs: DataFrame, keys: Sequence[str], value_col: str, page_size: int
) -> DataFrame:
    """Add ``page`` and ``n_pages`` to each row.

    Only groups larger than ``page_size`` are numbered, using a range-partitioned sort that distributes even
    a single key across all tasks.
    """
    pairs = save(pairs).rows
    large_groups = save(
        pairs.groupBy(*keys)
        .agg(count("*").alias("_length"))
        .filter(col("_length") > page_size)
    )
    single_page_cols = {"page": lit(0), "n_pages": lit(1)}
    if not large_groups.n_rows:
        return pairs.withColumns(single_page_cols)
    numbered = number_rows(
        skew_join(pairs, large_groups, keys).orderBy(*keys, value_col)
    ).rows
    group_offsets = numbered.groupBy(*keys).agg(F.min("position").alias("_start"))
    paginated = skew_join(numbered, group_offsets, keys).selectExpr(
        *pairs.columns,
        f"int((position - _start) div {page_size}) AS page",
        f"int(ceil(_length / {page_size})) AS n_pages",
    )
    return paginated.unionByName(
        skew_join(pairs, large_groups, keys, "left_anti").withColumns(single_page_cols)
    )
