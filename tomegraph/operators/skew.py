"""Joins that handle data skew by broadcasting or by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod, xxhash64

from tomegraph.scratch import MaterializedTable, save
from tomegraph.session import broadcast_limit, get_hot_key_threshold

SALT_COLUMN = "_slice"

# A key outside the 10,000 most frequent has under 0.01% of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 50_000


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key.

    The table has two numbers for each of at most ``_MAX_HOT_KEYS`` keys, so it is safe to broadcast. Keys
    are identified by hash; a collision only causes a non-hot key to be salted too.
    """

    keys: Sequence[str]
    slices: DataFrame

    @classmethod
    def among(
        cls, counts: DataFrame, keys: Sequence[str], rows_per_slice: int
    ) -> HotKeys | None:
        """Detect hot keys in ``counts`` (one row per key with its ``count``). Return ``None`` if there are none."""
        top_keys = (
            counts.filter(f"count > {rows_per_slice}")
            .orderBy(desc("count"))
            .limit(_MAX_HOT_KEYS)
        )
        n_buckets = expr(
            f"int(least(ceil(count / {rows_per_slice}), {_MAX_SALT_BUCKETS}))"
        )
        saved = save(
            top_keys.groupBy(xxhash64(*keys).alias("_key_hash")).agg(
                F.max(n_buckets).alias("_n_slices")
            )
        )
        return cls(keys, saved.rows) if saved.n_rows else None

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to a salt bucket. The salt is a hash of the row, so it is deterministic across retries."""
        salt = pmod(F.hash(*df.columns), col("_n_slices"))
        return (
            self._with_slice_count(df).withColumn(SALT_COLUMN, salt).drop("_n_slices")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        all_salts = expr("explode(sequence(0, _n_slices - 1))")
        return (
            self._with_slice_count(df)
            .withColumn(SALT_COLUMN, all_salts)
            .drop("_n_slices")
        )

    def matching(self, df: DataFrame, is_hot: bool) -> DataFrame:
        """Return the rows with hot keys if ``is_hot`` is true, otherwise the remaining rows."""
        return (
            self._with_slice_count(df)
            .filter((col("_n_slices") > 1) == is_hot)
            .drop("_n_slices")
        )

    def _with_slice_count(self, df: DataFrame) -> DataFrame:
        joined = df.join(
            broadcast(self.slices), xxhash64(*self.keys) == col("_key_hash"), "left"
        )
        return joined.drop("_key_hash").fillna({"_n_slices": 1})


def skew_join(
    facts: DataFrame,
    other: DataFrame | MaterializedTable,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    rows_per_slice: int | None = None,
    count_keys_in: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``facts``, whose keys may be arbitrarily skewed, with ``other``.

    ``other`` is materialized first and broadcast if its uncompressed size is within the session's
    threshold. Otherwise the join keys of ``facts`` are counted and the hot keys salted. Counting takes
    an extra pass; use ``count_keys_in`` to supply a cheaper DataFrame with the same keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the rows that are copied to the slices of a hot key."
        )
    spark = facts.sparkSession
    keys = [on] if isinstance(on, str) else list(on)
    materialized = other if isinstance(other, MaterializedTable) else save(other)
    if materialized.n_bytes <= broadcast_limit(spark):
        return facts.join(broadcast(materialized.rows), keys, how)

    counts = (facts if count_keys_in is None else count_keys_in).groupBy(keys).count()
    hot_keys = HotKeys.among(
        counts, keys, rows_per_slice or get_hot_key_threshold(spark)
    )

    def merge_join(df: DataFrame, how: str) -> DataFrame:
        if hot_keys is None:
            return facts.join(df.hint("merge"), keys, how)
        return (
            hot_keys.split(facts)
            .join(hot_keys.replicate(df).hint("merge"), [*keys, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    if how in ("inner", "left"):
        return merge_join(materialized.rows, how)
    # Emulate semi and anti joins: Spark would push them below an aggregate in ``facts``, reintroducing the skew.
    flagged = merge_join(
        materialized.rows.select(*keys, lit(True).alias("_is_present")).distinct(),
        "left",
    )
    return flagged.filter(
        "_is_present" if how == "left_semi" else "_is_present IS NULL"
    ).drop("_is_present")


def lookup_join(facts: DataFrame, table: MaterializedTable, *columns: str) -> DataFrame:
    """Left-join each of ``columns``, such as both endpoints of an edge, to the first column of ``table``.

    For each join column ``x`` and each remaining table column ``y``, add ``x_y``, which is null if unmatched.
    """
    joined = facts
    for column in columns:
        renamed = table.renamed(
            column, *(f"{column}_{name}" for name in table.rows.columns[1:])
        )
        joined = skew_join(joined, renamed, column, "left", count_keys_in=facts)
    return joined
