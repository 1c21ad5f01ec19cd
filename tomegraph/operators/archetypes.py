"""Cluster creatures by the schools of their spells."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from tomegraph.operators.skew import skew_join
from tomegraph.scratch import MaterializedTable, checkpoint, save

_UNLIMITED_ITERATIONS = 2**31 - 1
_PROFILES_PER_PARTITION = 100_000


class Archetypes(NamedTuple):
    """Clustering result: ``members`` (link, n_spells, cluster, distance) and ``clusters`` (cluster, size, mean_profile).

    ``mean_profile`` maps each school to its mean share. ``iterations`` is the number of iterations to convergence.
    """

    members: DataFrame
    clusters: DataFrame
    iterations: int


def cluster_profiles(profiles: DataFrame, k: int = 8) -> Archetypes:
    """Cluster creatures by their ``share`` of each ``school``, running k-means to convergence.

    Many creatures have the same profile, so profiles are deduplicated and weighted by frequency.
    Profiles are sparse; only the centroids and the school vocabulary have an entry for every school.
    """
    creature_profiles = profiles.groupBy("link").agg(
        F.sum("n_spells").alias("n_spells"),
        expr("sort_array(collect_list(struct(school, share))) AS profile"),
        expr("sort_array(collect_list(struct(school, n_spells))) AS counts"),
    )
    creatures = save(creature_profiles).rows
    weighted_profiles = save(
        creatures.groupBy("profile").agg(
            count("*").alias("count"), F.min("counts").alias("counts")
        )
    )
    assignments, iterations = _assign_clusters(weighted_profiles, k)
    centroids = _cluster_means(assignments)
    squared_diffs = "map_values(map_zip_with(mean_profile, map_from_entries(profile), (_, m, x) -> pow(m - nvl(x, 0D), 2)))"
    distance_expr = f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance"
    profile_distances = skew_join(assignments, centroids, "cluster").selectExpr(
        "profile", "cluster", distance_expr
    )
    members = skew_join(creatures, profile_distances, "profile").select(
        "link", "n_spells", "cluster", "distance"
    )
    return Archetypes(members, centroids.rows, iterations)


def _assign_clusters(
    weighted_profiles: MaterializedTable, k: int
) -> tuple[DataFrame, int]:
    if weighted_profiles.n_rows <= 1:
        return weighted_profiles.rows.selectExpr("profile", "count", "0 AS cluster"), 0
    schools = sorted(
        school
        for (school,) in weighted_profiles.rows.select(explode("profile.school"))
        .distinct()
        .collect()
    )
    # Even with a fixed seed, k-means initialization depends on partitioning and row order, so make both deterministic.
    repartitioned = weighted_profiles.rows.repartition(
        1 + math.ceil(weighted_profiles.n_rows / _PROFILES_PER_PARTITION), "profile"
    )
    school_tokens = expr(
        "flatten(transform(counts, entry -> array_repeat(entry.school, int(entry.n_spells))))"
    )
    points = checkpoint(repartitioned.sortWithinPartitions("profile")).withColumn(
        "mentions", school_tokens
    )
    points = CountVectorizerModel.from_vocabulary(
        schools, "mentions", "vector"
    ).transform(points)
    points = Normalizer(p=1.0, inputCol="vector", outputCol="features").transform(
        points
    )
    model = KMeans(
        k=k,
        seed=1,
        initSteps=4,
        maxIter=_UNLIMITED_ITERATIONS,
        weightCol="count",
        predictionCol="cluster",
    ).fit(points)
    return (
        save(model.transform(points).select("profile", "count", "cluster")).rows,
        model.summary.numIter,
    )


def _cluster_means(assignments: DataFrame) -> MaterializedTable:
    """Compute ``size`` and ``mean_profile`` per cluster. Shares are summed as decimals for exact, order-independent totals."""
    totals = (
        assignments.selectExpr("*", "posexplode(profile) AS (place, entry)")
        .groupBy("cluster", "entry.school")
        .agg(
            expr("double(sum(cast(entry.share AS decimal(16, 15)) * count)) AS total"),
            expr("sum(if(place = 0, count, 0)) AS n_first"),
        )
    )
    clusters = totals.groupBy("cluster").agg(
        F.sum("n_first").alias("size"),
        expr(
            "map_from_entries(sort_array(collect_list(struct(school, total)))) AS totals"
        ),
    )
    mean_expr = "transform_values(totals, (_, total) -> total / size) AS mean_profile"
    return save(clusters.selectExpr("cluster", "size", mean_expr))
