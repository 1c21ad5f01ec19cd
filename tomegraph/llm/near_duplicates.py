"""Near-duplicate document clustering with MinHash LSH, sequential Bayesian pruning and exact verification.

Documents with identical shingle sets are first deduplicated to one representative. Representatives whose
signatures match in a band share a *bucket*. Buckets can be huge, so their pairs are never materialized:

1. Compare each member with the bucket's *leader* only. This resolves a cluster of duplicates in linear time.
2. A bucket remains unresolved only if its other members are still in different clusters. Drop members that have
   too many unique shingles to be similar to any other.
3. Split buckets with very many clusters, such as pages that share a site's boilerplate, into *prefix components*:
   documents connected by their rarest shingles. Similar documents are always in the same component.
4. When a large cluster shares a bucket with many other documents, as with two families of near-duplicates, split
   it off with only those that overlap enough with the union of its shingles. The documents outside that cluster
   form a new bucket, which is processed the same way.
5. Compare the remaining cross-cluster pairs in bounded tiles. Each tile verifies its candidates, most likely first,
   skips pairs whose clusters have already merged, and emits only edges that merge two clusters.

Every candidate pair is therefore pruned, ruled out by an exact bound, verified or connected transitively.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache, partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from tomegraph.llm.batches import (
    bounded_slices,
    byte_view,
    sizes_to_offsets,
    concat_ranges,
    run_lengths,
    rebatch_by_key,
)
from tomegraph.llm.frames import (
    column,
    skew_join_groups,
    deduplicate_by_id,
    materialize,
    materialize_groups,
    text_bytes,
    unique_column_name,
)
from tomegraph.llm.minhash import BAND_WIDTH, MinHashScheme
from tomegraph.operators.connectivity import connected_components
from tomegraph.operators.skew import skew_join
from tomegraph.scratch import MaterializedTable
from tomegraph.session import get_hot_key_threshold

# A tile holds two blocks of about this many documents. Long documents are weighted by their shingle count.
_TILE_SIDE = 400
_SHINGLES_PER_POSITION = 2000
# Only split off a cluster that holds at least this fraction of its bucket, so the number of splits is logarithmic.
_MIN_SPLIT_FRACTION = 0.1
# Up to this many blocks of clusters, tiling a bucket is cheaper than ranking its shingles for prefix filtering.
_MAX_BLOCKS_WITHOUT_PREFIX_FILTER = 4


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A to Z are lowercased. Every edge is verified on the full sets.
    The false negative rate is about ``miss_probability`` at the threshold and far lower for more similar pairs.
    Returns the integer id, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and
    ``kept`` (true for the document with that id). Other columns are ignored.

    A text with fewer than ``shingle_words`` words is a single shingle. A null or blank text has no shingles and
    matches nothing. Long texts are not truncated. Rows are deduplicated by id, keeping the maximum text value.
    Rows with a null id are not compared; they are kept with a null component. Empty input gives empty output.
    """
    scheme = MinHashScheme.design(shingle_words, threshold, miss_probability)
    return _cluster_documents(
        deduplicate_by_id(docs, id_col, text_col), scheme, id_col, text_col
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, with all their columns."""
    scheme = MinHashScheme.design(shingle_words, threshold, miss_probability)
    docs = deduplicate_by_id(docs, id_col, text_col)
    duplicate_id_col = unique_column_name(docs, "copy_id")
    duplicates = (
        _cluster_documents(docs, scheme, id_col, text_col)
        .filter("NOT kept")
        .select(column(id_col).alias(duplicate_id_col))
    )
    return docs.join(duplicates, column(id_col) == col(duplicate_id_col), "left_anti")


def _cluster_documents(
    docs: DataFrame, scheme: MinHashScheme, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(
        column(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text")
    )
    schema = "id long, size long, digest binary, signature binary"
    sketches = materialize(
        texts.mapInArrow(partial(_sketch_batches, scheme=scheme), schema)
    ).rows
    is_comparable = expr("id IS NOT NULL AND size > 0")
    aggregates = (
        F.min("size").alias("size"),
        F.min("signature").alias("signature"),
        count("*").alias("count"),
    )
    representatives = materialize_groups(
        sketches.filter(is_comparable)
        .groupBy("digest")
        .agg(F.min("id").alias("id"), *aggregates)
    )

    labels = _cluster_representatives(representatives.rows, texts, scheme)
    digest_labels = _with_cluster_labels(representatives.rows, labels).select(
        "digest", "label"
    )
    comparable = sketches.filter(is_comparable).select("id", "size", "digest")
    clustered = skew_join_groups(
        comparable, representatives, ["digest"], details=digest_labels
    ).select("id", "size", "label")
    return clustered.union(
        sketches.filter(~is_comparable).select("id", "size", "id")
    ).select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        col("label").alias("component_id"),
        expr("id <=> label AS kept"),
    )


def _cluster_representatives(
    representatives: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return ``id`` and ``label`` (the cluster's minimum id) for each representative that has a near-duplicate."""
    members = _bucket_members(representatives, scheme)
    member_texts = materialize(texts.join(members.rows.select("id").distinct(), "id"))
    non_leaders = members.rows.filter("id != leader")

    leader_pairs = non_leaders.selectExpr("id AS src", "leader AS dst").distinct()
    signature_pairs = _join_on_endpoints(leader_pairs, representatives, "signature")
    candidate_pairs = signature_pairs.mapInArrow(
        partial(_prune_candidate_pairs, scheme=scheme), leader_pairs.schema
    )
    labels = _label_components(
        _verify_pairs(candidate_pairs, member_texts.rows, scheme)
    )

    pending = _with_cluster_labels(
        non_leaders.selectExpr("*", "1 AS places", "false AS is_split"), labels
    )
    if (buckets := _find_unresolved_buckets(pending)).n_rows:
        pending = skew_join_groups(pending, buckets, ["bucket"])
        profiles = _build_shingle_profiles(
            member_texts.rows.join(pending.select("id").distinct(), "id"),
            representatives,
            scheme,
        )
        remaining = pending.join(profiles.rows, "id").filter(
            _can_reach_threshold(scheme)
        )
        weight_expr = f"1 + size div {_SHINGLES_PER_POSITION} AS places"
        candidates = remaining.selectExpr(
            "bucket", "band", "id", "label", "size", "is_split", weight_expr
        )
        rebucketed, unresolved_buckets = _split_skewed_buckets(
            candidates, member_texts.rows, scheme
        )
        if unresolved_buckets.n_rows:
            pending = skew_join_groups(
                rebucketed.rows.drop("size"), unresolved_buckets, ["bucket"]
            )
            enriched = pending.join(profiles.rows.join(member_texts.rows, "id"), "id")
            labels = _label_components(
                _find_edges_by_tile(enriched, scheme).union(labels)
            )
        for table in (profiles, rebucketed, unresolved_buckets):
            table.discard()
    buckets.discard()
    members.discard()
    member_texts.discard()
    return labels


def _bucket_members(
    representatives: DataFrame, scheme: MinHashScheme
) -> MaterializedTable:
    """Return the members of all non-singleton buckets, with each bucket's ``leader`` and ``smallest`` set size."""
    bands = representatives.select(
        "*", F.explode(sequence(lit(0), lit(scheme.n_bands - 1))).alias("band")
    ).selectExpr(
        f"xxhash64(band, substring(signature, band * {BAND_WIDTH} + 1, {BAND_WIDTH})) AS bucket",
        "band",
        "id",
        "size",
    )
    aggregates = (
        count("*").alias("count"),
        F.min("id").alias("leader"),
        F.min("size").alias("smallest"),
    )
    buckets = materialize_groups(
        bands.groupBy("bucket").agg(*aggregates).filter("count > 1")
    )
    members = materialize(
        skew_join_groups(bands.drop("size"), buckets, ["bucket"]).drop("count")
    )
    buckets.discard()
    return members


def _find_unresolved_buckets(members: DataFrame) -> MaterializedTable:
    """Return multi-cluster buckets, with their largest (``main``) cluster and flags for which splits are worthwhile."""
    clusters = members.groupBy("bucket", "is_split", "label").agg(
        F.sum("places").alias("n")
    )
    aggregates = (
        expr("max(struct(n, label)).label AS main"),
        F.max("n").alias("n_main"),
        F.sum("n").alias("count"),
    )
    has_many_clusters = expr(
        f"count(*) > {_MAX_BLOCKS_WITHOUT_PREFIX_FILTER * _TILE_SIDE} AS is_diverse"
    )
    buckets = (
        clusters.groupBy("bucket", "is_split")
        .agg(*aggregates, has_many_clusters)
        .filter("count > n_main")
    )
    is_large = expr(
        f"least(n_main, count - n_main) > {_TILE_SIDE} AND n_main >= {_MIN_SPLIT_FRACTION} * count"
    )
    flagged = buckets.withColumn("is_crowded", is_large & ~col("is_split")).drop(
        "is_split"
    )
    return materialize_groups(
        flagged, n_crowded=count_if("is_crowded"), n_diverse=count_if("is_diverse")
    )


def _split_skewed_buckets(
    members: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> tuple[MaterializedTable, MaterializedTable]:
    """Split the ``is_diverse`` buckets, then all ``is_crowded`` ones, and return the members and unresolved buckets."""
    current = materialize(members)
    if (buckets := _find_unresolved_buckets(current.rows)).totals["n_diverse"]:
        split_members = _split_by_prefix_component(current.rows, buckets, texts, scheme)
        current.discard()
        buckets.discard()
        current = split_members
        buckets = _find_unresolved_buckets(split_members.rows)
    while buckets.totals["n_crowded"]:
        with_stats = materialize(skew_join_groups(current.rows, buckets, ["bucket"]))
        skewed_members = with_stats.rows.filter("is_crowded")
        candidates = _find_main_cluster_candidates(skewed_members, texts, scheme)
        non_main = skewed_members.filter("label != main")
        split_off = skewed_members.filter("label = main").unionByName(
            non_main.join(candidates.rows, ["id", "main"])
        )
        rebucketed = (
            with_stats.rows.filter("NOT is_crowded")
            .unionByName(split_off.withColumn("is_split", lit(True)))
            .unionByName(non_main.withColumn("bucket", xxhash64("bucket", "main")))
        )
        previous = current
        current = materialize(rebucketed.select(members.columns))
        for table in (previous, buckets, with_stats, candidates):
            table.discard()
        buckets = _find_unresolved_buckets(current.rows)
    return current, buckets


def _split_by_prefix_component(
    members: DataFrame,
    buckets: MaterializedTable,
    texts: DataFrame,
    scheme: MinHashScheme,
) -> MaterializedTable:
    """Return the members of ``buckets``, splitting each ``is_diverse`` bucket into one per prefix component."""
    with_stats = skew_join_groups(members, buckets, ["bucket"])
    diverse_texts = (
        with_stats.filter("is_diverse")
        .select("id", "size")
        .distinct()
        .join(texts, "id")
    )
    with_components = with_stats.join(
        _prefix_filter_components(diverse_texts, scheme).withColumnRenamed(
            "label", "circle"
        ),
        "id",
        "left",
    )
    bucket = expr("if(is_diverse, xxhash64(bucket, 'circle', nvl(circle, id)), bucket)")
    return materialize(
        with_components.withColumn("bucket", bucket).select(members.columns)
    )


def _prefix_filter_components(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return ``id`` and component ``label`` for documents connected by shared prefix shingles, ordered rarest first.

    Two sets have no overlap before their rarest shared shingle. This bounds its position in each set, more tightly
    in the smaller one (Xiao et al., 2008). Documents containing it are linked to their minimum id, never pairwise.
    """
    shingles = materialize(_explode_shingles(texts, scheme, "id", "size"))
    doc_frequencies = materialize_groups(
        shingles.rows.groupBy("shingle").count().filter("count > 1")
    )
    frequency_rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("count"), "shingle")
    )
    ranked = skew_join_groups(shingles.rows, doc_frequencies, ["shingle"]).withColumn(
        "common", frequency_rank
    )
    max_overlap, size = col("common"), col("size")
    in_short_prefix = scheme.reaches_threshold(max_overlap, size, size).alias(
        "suits_smaller"
    )
    prefixes = materialize(
        ranked.filter(scheme.reaches_threshold(max_overlap, size, max_overlap)).select(
            "shingle", "id", in_short_prefix
        )
    )

    aggregates = (
        count("*").alias("count"),
        F.min("id").alias("dst"),
        bool_or("suits_smaller").alias("connects"),
    )
    linking_shingles = materialize_groups(
        prefixes.rows.groupBy("shingle")
        .agg(*aggregates)
        .filter("connects AND count > 1")
    )
    edges = (
        skew_join_groups(prefixes.rows, linking_shingles, ["shingle"])
        .filter("id != dst")
        .selectExpr("id AS src", "dst")
    )
    components = _label_components(edges.distinct())
    for table in (shingles, doc_frequencies, prefixes, linking_shingles):
        table.discard()
    return components


def _find_main_cluster_candidates(
    skewed_members: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> MaterializedTable:
    """Return (``id``, ``main``) pairs where the document overlaps that cluster enough to possibly match a member.

    A member can contain only those cluster shingles whose ``smallest`` containing set is no larger than its own.
    """
    member_texts = materialize(
        skewed_members.select("id", "size", "label", "main")
        .distinct()
        .join(texts, "id")
    )

    def select_shingles(condition: str) -> DataFrame:
        return _explode_shingles(
            member_texts.rows.filter(condition), scheme, "id", "size", "main"
        )

    cluster_shingles = materialize(
        select_shingles("label = main")
        .groupBy("main", "shingle")
        .agg(F.min("size").alias("smallest"))
    )
    shared = skew_join(
        select_shingles("label != main"), cluster_shingles, ["main", "shingle"]
    )
    max_overlap = F.sum("count").over(
        Window.partitionBy("id", "main").orderBy("smallest")
    )
    bounds = (
        shared.groupBy("id", "main", "size", "smallest")
        .count()
        .withColumn("common", max_overlap)
    )
    candidates = materialize(
        bounds.filter(_can_reach_threshold(scheme)).select("id", "main").distinct()
    )
    member_texts.discard()
    cluster_shingles.discard()
    return candidates


def _can_reach_threshold(scheme: MinHashScheme) -> Column:
    """Check whether an overlap of ``common`` can make a set of ``size`` similar to one of at least ``smallest``."""
    return scheme.reaches_threshold(
        col("common"), col("size"), greatest("smallest", "common")
    )


def _explode_shingles(
    texts: DataFrame, scheme: MinHashScheme, *passthrough_cols: str
) -> DataFrame:
    """Return one row per distinct ``shingle`` of each text, with the integer columns ``passthrough_cols``."""

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[rows] for batch in batches for rows in bounded_slices(batch["text"])
        ):
            hashes, sizes = scheme.shingle_hashes(sub_batch["text"])
            repeated = {
                name: np.repeat(sub_batch[name].to_numpy(), sizes)
                for name in passthrough_cols
            }
            yield pa.record_batch({"shingle": hashes.view(np.int64), **repeated})

    schema = ", ".join(f"{name} long" for name in ("shingle", *passthrough_cols))
    return texts.select("text", *passthrough_cols).mapInArrow(explode, schema)


def _build_shingle_profiles(
    texts: DataFrame, representatives: DataFrame, scheme: MinHashScheme
) -> MaterializedTable:
    """Return each text's size, signature and number of shingles shared with any other text (``common``)."""
    by_shingle = _explode_shingles(texts, scheme, "id").groupBy("shingle")
    unshared = (
        by_shingle.agg(F.min("id").alias("id"), count("*").alias("n"))
        .filter("n = 1")
        .select("id", "n")
    )
    unshared_counts = (
        unshared.union(texts.select("id", lit(0)))
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    return materialize(
        representatives.join(unshared_counts, "id").selectExpr(
            "id", "size", "size - n AS common", "signature"
        )
    )


def _find_edges_by_tile(members: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Hash-partition each bucket into blocks and compare them pairwise, skipping pairs within its largest cluster.

    In a split-off bucket, the other blocks are compared only with that cluster; another bucket covers their own pairs.
    """
    tiles = (
        members.selectExpr("*", f"ceil((count - n_main) / {_TILE_SIDE}) AS minor")
        .selectExpr("*", f"ceil(n_main / {_TILE_SIDE}) AS major")
        .selectExpr(
            "*",
            "if(label = main, minor + pmod(hash(id), major), pmod(hash(id), minor)) AS block",
        )
        .selectExpr("*", "if(is_split AND label != main, minor, 0) AS first_other")
        .selectExpr(
            "*",
            "explode(sequence(first_other, minor + if(label = main, 0, major) - 1)) AS other",
        )
        .selectExpr(
            "*", "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile"
        )
        .select(
            "tile",
            "label",
            "id",
            "band",
            "block",
            "other",
            "size",
            "common",
            "signature",
            "text",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "label", "id")
    )
    return tiles.mapInArrow(
        partial(_compare_tiles, scheme=scheme), "src long, dst long"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_similar = _make_jaccard_verifier(scheme)
        for batch in batches:
            mask = pa.array(
                map(is_similar, batch["src_text"], batch["dst_text"]), pa.bool_()
            )
            yield batch.select(["src", "dst"]).filter(mask)

    return _join_on_endpoints(pairs, texts, "text").mapInArrow(
        verify, "src long, dst long"
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Return connected components as ``id`` and ``label``. Graphs too small to distribute run in a single task."""
    edge_table = materialize(edges)
    if edge_table.n_rows > get_hot_key_threshold(edges.sparkSession):
        labels = materialize(
            connected_components(edge_table.rows).selectExpr("id", "component AS label")
        )
    else:
        labels = materialize(
            edge_table.rows.coalesce(1).mapInArrow(
                _local_connected_components, "id long, label long"
            )
        )
    edge_table.discard()
    return labels.rows


def _with_cluster_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "id", "left").withColumn("label", coalesce("label", "id"))


def _join_on_endpoints(pairs: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    # Join on leaders (dst) last. The rows then carry a payload, whose size lets Spark detect and split a hot key.
    for endpoint in ("src", "dst"):
        pairs = pairs.join(
            lookup.selectExpr(f"id AS {endpoint}", f"{name} AS {endpoint}_{name}"),
            endpoint,
        )
    return pairs


def _sketch_batches(
    batches: Iterable[pa.RecordBatch], scheme: MinHashScheme
) -> Iterator[pa.RecordBatch]:
    for sub_batch in (
        batch[rows] for batch in batches for rows in bounded_slices(batch["text"])
    ):
        hashes, sizes = scheme.shingle_hashes(sub_batch["text"])
        digests = [
            blake2b(doc_hashes, digest_size=16).digest()
            for doc_hashes in np.split(hashes, sizes_to_offsets(sizes)[1:-1])
        ]
        signatures = [row.tobytes() for row in scheme.signatures(hashes, sizes)]
        columns = [
            sub_batch["id"],
            sizes,
            *(
                pa.array(values, sub_batch["text"].type)
                for values in (digests, signatures)
            ),
        ]
        yield pa.record_batch(columns, ["id", "size", "digest", "signature"])


def _prune_candidate_pairs(
    batches: Iterable[pa.RecordBatch], scheme: MinHashScheme
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = np.vstack(
            [
                _signature_matrix(batch["src_signature"]),
                _signature_matrix(batch["dst_signature"]),
            ]
        )
        candidate_indices, _ = scheme.survivors(
            signatures, *np.arange(len(signatures)).reshape(2, -1)
        )
        yield batch.select(["src", "dst"]).take(candidate_indices)


def _make_jaccard_verifier(
    scheme: MinHashScheme,
) -> Callable[[pa.Scalar, pa.Scalar], bool]:
    get_shingles = lru_cache(maxsize=4)(scheme.shingles)

    def is_similar(left_text: pa.Scalar, right_text: pa.Scalar) -> bool:
        left = get_shingles(left_text.as_py())
        right = get_shingles(right_text.as_py())
        return scheme.reaches_threshold(len(left & right), len(left), len(right))

    return is_similar


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], scheme: MinHashScheme
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_key(batches, "tile", _TILE_SIDE):
        edges = np.array(
            list(_find_merging_edges(rows, _candidate_pairs(rows, scheme), scheme)),
            np.int64,
        ).reshape(-1, 2)
        yield pa.record_batch({"src": edges[:, 0].copy(), "dst": edges[:, 1].copy()})


def _candidate_pairs(
    rows: pa.RecordBatch, scheme: MinHashScheme
) -> Iterator[tuple[int, int]]:
    """Return each tile's cross-cluster row pairs that pass the overlap and signature filters, most likely first."""
    names = "tile", "label", "band", "block", "other", "size", "common"
    tile, label, band, block, other_block, size, n_shared = (
        rows[name].to_numpy() for name in names
    )
    signatures = _signature_matrix(rows["signature"])
    cluster_sizes = run_lengths(tile, label)
    tile_sizes = run_lengths(tile)
    cluster_ends = np.repeat(np.cumsum(cluster_sizes), cluster_sizes)
    pairs_per_row = np.repeat(np.cumsum(tile_sizes), tile_sizes) - cluster_ends
    left = np.repeat(np.arange(len(rows)), pairs_per_row)
    right = concat_ranges(cluster_ends, pairs_per_row)

    is_candidate = scheme.reaches_threshold(
        np.minimum(n_shared[left], n_shared[right]), size[left], size[right]
    )
    is_candidate &= other_block[left] == block[right]
    left = left[is_candidate]
    right = right[is_candidate]
    candidate_indices, matches = scheme.survivors(signatures, left, right)
    ranked_indices = candidate_indices[np.argsort(-matches, kind="stable")]
    left = left[ranked_indices]
    right = right[ranked_indices]
    # A pair can share many buckets, so only compare it in the bucket of its first matching band.
    for band_index, band_values in enumerate(signatures.view(f"S{BAND_WIDTH}").T):
        no_earlier_match = (band[left] <= band_index) | (
            band_values[left] != band_values[right]
        )
        left = left[no_earlier_match]
        right = right[no_earlier_match]
    return zip(left.tolist(), right.tolist())


def _find_merging_edges(
    rows: pa.RecordBatch, pairs: Iterable[tuple[int, int]], scheme: MinHashScheme
) -> Iterator[tuple[int, int]]:
    """Verify pairs that are still in different clusters, and yield the two cluster labels that each match merges."""
    labels = rows["label"].to_pylist()
    texts = rows["text"]
    parents = {}
    get_hashes = cache(lambda row: scheme.shingle_hashes(texts[row : row + 1])[0])
    is_similar = _make_jaccard_verifier(scheme)

    def find_root(row: int) -> int:
        while labels[row] in parents:
            labels[row] = parents[labels[row]]
        return labels[row]

    for left, right in pairs:
        low, high = sorted((find_root(left), find_root(right)))
        if low != high:
            # Most candidates fall just below the threshold, and are cheaper to reject on shingle hashes than on words.
            overlap = len(
                np.intersect1d(get_hashes(left), get_hashes(right), assume_unique=True)
            )
            passes_hash_check = scheme.reaches_threshold(
                overlap, len(get_hashes(left)), len(get_hashes(right))
            )
            if passes_hash_check and is_similar(texts[left], texts[right]):
                parents[high] = low
                yield high, low


def _local_connected_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    ids, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    roots = np.arange(len(ids))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"id": ids, "label": ids[roots]})


def _signature_matrix(signatures: pa.Array) -> np.ndarray:
    return byte_view(signatures)[0].reshape(len(signatures), -1)
