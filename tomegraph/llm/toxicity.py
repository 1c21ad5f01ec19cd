"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms some documents as toxic but provides no confirmed negatives. The negative-class risk is
therefore estimated as the risk on all text minus the prior-weighted risk on toxic text. The estimate goes
negative once the model overfits, so it is constrained to be non-negative (Kiryo et al., 2017).

The model is linear in word and word-prefix features, which are selected using corpus-wide counts. The corpus
is then partitioned into shards; each task fits a classifier to the confirmed documents and one shard of
unlabelled documents, and the weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    log,
    pmod,
    xxhash64,
)

from tomegraph.llm.batches import (
    GOLDEN_GAMMA,
    SPLIT_AT_PUNCTUATION,
    bounded_slices,
    find_words,
    sizes_to_offsets,
    run_starts,
)
from tomegraph.llm.frames import column, materialize, text_bytes
from tomegraph.scratch import MaterializedTable

_COUNTS_SCHEMA = "feature long, presence double"
_PREFIX_BYTES = (4, 5, 6, 7)
_ROW_BITS = 20
_FILTER_SIZE = 2**19
_MIN_LIFT = 3.0
_MIN_EVIDENCE = 0.3
_TYPICAL_WORD_COUNT = 200
_MAX_DENSITY = 4
_MAX_BIAS = -1.0
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: sorted feature hashes, their weights, and the bias (log-odds when no feature is present)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text_col: str = "text") -> Column:
        """Return a score from 0 to 1 based solely on the full text. Null and empty texts get the minimum score."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.bias)
            for chunk in bounded_slices(texts):
                rows, feature_indices, values = _feature_values(
                    texts[chunk], self.features
                )
                logits[chunk] += np.bincount(
                    rows, self.weights[feature_indices] * values, len(logits[chunk])
                )
            return pa.array(_sigmoid(logits))

        return toxicity(text_bytes(text_col))


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    max_confirmed: int = 10_000,
    max_features: int = 4096,
    shard_documents: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on ``docs``, using those with an id in ``confirmed`` as positive examples.

    ``prior`` is the fraction of all documents that are toxic. Training uses at most ``max_confirmed`` positives,
    sampled by id hash, and treats every document as unlabelled data, in shards of about
    ``shard_documents``. The model has at most ``max_features`` weights.

    Confirmed documents are deduplicated by id, keeping the greatest text; null confirmed ids are ignored. Null
    and empty texts have no features, long texts are not truncated, and other columns are ignored. With no
    confirmed documents, or a prior of 0, the model scores everything near 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share from 0 to 1.")
    texts = docs.select(column(id_col).alias("id"), text_bytes(text_col).alias("text"))
    toxic_ids = (
        texts.select("id")
        .distinct()
        .join(confirmed.select(column(id_col).alias("id")).distinct(), "id")
    )
    sampled_ids = broadcast(
        toxic_ids.orderBy(xxhash64("id"), "id").limit(max_confirmed)
    )
    toxic = materialize(
        texts.join(sampled_ids, "id").groupBy("id").agg(F.max("text").alias("text"))
    )
    model = ToxicityModel(np.empty(0, np.int64), np.empty(0), -30.0)
    if prior and toxic.n_rows:
        n_docs = texts.count()
        features = _select_features(toxic, texts, n_docs, prior, max_features)
        parameters = _fit_shards(
            toxic.rows, texts, math.ceil(n_docs / shard_documents), features, prior
        )
        model = ToxicityModel(features, parameters[:-1], float(parameters[-1]))
    toxic.discard()
    return model


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``. Each row is scored independently."""
    return docs.filter(model.score(text_col) < threshold)


def _select_features(
    toxic: MaterializedTable,
    texts: DataFrame,
    n_docs: int,
    prior: float,
    max_features: int,
) -> np.ndarray:
    """Select the recurring features most significantly overrepresented in toxic documents relative to the corpus."""
    candidates = materialize(_count_features(toxic.rows, "toxic").filter("toxic > 1"))
    # A fixed-size, single-hash Bloom filter drops most non-candidates before the shuffle, with no false negatives.
    wanted = np.zeros(_FILTER_SIZE, bool)
    wanted[
        candidates.rows.select(col("feature") % _FILTER_SIZE)
        .distinct()
        .toArrow()[0]
        .to_numpy()
    ] = True
    counts = candidates.rows.join(_count_features(texts, "overall", wanted), "feature")

    # By the Chernoff bound, the probability of seeing this much evidence by chance is at most exp(-evidence).
    toxic_rate = col("toxic") / (toxic.n_rows + 0.5)
    overall_rate = (col("overall") + 0.5) / (n_docs + 1)
    lift = toxic_rate / overall_rate
    absence_lift = (1 - toxic_rate) / (1 - overall_rate)
    evidence = toxic.n_rows * (
        toxic_rate * log(lift) + (1 - toxic_rate) * log(absence_lift)
    )
    is_informative = (lift >= min(_MIN_LIFT, prior**-0.5)) & (
        evidence >= _MIN_EVIDENCE * math.log(n_docs)
    )
    top_features = (
        counts.filter(is_informative)
        .orderBy(evidence.desc(), "feature")
        .limit(max_features)
        .select("feature")
        .toArrow()
    )
    candidates.discard()
    return np.sort(top_features["feature"].to_numpy())


def _count_features(
    texts: DataFrame, output_col: str, wanted: np.ndarray | None = None
) -> DataFrame:
    """Sum the presence of each ``feature`` across the texts into ``output_col``."""
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_batches, wanted=wanted), _COUNTS_SCHEMA
    )
    return partial_counts.groupBy("feature").agg(F.sum("presence").alias(output_col))


def _count_batches(
    batches: Iterable[pa.RecordBatch], wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in bounded_slices(batch["text"], 2**_ROW_BITS)
    ):
        _, features, densities = _feature_occurrences(texts, wanted)
        starts = run_starts(features)
        yield pa.record_batch(
            {
                "feature": features[starts],
                "presence": np.add.reduceat(_presence(densities), starts),
            }
        )


def _presence(densities: np.ndarray) -> np.ndarray:
    """Scale densities to [0, 1], quantized so that floating-point sums are exact in any order."""
    return np.ceil(np.minimum(2 * densities / _MAX_DENSITY, 1) * 1024) / 1024


def _fit_shards(
    toxic: DataFrame,
    texts: DataFrame,
    n_shards: int,
    features: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Fit one classifier per shard and return the averaged parameters, with the bias last."""
    positives = texts.sparkSession.sparkContext.broadcast(
        _build_design_matrix(toxic, features).toArrow().sort_by("key")
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        parameters = _fit_pu_classifier(
            positives.value, shard.sort_by("key"), len(features), prior
        )
        return pa.table({"slot": np.arange(len(parameters)), "weight": parameters})

    unlabelled = (
        _build_design_matrix(texts, features)
        .distinct()
        .withColumn("shard", pmod("key", lit(n_shards)))
    )
    shards = unlabelled.repartition(n_shards, "shard").groupBy("shard")
    shard_weights = shards.applyInArrow(fit_shard, "slot long, weight double")
    mean_weights = shard_weights.groupBy("slot").agg(
        avg(col("weight").cast("decimal(18, 12)")).cast("double")
    )
    return mean_weights.toArrow().sort_by("slot")[1].to_numpy()


def _build_design_matrix(texts: DataFrame, features: np.ndarray) -> DataFrame:
    """Return each document's hash ``key`` and sparse feature vector, as indices (``slots``) and ``values``."""

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in bounded_slices(batch["text"])
        ):
            rows, *entries = _feature_values(chunk["text"], features)
            offsets, order = sizes_to_offsets(
                np.bincount(rows, minlength=len(chunk))
            ), np.argsort(rows, kind="stable")
            feature_indices, values = (
                pa.ListArray.from_arrays(offsets, entry[order]) for entry in entries
            )
            yield pa.record_batch(
                {"key": chunk["key"], "slots": feature_indices, "values": values}
            )

    keyed = texts.select(xxhash64("id", "text").alias("key"), "text")
    return keyed.mapInArrow(
        vectorize, "key long, slots array<long>, values array<double>"
    )


def _fit_pu_classifier(
    toxic: pa.Table, unlabelled: pa.Table, n_features: int, prior: float
) -> np.ndarray:
    """Minimize the non-negative PU risk under the sigmoid loss with Adam.

    Weights are clipped at zero so that no word lowers the score. The bias is capped so that a text with no
    selected features is classified as non-toxic regardless of the prior.
    """
    feature_indices, values = (
        pa.concat_arrays(toxic[name].chunks + unlabelled[name].chunks)
        for name in ("slots", "values")
    )
    is_toxic = np.arange(len(feature_indices)) < len(toxic)
    rows, feature_indices, values = map(
        np.asarray,
        (feature_indices.value_parent_indices(), feature_indices.values, values.values),
    )
    positive_weights = prior * is_toxic / len(toxic)
    negative_weights = ~is_toxic / len(unlabelled) - positive_weights

    parameters = np.zeros(n_features + 1)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        scores = _sigmoid(
            np.bincount(rows, parameters[feature_indices] * values, len(is_toxic))
            + parameters[-1]
        )
        # The true negative-class risk cannot be below zero, so use gradient ascent on it when its estimate is.
        sample_weights = (
            negative_weights - positive_weights
            if negative_weights @ scores >= 0
            else -negative_weights
        )
        logit_grads = sample_weights * scores * (1 - scores)
        weight_grads = (
            np.bincount(feature_indices, logit_grads[rows] * values, n_features)
            + _WEIGHT_DECAY * parameters[:-1]
        )
        gradient = np.append(weight_grads, logit_grads.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        parameters -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        parameters = np.append(parameters[:-1].clip(0), min(parameters[-1], _MAX_BIAS))
    return parameters


def _feature_values(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, ``vocabulary`` index and density of each matched feature."""
    bloom_filter = np.zeros(_FILTER_SIZE, bool)
    bloom_filter[vocabulary % _FILTER_SIZE] = True
    rows, features, densities = _feature_occurrences(texts, bloom_filter)
    feature_indices = np.searchsorted(vocabulary, features)
    matches = np.flatnonzero(np.append(vocabulary, -1)[feature_indices] == features)
    return rows[matches], feature_indices[matches], densities[matches]


def _feature_occurrences(
    texts: pa.Array, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the row index, feature hash and density of each distinct (row, feature) pair, sorted by feature.

    Density is length-normalized term frequency: one occurrence in a text of typical length has density 1.
    This prevents an isolated word from flagging a long text as toxic.
    """
    words = find_words(texts, SPLIT_AT_PUNCTUATION)
    word_rows = np.repeat(np.arange(len(texts)), words.counts)
    prefixes = words.prefixes(8)
    feature_groups = [(word_rows, words.hashes())]
    for width in _PREFIX_BYTES:
        long_words = np.flatnonzero(words.lengths >= width)
        feature_groups.append(
            (
                word_rows[long_words],
                (prefixes[long_words] & np.uint64(256**width - 1)) * GOLDEN_GAMMA,
            )
        )
    keys = []
    for rows, hashes in feature_groups:
        features = (hashes >> np.uint64(_ROW_BITS + 1)).view(np.int64)
        selected = (
            slice(None)
            if wanted is None
            else np.flatnonzero(wanted[features & (_FILTER_SIZE - 1)])
        )
        keys.append(features[selected] << _ROW_BITS | rows[selected])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys & (2**_ROW_BITS - 1)
    densities = (
        counts * 2 * _TYPICAL_WORD_COUNT / (words.counts[rows] + _TYPICAL_WORD_COUNT)
    )
    return rows, keys >> _ROW_BITS, np.minimum(densities, _MAX_DENSITY)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
