"""Toxicity scoring with sparse logistic regression over hashed unigrams, bigrams and skip-grams.

Features are binary and ignore term frequency and document length, so toxic content is not diluted by surrounding
clean text. Hashes use the full 64 bits: with only a few million buckets, every long document would collide with
some toxic feature.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.corpus import text_or_empty
from tallyard.llm.ftrl import Ftrl, fit_weights, sigmoid
from tallyard.llm.hashing import distinct, hash_words, mix64
from tallyard.llm.tasks import to_list_array, apply_in_blocks
from tallyard.operators.frames import lookup
from tallyard.sources.scratch import materialize

# Word distances for pair features: bigrams, and skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)
_MIN_TOXIC_TEXTS = 2
_MIN_EVIDENCE = 3.0
_PREFILTER_SLOTS = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic model: the sorted hashes of features with nonzero weight, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> pa.Array:
        margins = [
            self.weights[indices].sum()
            for indices in _find_features(texts, self.features)
        ]
        return pa.array(sigmoid(self.intercept + np.array(margins)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4_000,
    max_features: int = 1 << 18,
    ftrl: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on ``docs`` with balanced class weights, using the 0/1 ``toxic`` column of ``labels``.

    Up to ``rows_per_class`` labelled documents per class are sampled by ID hash and then deduplicated. Null labels
    and labels with no matching document are ignored. With no training examples, the model scores every text 0.5.
    """
    sample_df = materialize(
        _sample_labelled_documents(docs, labels, rows_per_class), "toxicity-sample"
    )
    class_counts = dict(sample_df.groupBy("label").count().collect())
    features, values = _select_features(
        sample_df, class_counts.get(1, 0), class_counts.get(0, 0), max_features
    )

    def get_active_indices(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [
                np.append(indices, len(features))
                for indices in _find_features(texts, features)
            ]
        )

    class_weights = {
        label: sum(class_counts.values()) / (len(class_counts) * n)
        for label, n in class_counts.items()
    }
    encoded_df = sample_df.select(
        F.xxhash64("words", "label").alias("key"),
        apply_in_blocks(get_active_indices, F.col("words"), "array<bigint>").alias(
            "active"
        ),
        "label",
        lookup(F.col("label"), class_weights).cast("double").alias("importance"),
    )
    feature_scales = np.append(values, 1.0)
    weights = (
        fit_weights(materialize(encoded_df, "toxicity-examples"), feature_scales, ftrl)
        * feature_scales
    )
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero_indices], weights[nonzero_indices], float(weights[-1])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` (0 to 1) for each document's full text and ``predicted`` (1 if ``score >= threshold``, else 0).

    The model is broadcast, so no shuffle is needed. Null or empty text is scored from the intercept alone. All rows,
    including duplicates, and all other columns are preserved. Existing ``score`` and ``predicted`` columns are
    overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    score = apply_in_blocks(
        lambda texts: ToxicityModel(**broadcast_model.value).score(texts),
        _normalized_text_bytes(),
        "double",
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def extract_text_features(text: bytes) -> np.ndarray:
    """Return the hashes of a text's unigrams, bigrams and skip-grams, including duplicates."""
    hashes = hash_words(text.split())
    pair_hashes = [
        mix64(hashes[:-distance] + np.uint64(distance)) + hashes[distance:]
        for distance in _PAIR_DISTANCES
    ]
    return np.concatenate([hashes, *pair_hashes]).view(np.int64)


def _normalized_text_bytes() -> Column:
    return F.regexp_replace(
        F.lower(text_or_empty()), r"[^a-z \p{L}\p{M}\p{N}]+", " "
    ).cast("binary")


def _find_features(texts: pa.Array, vocabulary: np.ndarray) -> list[np.ndarray]:
    """Return each text's feature indices in a sorted vocabulary. A bitmap prefilter avoids most binary searches."""
    prefilter = np.zeros(_PREFILTER_SLOTS, bool)
    prefilter[vocabulary & (_PREFILTER_SLOTS - 1)] = True

    def find_indices(features: np.ndarray) -> np.ndarray:
        candidates = distinct(features[prefilter[features & (_PREFILTER_SLOTS - 1)]])
        indices = np.searchsorted(vocabulary, candidates, "right") - 1
        return indices[vocabulary[indices] == candidates]

    return [find_indices(extract_text_features(text)) for text in texts.to_pylist()]


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample documents per class. Labels are sampled first and then broadcast to avoid shuffling the corpus."""
    valid_df = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    clean_df, toxic_df = (
        valid_df.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_class)
        for label in (0, 1)
    )
    sample_df = docs.select("doc_id", "text").join(
        F.broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    deduplicated_df = sample_df.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    return deduplicated_df.select(
        _normalized_text_bytes().alias("words"), "label"
    ).distinct()


def _select_features(
    df: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and values of the features that are significantly more frequent in toxic texts.

    Each value is the log-count ratio between the two classes (Wang and Manning, 2012), shrunk when the evidence is
    weak. Without this scaling, the model overfits to harmless rare words in a few hundred toxic examples.
    """
    if not n_toxic or not n_clean:
        return np.zeros(0, np.int64), np.zeros(0)

    def extract_distinct_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [distinct(extract_text_features(text)) for text in texts.to_pylist()]
        )

    features_df = df.select(
        "label",
        apply_in_blocks(
            extract_distinct_features, F.col("words"), "array<bigint>"
        ).alias("features"),
    )
    counts_df = (
        features_df.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    )
    toxic_prior = n_toxic / (n_toxic + n_clean)
    toxic_count = F.col("toxic")
    clean_count = F.col("all") - F.col("toxic")
    log_ratio = F.log((toxic_count + toxic_prior) / n_toxic) - F.log(
        (clean_count + 1 - toxic_prior) / n_clean
    )
    # Log-likelihood ratio against the null hypothesis that the feature is equally frequent in both classes.
    evidence = sum(
        observed * F.log(F.greatest(observed, F.lit(1)) / (F.col("all") * prior))
        for observed, prior in (
            (toxic_count, toxic_prior),
            (clean_count, 1 - toxic_prior),
        )
    )
    selected = (
        counts_df.filter(
            (toxic_count >= _MIN_TOXIC_TEXTS)
            & (log_ratio > 0)
            & (evidence >= _MIN_EVIDENCE)
        )
        .select(
            "feature",
            (log_ratio * evidence / (evidence + math.log(n_toxic + n_clean))).alias(
                "value"
            ),
        )
        .orderBy(F.desc("value"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["value"].to_numpy()
