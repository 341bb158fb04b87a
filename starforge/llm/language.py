"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are trained with follow-the-regularised-leader (FTRL) and elastic-net penalties (McMahan et al., 2013).
Shards of the training set are processed in parallel, and their optimiser states are averaged after each epoch.
Temperature scaling, fitted on a holdout set, converts the scores to calibrated probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.documents import text_or_empty, with_derived_columns
from starforge.session import ship_package
from starforge.storage import materialize, release

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_EXAMPLES_PER_SHARD = 400
_CALIBRATE_EVERY = 5
_LETTER = r"\p{L}"


def _hash_ngrams(text: str) -> np.ndarray:
    """Return the hashed feature index of every lowercased character n-gram of length 1 to 3."""
    code_points = np.frombuffer(f" {text} ".lower().encode("utf-32-le"), np.uint32)
    hashes = np.full(len(code_points), 0x811C9DC5, np.uint32)
    features = []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = hashes[: len(code_points) - shift]
        hashes = (hashes ^ (hashes >> 15) ^ code_points[shift:]) * np.uint32(0x9E3779B1)
        features.append(hashes >> (32 - _FEATURE_BITS))
    return np.concatenate(features)


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and their L2-normalised TF-IDF values."""
    features, counts = np.unique(_hash_ngrams(text), return_counts=True)
    values = (1 + np.log(counts)) * idf[features]
    return features, values / np.linalg.norm(values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The optimiser state is ``[z, n]``: the sums of adjusted and of squared gradients."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 3

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights from ``state``. A weight is exactly zero where ``|z|`` is at most the L1 penalty."""
        z, n = state
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one training example."""
        z, n = prev_state = state[:, features]
        weights = self.weights(prev_state)
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        new_n = n + gradient**2
        state[:, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with one ``weights`` column per language. Its size is independent of the corpus size."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pd.Series) -> np.ndarray:
        """Return temperature-scaled logits of shape ``(n_texts, n_languages)``."""
        rows = [
            values @ self.weights[features]
            for features, values in (_tfidf_vector(text, self.idf) for text in texts)
        ]
        return np.reshape(rows, (len(texts), len(self.languages))) / self.temperature


def fit_language_model(
    labelled: DataFrame, max_per_language: int = 1000, learner: Ftrl = Ftrl()
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies use all such rows. The classifier uses a hash-based sample of at most ``max_per_language``
    distinct full texts per language, with every fifth held out for temperature calibration. If no rows qualify,
    the model has no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    ship_package(labelled.sparkSession)
    df = labelled.select(
        F.make_valid_utf8("text").alias("text"), F.col("lang").cast("string")
    )
    df = df.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    counts = df.groupBy("lang").agg(F.count("*"), F.approx_count_distinct("text"))
    counts = counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return LanguageModel((), np.ones(_NUM_FEATURES), np.zeros((_NUM_FEATURES, 0)))

    languages, doc_counts, distinct_counts = zip(*counts)
    idf = np.log((1 + sum(doc_counts)) / (1 + _document_frequencies(df))) + 1
    label = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    df = df.select(
        label.cast("int").alias("label"), F.xxhash64("text").alias("draw"), "text"
    )
    sample_rate = F.lit(
        [1.2 * max_per_language / n_texts for n_texts in distinct_counts]
    )[F.col("label")]
    candidates = materialize(
        df.where(
            F.shiftrightunsigned("draw", 11) / float(1 << 53) < sample_rate
        ).distinct()
    )
    # The broadcast is bounded by max_per_language hashes for each of at most MAX_LANGUAGES labels.
    bottom_k = candidates.groupBy("label").agg(
        F.slice(F.sort_array(F.collect_set("draw")), 1, max_per_language).alias("draws")
    )
    sample_keys = bottom_k.select(
        "label", F.posexplode("draws").alias("position", "draw")
    )
    sample = candidates.join(F.broadcast(sample_keys), ["label", "draw"])

    is_holdout = F.col("position") % _CALIBRATE_EVERY == _CALIBRATE_EVERY - 1
    model = LanguageModel(
        languages, idf, _train(sample.where(~is_holdout), idf, len(languages), learner)
    )
    model = replace(
        model, temperature=_calibrate_temperature(sample.where(is_holdout), model)
    )
    release(candidates)
    return model


def _document_frequencies(df: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        doc_freq = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for text in batch.text:
                # NumPy increments a repeated index only once, so each feature counts once per document.
                doc_freq[_hash_ngrams(text)] += 1
        yield pd.DataFrame(
            {"feature": np.flatnonzero(doc_freq), "texts": doc_freq[doc_freq > 0]}
        )

    partial_counts = df.select("text").mapInPandas(
        count_partition, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), _NUM_FEATURES
    )


def _train(
    examples: DataFrame, idf: np.ndarray, n_classes: int, learner: Ftrl
) -> np.ndarray:
    n_shards = math.ceil(examples.count() / _EXAMPLES_PER_SHARD)
    sharded = examples.withColumn("shard", F.pmod("draw", F.lit(n_shards))).repartition(
        n_shards, "shard"
    )
    state = np.zeros((2, _NUM_FEATURES, n_classes))
    for _ in range(learner.passes):
        state = state + _sum_shard_updates(sharded, state, idf, learner) / n_shards
    return learner.weights(state)


def _sum_shard_updates(
    examples: DataFrame, state: np.ndarray, idf: np.ndarray, learner: Ftrl
) -> np.ndarray:
    """Train for one epoch on each shard and return the sum of the ``state`` deltas."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pd.DataFrame) -> pd.DataFrame:
        local_state = broadcast_state.value.copy()
        for example in shard.sort_values(["position", "label"]).itertuples():
            learner.learn(local_state, *_tfidf_vector(example.text, idf), example.label)
        delta = (local_state - broadcast_state.value).ravel()
        return pd.DataFrame(
            {"cell": np.flatnonzero(delta), "change": delta[delta != 0]}
        )

    deltas = examples.groupBy("shard").applyInPandas(
        train_shard, "cell long, change double"
    )
    totals = deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    broadcast_state.unpersist()
    return np.bincount(
        totals["cell"].to_numpy(), totals["change"].to_numpy(), state.size
    ).reshape(state.shape)


def _calibrate_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss.

    Targets use Laplace smoothing; otherwise a perfectly classified holdout set would drive the temperature to zero.
    """

    @F.pandas_udf("array<double>")
    def compute_logits(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.logits(texts)), dtype=object)

    scored = examples.select("label", compute_logits("text")).collect()
    n_classes = len(model.languages)
    if not scored or n_classes == 1:
        return 1.0
    labels, logits = map(np.array, zip(*scored))
    targets = (np.eye(n_classes)[labels] * len(labels) + 1) / (len(labels) + n_classes)
    temperatures = np.geomspace(0.05, 20, 121)
    return float(
        min(
            temperatures,
            key=lambda t: -(targets * np.log(_softmax(logits / t) + 1e-300)).sum(),
        )
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its probability ``score`` to ``docs``.

    Predictions depend only on the text, so duplicate rows get the same result. Empty input gives empty output.
    Ties go to the language that sorts first. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the model has no languages.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        probs = _softmax(broadcast_model.value.logits(texts))
        labels = np.array(broadcast_model.value.languages, object)[probs.argmax(axis=1)]
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        return pd.DataFrame(
            {
                "lang_pred": np.where(has_letter, labels, UNDETERMINED),
                "score": has_letter * probs.max(axis=1).round(6),
            }
        )

    prediction = predict(F.make_valid_utf8(text_or_empty()))
    return with_derived_columns(
        docs,
        prediction,
        lambda pred: {name: pred[name] for name in ("lang_pred", "score")},
    )
