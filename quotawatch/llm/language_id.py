"""Language identification with a string kernel.

Similarity is measured with the blended-spectrum presence kernel: the number of distinct character
n-grams two texts share, up to a maximum length, normalized so that self-similarity is 1. Each
language gets a one-vs-rest kernel ridge regression. The Nystrom approximation limits comparisons
to a small set of landmark texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotawatch.llm import arrays
from quotawatch.llm.inputs import unique_column_name, text_or_empty
from quotawatch.llm.runtime import (
    required_partitions,
    stage_to_disk,
    configure_arrow_batch_size,
)
from quotawatch.sources.scratch import scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_FEATURE_BITS = 16
_TEXTS_PER_PRODUCT = 32
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    Class scores are a text's kernel values multiplied by the dual coefficients. The kernel is itself
    a product with the landmark n-gram matrix, so ``weights`` stores the precomputed product of that
    matrix and the coefficients.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    longest_gram: int

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        for rows in map(
            list, batched(valid_rows if self.languages else [], _TEXTS_PER_PRODUCT)
        ):
            features = ngram_presence_matrix(
                [texts[row] for row in rows], self.longest_gram
            )
            class_scores = (
                features.astype(np.float32) @ self.weights / _norms(features)[:, None]
            )
            labels[rows] = np.array(self.languages, object)[class_scores.argmax(axis=1)]
            scores[rows] = class_scores.max(axis=1).clip(0, 1).round(4)
        return labels, scores


def ngram_presence_matrix(texts: list[str], longest_gram: int) -> np.ndarray:
    """Return a boolean matrix of hashed n-gram features, with one row per lowercased text."""
    features = np.zeros((len(texts), 2**_FEATURE_BITS), bool)
    for row, text in zip(features, texts):
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        hashes = np.ones_like(code_points)
        for shift in range(min(longest_gram, len(code_points))):
            hashes = (
                hashes[: len(code_points) - shift] + code_points[shift:]
            ) * 0x9E3779B1
            row[(hashes >> 32 - _FEATURE_BITS).astype(np.intp)] = True
    return features


def _norms(features: np.ndarray) -> np.ndarray:
    return np.sqrt([np.count_nonzero(row) for row in features])


def compute_kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the text-by-landmark kernel matrix from bit-packed n-gram features."""
    texts, landmarks = texts.view(np.uint64), landmarks.view(np.uint64)
    overlap_counts = np.array(
        [np.bitwise_count(landmarks & row).sum(axis=1) for row in texts]
    )
    ngram_counts = [np.bitwise_count(rows).sum(axis=1) for rows in (texts, landmarks)]
    return overlap_counts / np.sqrt(np.outer(*ngram_counts))


def fit_language_model(
    labeled_df: DataFrame,
    per_language: int = 2000,
    num_landmarks: int = 512,
    longest_gram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on at most ``per_language`` distinct, untruncated texts per ``lang`` value.

    The training sample and its landmarks (an equal share per language) are selected by text hash,
    so row order, duplicates and other columns do not affect the result. Rows with a null language
    or no letters are ignored. If no rows remain, the model predicts ``und`` for every text.
    """
    configure_arrow_batch_size(labeled_df.sparkSession)

    @F.arrow_udf("binary")
    def pack_ngram_features(texts: pa.Array) -> pa.Array:
        rows = (
            ngram_presence_matrix([text], longest_gram) for text in _decode_texts(texts)
        )
        return pa.array([np.packbits(row).tobytes() for row in rows], pa.binary())

    with scratch_scope():
        sample_df, languages = _sample_per_language(labeled_df, per_language)
        if not languages:
            return LanguageModel(
                (), np.empty((2**_FEATURE_BITS, 0), np.float32), longest_gram
            )
        sample_df = stage_to_disk(
            sample_df.select("lang", "rank", pack_ngram_features("text").alias("bits"))
        )
        landmarks_df = sample_df.filter(
            F.col("rank") <= required_partitions(num_landmarks, len(languages))
        )
        landmarks = _to_packed_bit_matrix(
            [row.bits for row in sorted(landmarks_df.collect())]
        )
        gram_matrix, moments = _normal_equations(sample_df, landmarks, languages)

    dual_coefs = np.linalg.lstsq(
        gram_matrix + ridge * compute_kernel(landmarks, landmarks), moments, rcond=1e-12
    )[0]
    weights = np.zeros((2**_FEATURE_BITS, len(languages)))
    for bits, coefficients in zip(landmarks, dual_coefs):
        ngram_indices = np.flatnonzero(np.unpackbits(bits))
        weights[ngram_indices] += coefficients / np.sqrt(len(ngram_indices))
    return LanguageModel(languages, weights.astype(np.float32), longest_gram)


def _sample_per_language(
    labeled_df: DataFrame, per_language: int
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the sample, ranked per language, and the languages. Only sampled texts are shuffled."""
    valid_df = labeled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid_df = valid_df.select("lang", "text", F.xxhash64("text").alias("draw"))
    hashes_df = stage_to_disk(valid_df.select("lang", "draw").distinct())
    counts = dict(hashes_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    # Downsample common languages to a few times the sample size to avoid skew in the ranking window.
    strides = [max(1, count // (2 * per_language + 50)) for count in counts.values()]
    stride = F.get(
        F.lit([1, *strides]), F.array_position(F.lit(list(counts)), F.col("lang"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked_df = hashes_df.filter(F.col("draw") % stride == 0).withColumn("rank", rank)
    sample_keys_df = F.broadcast(ranked_df.filter(F.col("rank") <= per_language))
    sample_df = valid_df.join(sample_keys_df, ["lang", "draw"]).dropDuplicates(
        ["lang", "draw"]
    )
    return sample_df, tuple(sorted(counts))


def _normal_equations(
    sample_df: DataFrame, landmarks: np.ndarray, languages: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y for kernel matrix K and one-hot targets Y from per-partition sums."""
    broadcast_landmarks = sample_df.sparkSession.sparkContext.broadcast(landmarks)
    shape = (len(landmarks), len(landmarks) + len(languages))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            kernel = compute_kernel(
                _to_packed_bit_matrix(arrays.to_python_objects(batch["bits"])),
                broadcast_landmarks.value,
            )
            labels = [
                languages.index(lang)
                for lang in arrays.to_python_objects(batch["lang"])
            ]
            sums += kernel.T @ np.hstack([kernel, np.eye(len(languages))[labels]])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partials = (
        sample_df.repartition(_TRAINING_TASKS)
        .mapInArrow(compute_partial_sums, "sums BINARY")
        .collect()
    )
    broadcast_landmarks.destroy()
    sums = sum(np.frombuffer(row.sums).reshape(shape) for row in partials)
    return sums[:, : len(landmarks)], sums[:, len(landmarks) :]


def _to_packed_bit_matrix(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        raw.decode(errors="replace")
        for raw in arrays.to_python_objects(texts.cast(pa.binary()))
    ]


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, replacing any existing columns of those names.

    Each prediction depends only on the row's full ``text``. The score estimates the probability
    that the prediction is correct, and ties are broken alphabetically. Null texts and texts with no
    letters get ``und`` with score 0.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred STRING, score DOUBLE")
    def predict_batch(texts: pa.Array) -> pa.Array:
        labels, scores = LanguageModel(**broadcast_model.value).predict(
            _decode_texts(texts)
        )
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    result_col = unique_column_name(docs, "language")
    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    predictions_df = docs.withColumn(
        result_col, predict_batch.asNondeterministic()(text_or_empty())
    )
    return predictions_df.withColumns(
        {name: F.col(result_col)[name] for name in ("lang_pred", "score")}
    ).drop(result_col)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Return, unchanged, the rows identified as a known language with at least ``min_score``."""
    predictions_df = predict_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions_df.filter(is_identified).select("row.*")
