"""Language identification using kernel ridge regression with a string kernel.

The blended spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share (Ionescu et al. 2014). The Nystroem method (Williams and Seeger 2001) restricts the
regression to the span of a few landmark passages, so fitting takes one distributed pass that sums
small matrices, followed by solving one small linear system.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    struct,
    substr,
    when,
    xxhash64,
)

from starcast.llm.batches import limit_arrow_batch_size, map_text_blocks
from starcast.llm.frames import add_struct_fields
from starcast.operators.ordering import top_k
from starcast.staging import stage, staging_scope

UNDETERMINED = "und"

# Limits model size: every task receives one weight column per language.
MAX_LANGUAGES = 1_000

# Number of texts per matrix multiplication.
_BATCH_SIZE = 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class SpectrumKernel:
    """Normalized kernel over n-grams of 1 to ``max_ngram`` characters, hashed to ``hash_bits``.

    A long text contains nearly every n-gram, which makes presence uninformative. Presence is
    therefore recorded per chunk of ``passage`` characters and summed over the text's chunks.
    """

    max_ngram: int = 4
    hash_bits: int = 15
    passage: int = 2048

    def spectra(self, texts: Sequence[str]) -> np.ndarray:
        """Return an L2-normalized feature row per text; dot products of rows give the kernel."""
        features = np.zeros((len(texts), 1 << self.hash_bits), np.float32)
        for row, text in zip(features, texts):
            normalized = b" ".join(
                text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()
            ).decode()
            code_points = np.frombuffer(
                f" {normalized} ".encode("utf-32-le"), np.uint32
            )
            for start in range(0, len(code_points), self.passage):
                passage = code_points[start : start + self.passage + self.max_ngram - 1]
                # NumPy fancy indexing increments a duplicate index only once.
                row[self._buckets(passage)] += 1
            row /= math.sqrt(row @ row)
        return features

    def times(self, texts: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' spectra by ``matrix``, one batch at a time."""
        return np.vstack(
            [self.spectra(batch) @ matrix for batch in batched(texts, _BATCH_SIZE)]
        )

    def _buckets(self, code_points: np.ndarray) -> np.ndarray:
        hashes = [code_points * _HASH_MULTIPLIER]
        for offset in range(1, self.max_ngram):
            hashes.append((hashes[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER)
        return (np.concatenate(hashes) >> (32 - self.hash_bits)).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one column of ``weights`` per language.

    The weights are the landmark spectra multiplied by their dual coefficients. Precomputing this
    product avoids comparing each text with every landmark during scoring.
    """

    kernel: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    kernel: SpectrumKernel = SpectrumKernel(),
    n_landmarks: int = 256,
    examples_per_language: int = 2_500,
    ridge: float = 0.01,
) -> LanguageModel | None:
    """Fit a one-vs-rest regression for each language in ``docs(doc_id, text, lang)``.

    Languages with more than ``examples_per_language`` rows are downsampled to roughly that size
    using a hash of id and text; the training set stays on the cluster. Landmarks are split evenly
    across languages. Rows with a null ``lang`` or no letters are ignored, and duplicate rows are
    counted each time. Returns None if there are no usable rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with staging_scope():
        examples = stage(_sample_per_language(docs, examples_per_language))
        languages = sorted(
            row.lang for row in examples.select("lang").distinct().collect()
        )
        if not languages:
            return None
        passages = _sample_landmarks(
            examples, math.ceil(n_landmarks / len(languages)), kernel.passage
        )
        moments = _compute_normal_equations(examples, kernel, passages, languages)

    landmarks = kernel.spectra(passages)
    gram, correlations = np.hsplit(moments, [len(passages)])
    eigenvalues, eigenvectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    is_stable = eigenvalues > 1e-5 * eigenvalues[-1]
    whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
    regularized_gram = whitening.T @ gram @ whitening + ridge * np.eye(
        whitening.shape[1]
    )
    dual_coefs = whitening @ np.linalg.solve(
        regularized_gram, whitening.T @ correlations
    )
    return LanguageModel(
        kernel, tuple(languages), landmarks.T @ dual_coefs.astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the regression output rescaled from [-1, 1] to [0, 1].

    Each row is scored independently on its full text, without a shuffle. Ties are broken
    alphabetically by language. Null texts and texts with no letters get ``und`` with score 0, as
    do all rows if ``model`` is None. Duplicate rows and null ids are kept. Existing columns are
    preserved unless an output column has the same name. Empty input produces empty output.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model is None:
        return add_struct_fields(docs, undetermined)

    def predict(texts: pa.Array) -> tuple:
        raw_scores = model.kernel.times(texts.to_pylist(), model.weights).astype(float)
        labels = [model.languages[index] for index in raw_scores.argmax(axis=1)]
        return labels, np.clip((raw_scores.max(axis=1) + 1) / 2, 0, 1)

    limit_arrow_batch_size(docs.sparkSession)
    prediction = map_text_blocks(col("text"), predict, "lang_pred string, score double")
    return add_struct_fields(
        docs, when(_has_letter(), prediction).otherwise(undetermined)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_per_language(docs: DataFrame, per_language: int) -> DataFrame:
    labelled = docs.select("doc_id", "text", "lang").dropna(subset="lang")
    counts = stage(labelled.groupBy("lang").count())
    if counts.count() > MAX_LANGUAGES:
        raise ValueError(f"column lang has more than {MAX_LANGUAGES} distinct values")
    is_sampled = pmod(xxhash64("doc_id", "text"), col("count")) < per_language
    sampled = labelled.join(broadcast(counts), "lang").filter(
        is_sampled & _has_letter()
    )
    return sampled.select("text", "lang")


def _sample_landmarks(examples: DataFrame, per_language: int, length: int) -> list[str]:
    """Sample distinct passages for each language, choosing texts and offsets by hash."""
    start = pmod(xxhash64("text"), greatest(F.length("text") - length + 1, lit(1))) + 1
    passage = substr("text", start.cast("int"), lit(length)).alias("passage")
    passages = examples.select("lang", passage).distinct()
    sampled = top_k(passages, ["lang"], [xxhash64("passage"), "passage"], per_language)
    return sorted(row.passage for row in sampled.collect())


def _compute_normal_equations(
    examples: DataFrame,
    kernel: SpectrumKernel,
    passages: list[str],
    languages: list[str],
) -> np.ndarray:
    """Return ``[K'K, K'Y]`` for the example-landmark kernel matrix ``K`` and +/-1 targets ``Y``."""
    shape = len(passages), len(passages) + len(languages)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = kernel.spectra(passages).T
        total = np.zeros(shape)
        for batch in batches:
            kernel_matrix = kernel.times(batch["text"].to_pylist(), landmarks).astype(
                float
            )
            one_hot = np.array(batch["lang"].to_pylist(), object)[:, None] == languages
            total += kernel_matrix.T @ np.hstack([kernel_matrix, 2.0 * one_hot - 1])
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    n_partitions = examples.sparkSession.sparkContext.defaultParallelism
    partial_sums = examples.coalesce(n_partitions).mapInArrow(
        sum_partition, "cell long, value double"
    )
    cell_sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return cell_sums["value"].to_numpy().reshape(shape)
