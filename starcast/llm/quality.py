"""Grade document quality using ordinal regression on hashed text features (McCullagh 1980).

A single weight vector maps each text to a latent score, and ordered thresholds divide the scores
into grades: ``P(grade > k) = sigmoid(score - thresholds[k])``. Unlike with separate classifiers,
the tail probabilities are always consistent, and one model supports every cutoff.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size, struct, xxhash64

from starcast.llm.batches import limit_arrow_batch_size, map_text_blocks
from starcast.llm.frames import add_struct_fields
from starcast.llm.tokens import DIGIT, HASH_MULTIPLIER, PUNCTUATION, Tokens
from starcast.staging import stage, staging_scope

# Words with the same prefix share a stem feature; longer words also get a full-word feature.
_STEM_LENGTH = 5

# The first buckets are reserved for layout features; the rest hold word features.
_LAYOUT_BITS = 12
# Layout frequencies are below 1, so scale them up to have as much influence as several words.
_LAYOUT_SCALE = 8.0

# BM25 parameters (Robertson et al. 1995): term frequency saturation (k1), length normalization (b),
# and the document length in tokens at which a single occurrence has density 1.
_SATURATION = 2.0
_LENGTH_EFFECT = 0.5
_PIVOT_TOKENS = 100

# Scale presence to half the maximum density during training, so the penalty favours neither.
_PRESENCE_SCALE = (_SATURATION + 1) / 2


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality model.

    Training uses a deterministic random sample of at most ``max_examples`` rated documents, reduced
    further if it has more than ``max_entries`` features in total (8 bytes each). ``sparsity``
    scales the L1 penalty, which keeps the weights of uninformative words at 0.
    """

    hash_bits: int = 20
    max_examples: int = 10_000
    max_entries: int = 6_000_000
    sparsity: float = 0.25
    steps: int = 80
    learning_rate: float = 0.4


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ascending ``grades``, ``thresholds`` between them, two ``weights`` per bucket.

    The first row of ``weights`` applies to feature presence, for signals that indicate low quality
    at any text length. The second applies to feature density, for signals that matter only when
    they are frequent.
    """

    hash_bits: int
    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade_shares(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        text_indices, buckets, values = extract_hashed_features(texts, self.hash_bits)
        presence_weights, density_weights = self.weights.take(buckets, axis=1)
        scores = np.bincount(
            text_indices, presence_weights + density_weights * values, len(texts)
        )
        return -np.diff(
            _sigmoid(scores[:, None] - np.r_[-np.inf, self.thresholds, np.inf])
        )


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel | None:
    """Fit a model on the documents in ``ratings(doc_id, grade)``, or return None if none match.

    Grades can be any numbers, where higher is better. Null ids and null grades are ignored.
    Duplicate ids are reduced to one example, using the lowest grade and the first text in byte order.
    """
    examples = _collect_training_examples(docs, ratings, settings)
    if not len(examples):
        return None
    grades, grade_indices = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    buckets, values = (
        examples[name].combine_chunks() for name in ("buckets", "values")
    )
    encoded_buckets = buckets.flatten().dictionary_encode()
    design = _DesignMatrix(
        buckets.value_lengths().to_numpy(),
        encoded_buckets.indices.to_numpy(),
        values.flatten().to_numpy(),
    )
    weights, thresholds = _maximize_likelihood(design, grade_indices, settings)
    bucket_weights = np.zeros((2, 1 << settings.hash_bits), np.float32)
    bucket_weights[:, encoded_buckets.dictionary.to_numpy()] = weights.reshape(
        2, -1
    ) * [[_PRESENCE_SCALE], [1]]
    return QualityModel(settings.hash_bits, grades, thresholds, bucket_weights)


def grade_documents(
    docs: DataFrame,
    model: QualityModel | None,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of at least ``min_grade``) and ``keep``.

    Each row is scored independently on its full text, without a shuffle. Null text is treated as
    empty and scored as having no features. The ``min_probability`` threshold is inclusive. If
    ``model`` is None, both scores are null and ``keep`` is true for every row.

    Duplicate rows and null ids are preserved, as are other columns unless an output column has the
    same name. Empty input gives empty output.
    """
    if model is None:
        null_score = lit(None).cast("double")
        scores = struct(
            null_score.alias("expected_grade"), null_score.alias("tail_probability")
        )
        return add_struct_fields(docs, scores.withField("keep", lit(True)))

    def grade_batch(texts: pa.Array) -> tuple:
        probabilities = model.grade_shares(texts)
        tail_probability = np.clip(probabilities @ (model.grades >= min_grade), 0, 1)
        return (
            probabilities @ model.grades,
            tail_probability,
            tail_probability >= min_probability,
        )

    limit_arrow_batch_size(docs.sparkSession)
    schema = "expected_grade double, tail_probability double, keep boolean"
    return add_struct_fields(docs, map_text_blocks(col("text"), grade_batch, schema))


def extract_hashed_features(
    texts: pa.Array, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash bucket and density of every feature, in that order.

    A word's density is its BM25 term frequency (saturated and length-normalized). A token shape
    bigram's density is its relative frequency, which captures capitalization, lists and repetition.
    """
    tokens = Tokens(texts, PUNCTUATION, split_unspaced=True)
    n_layout_buckets = 1 << _LAYOUT_BITS
    stem_hashes = tokens.hashes(_STEM_LENGTH)
    word_hashes = tokens.hashes()
    long_word_indices = np.flatnonzero(word_hashes != stem_hashes)
    term_hashes = np.r_[stem_hashes, word_hashes.take(long_word_indices)]
    lexical_buckets = term_hashes % np.uint64(
        (1 << hash_bits) - n_layout_buckets
    ) + np.uint64(n_layout_buckets)
    shapes = np.where(
        tokens.classes < DIGIT, stem_hashes, tokens.classes * 2 + tokens.is_capitalized
    )
    is_same_text = np.diff(tokens.owners) == 0
    shapes[1:] ^= HASH_MULTIPLIER * (
        is_same_text & (stem_hashes[1:] == stem_hashes[:-1])
    )
    shapes[1:] += shapes[:-1] * HASH_MULTIPLIER * is_same_text
    layout_buckets = (shapes * HASH_MULTIPLIER) >> np.uint64(64 - _LAYOUT_BITS)

    text_indices = np.r_[
        tokens.owners, tokens.owners.take(long_word_indices), tokens.owners
    ]
    keys = (text_indices << hash_bits) | np.r_[lexical_buckets, layout_buckets].view(
        np.int64
    )
    keys, counts = np.unique(keys, return_counts=True)
    text_indices = keys >> hash_bits
    buckets = keys & ((1 << hash_bits) - 1)
    lengths = np.diff(tokens.offsets)[text_indices]
    length_norm = _SATURATION * (
        1 - _LENGTH_EFFECT + _LENGTH_EFFECT * lengths / _PIVOT_TOKENS
    )
    bm25_tf = (_SATURATION + 1) * counts / (counts + length_norm)
    return (
        text_indices,
        buckets,
        np.where(buckets < n_layout_buckets, _LAYOUT_SCALE * counts / lengths, bm25_tf),
    )


def _collect_training_examples(
    docs: DataFrame, ratings: DataFrame, settings: QualitySettings
) -> pa.Table:
    """Collect a bounded training sample, with features extracted from full texts on the executors."""

    def featurize(texts: pa.Array) -> tuple:
        text_indices, buckets, values = extract_hashed_features(
            texts, settings.hash_bits
        )
        split_points = np.searchsorted(text_indices, np.arange(1, len(texts)))
        return np.split(buckets.astype(np.int32), split_points), np.split(
            values.astype(np.float32), split_points
        )

    limit_arrow_batch_size(docs.sparkSession)
    sample_order = [xxhash64("doc_id"), col("doc_id")]
    valid_ratings = ratings.select("doc_id", col("grade").cast("double")).dropna()
    sampled_ratings = (
        valid_ratings.groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_order)
        .limit(settings.max_examples)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_ratings), "doc_id")
    texts = texts.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    features = map_text_blocks(
        col("text"), featurize, "buckets array<int>, values array<float>"
    )
    with staging_scope():
        sample = stage(add_struct_fields(texts, features).drop("text"))
        # This unpartitioned window is safe: it only sees feature counts for the bounded sample.
        cumulative_entries = (
            F.sum(size("buckets")).over(Window.orderBy(sample_order)).alias("entries")
        )
        within_budget = sample.select("doc_id", cumulative_entries).filter(
            col("entries") <= settings.max_entries
        )
        return (
            sample.join(broadcast(within_budget), "doc_id", "left_semi")
            .toArrow()
            .sort_by("doc_id")
        )


class _DesignMatrix:
    """Sparse design matrix with mean-centred columns, so that no feature acts as an intercept.

    Presence columns come first, followed by density columns. Both share one sparsity pattern.
    """

    def __init__(
        self, row_lengths: np.ndarray, columns: np.ndarray, values: np.ndarray
    ):
        self.lengths = row_lengths
        self.starts = (np.cumsum(row_lengths) - row_lengths)[row_lengths > 0]
        self.columns = columns.astype(np.intp)
        self.values = values
        doc_freqs = np.bincount(self.columns)
        self.means = np.r_[
            _PRESENCE_SCALE * doc_freqs, np.bincount(self.columns, values)
        ] / len(row_lengths)
        self.norms = np.sqrt(
            np.r_[_PRESENCE_SCALE**2 * doc_freqs, np.bincount(self.columns, values**2)]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        presence_weights, density_weights = weights.astype(np.float32).reshape(2, -1)
        terms = density_weights.take(self.columns)
        terms *= self.values
        terms += (_PRESENCE_SCALE * presence_weights).take(self.columns)
        row_sums = np.zeros(len(self.lengths))
        row_sums[self.lengths > 0] = np.add.reduceat(terms, self.starts)
        return row_sums - np.sum(self.means * weights)

    def transposed_times(self, score_grad: np.ndarray) -> np.ndarray:
        terms = np.repeat(score_grad, self.lengths)
        presence_grad = _PRESENCE_SCALE * np.bincount(self.columns, terms)
        terms *= self.values
        return (
            np.r_[presence_grad, np.bincount(self.columns, terms)]
            - self.means * score_grad.sum()
        )


def _maximize_likelihood(
    design: _DesignMatrix, grade_indices: np.ndarray, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds with Adam, applying L1 soft-thresholding after each step.

    Thresholds are parameterized as the first threshold and the log gaps, which keeps them ordered.
    The penalty starts high and decays, so strong features are fitted before the many weak ones.
    """
    n_weights = len(design.means)
    grade_cdf = np.cumsum(np.bincount(grade_indices))[:-1] / len(grade_indices)
    initial_thresholds = np.log(grade_cdf / (1 - grade_cdf))
    params = np.r_[
        np.zeros(n_weights), initial_thresholds[:1], np.log(np.diff(initial_thresholds))
    ]
    penalty = np.r_[
        settings.sparsity * (1 + design.norms), np.zeros(len(initial_thresholds))
    ]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, settings.steps + 1):
        weights, threshold_params = np.split(params, [n_weights])
        score_grad, threshold_param_grad = log_likelihood_gradients(
            design.times(weights), threshold_params, grade_indices
        )
        gradient = np.r_[design.transposed_times(score_grad), threshold_param_grad]
        first_moment += (gradient - first_moment) * max(0.1, 1 / step)
        second_moment += (gradient**2 - second_moment) * max(0.1, 1 / step)
        step_sizes = (
            settings.learning_rate
            * (1 - (step - 1) / settings.steps)
            / np.sqrt(second_moment + 1e-6)
        )
        updated_params = params + step_sizes * first_moment
        shrinkage = step_sizes * penalty * 8 ** max(1 - 3 * step / settings.steps, 0)
        params = np.sign(updated_params) * np.maximum(
            np.abs(updated_params) - shrinkage, 0
        )
    weights, threshold_params = np.split(params, [n_weights])
    return weights, ordered_thresholds(threshold_params) + design.means @ weights


def ordered_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.r_[threshold_params[:1], np.exp(threshold_params[1:])])


def log_likelihood_gradients(
    scores: np.ndarray, threshold_params: np.ndarray, grade_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients with respect to the scores and threshold parameters."""
    edges = np.r_[-np.inf, ordered_thresholds(threshold_params), np.inf]
    lower = edges[grade_indices]
    upper = edges[grade_indices + 1]
    gap_grad = np.exp(lower - upper) / -np.expm1(lower - upper)
    lower_grad = -_sigmoid(lower - scores) - gap_grad
    upper_grad = _sigmoid(scores - upper) + gap_grad
    threshold_grad = (
        np.bincount(grade_indices, lower_grad)[1:]
        + np.bincount(grade_indices, upper_grad)[:-1]
    )
    jacobian_scale = np.r_[1, np.exp(threshold_params[1:])][: len(threshold_params)]
    return (
        -(lower_grad + upper_grad),
        np.cumsum(threshold_grad[::-1])[::-1] * jacobian_scale,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
