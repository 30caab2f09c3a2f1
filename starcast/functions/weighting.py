"""Term weights, association scores and norms of sparse vectors.

A sparse vector is an array of structs with a ``feature`` index and a ``weight``, sorted by
ascending feature index.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    expr,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    transform,
    try_divide,
)

from starcast.functions.arrays import bind


def inverse_document_frequency(doc_freq: Column, n_docs: Column) -> Column:
    """Compute the smoothed IDF, ``1 + ln(n_docs / (doc_freq + 1))``."""
    return 1 + log(n_docs / (doc_freq + 1.0))


def tfidf(tf: Column, idf: Column) -> Column:
    """Compute ``sqrt(tf) * idf`` for a term that occurs ``tf`` times in a document."""
    return sqrt(tf) * idf


def log_likelihood_ratio(k11: str, k12: str, k21: str, k22: str) -> Column:
    """Compute Dunning's G² for the 2x2 contingency table in the named columns.

    Each cell contributes ``k * ln(k / expected)``. Applying ``log1p`` to the relative deviation
    from the expected count is numerically stable even when one count is in the trillions and the
    others are tiny.
    """

    def cell_term(cell: str, same_row: str, same_column: str, opposite: str) -> str:
        deviation = f"double({cell}) * {opposite} - double({same_row}) * {same_column}"
        marginal_product = f"double({cell} + {same_row}) * ({cell} + {same_column})"
        return (
            f"if({cell} > 0, {cell} * log1p(({deviation}) / ({marginal_product})), 0)"
        )

    cell_terms = (
        cell_term(k11, k12, k21, k22),
        cell_term(k12, k11, k22, k21),
        cell_term(k21, k22, k11, k12),
        cell_term(k22, k21, k12, k11),
    )
    return expr(f"greatest(2 * ({' + '.join(cell_terms)}), 0)")


def drop_zero_entries(vector: Column) -> Column:
    """Remove explicit zeros from a sparse vector; a null vector becomes empty."""
    return coalesce(F.filter(vector, lambda entry: entry["weight"] != 0), array())


def norm(vector: Column, p: float) -> Column:
    """Compute the Lp norm of a vector; ``math.inf`` gives the maximum absolute weight."""
    weights = vector["weight"]
    if math.isinf(p):
        return greatest(array_max(weights), -array_min(weights))
    total = aggregate(weights, lit(0.0), lambda acc, x: acc + F.abs(x) ** p)
    return total ** (1 / p)


@dataclass(frozen=True)
class VectorNormalization:
    """Lp normalization settings: ``norm`` is the order p, and 0 disables normalization.

    ``log_normalize`` scales each weight to ``log_p(1 + weight)`` but still divides by the norm
    of the raw weights, so the result is not a unit vector.
    """

    norm: float = 2.0
    log_normalize: bool = False

    def __post_init__(self):
        if self.norm < 0 or self.log_normalize and not 1 < self.norm < math.inf:
            raise ValueError(
                "norm must not be negative; log_normalize needs a finite one above 1"
            )

    def weight(self, raw_weight: Column, vector_norm: Column) -> Column:
        """Normalize a single weight, given the norm of its vector."""
        scaled_weight = (
            log1p(raw_weight) / math.log(self.norm)
            if self.log_normalize
            else raw_weight
        )
        return try_divide(scaled_weight, vector_norm)

    def vector(self, raw_vector: Column) -> Column:
        if not self.norm:
            return raw_vector
        weights = bind(
            norm(raw_vector, self.norm),
            lambda vector_norm: transform(
                raw_vector["weight"], lambda weight: self.weight(weight, vector_norm)
            ),
        )
        return arrays_zip(
            raw_vector["feature"].alias("feature"), weights.alias("weight")
        )


L1 = VectorNormalization(1.0)
L2 = VectorNormalization(2.0)
LOG_L2 = VectorNormalization(2.0, log_normalize=True)
