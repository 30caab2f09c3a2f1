"""Helpers for vectorized processing of Arrow text batches in size-bounded blocks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A task's working memory is tens of times this size or its longest text, whichever is larger.
BLOCK_BYTES = 2**18

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default is tuned for narrow rows. Several copies of a batch are held off-heap and in
    the Python worker, so with full texts the default would cost hundreds of megabytes per task.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about ``BLOCK_BYTES`` without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // BLOCK_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_text_blocks(
    text: Column, block_fn: Callable[[pa.Array], Sequence], schema: str
) -> Column:
    """Map each text to a struct by applying ``block_fn`` to blocks of texts.

    ``block_fn`` receives nulls as empty strings and returns one column per field of ``schema``.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def process_block(texts: pa.Array) -> pa.Array:
        columns = zip(block_fn(texts.fill_null("")), fields, strict=True)
        arrays = [pa.array(values, field.type) for values, field in columns]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(struct_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_block(texts[block]) for block in iter_block_slices(texts)]
        )

    return process_batch(text.cast("string"))


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges into parallel arrays of each element's range index and value."""
    range_indexes = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indexes,
        np.arange(len(range_indexes))
        + (starts + counts - np.cumsum(counts))[range_indexes],
    )
