"""Infer a text file's category and split from its directory path below an input root.

The standard layout is ``<split>/<category>/``, where the split is ``train`` or ``test``. The two
may be swapped, may use Hive-style ``split=`` and ``category=`` prefixes, and may have further
subdirectories. A layout with an ambiguous split or category fails the job.
"""

import re
from itertools import takewhile

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    element_at,
    format_string,
    get,
    greatest,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)

from starcast.filesystem import Path

# Defaults for files whose path does not specify a category or split.
DEFAULT_CATEGORY = "all"
DEFAULT_SPLIT = "train"

# Split assigned to files that are only scored, regardless of their directory.
ANY_SPLIT = "new"

_SPLIT_FOLDER_PATTERN = r"^(?:split=)?(train|test)$"
_TEST_NAME_PATTERN = r"(?<![a-z])test|Test|TEST"

# The partition value Spark writes for an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def unescape(name: Column) -> Column:
    return url_decode(replace(name, lit("+"), lit("%2B")))


def describe_input_root(
    spark: SparkSession, location: str, split: str | None = None
) -> Column:
    """Build a struct describing an input file, directory or glob, optionally of a fixed ``split``.

    ``depth`` is the number of leading directories to skip in each file's path. If no split is
    given, a location inside the standard layout keeps its own split and category directories.
    """
    path = Path(spark, location)
    segments = list(
        takewhile(lambda name: not re.search(r"[*?\[{]", name), path.names())
    )
    depth = len(segments) - path.is_file()
    split_dirs = Path(spark, f"{location}/{{,split=}}{{train,test}}")
    is_flat = split is None and not any(split_dirs.matching_names())
    if is_flat:
        split_indices = (
            i
            for i in range(depth)[:-3:-1]
            if re.match(_SPLIT_FOLDER_PATTERN, segments[i])
        )
        depth = next(split_indices, depth)
    return struct(
        lit(depth).alias("depth"),
        lit(split).cast("string").alias("split"),
        lit(is_flat).alias("is_flat"),
    )


def infer_category_and_split(file_name: Column, root: Column) -> Column:
    """Return a file's ``struct<category, split>``, given ``root`` from ``describe_input_root``."""
    segments = F.split(regexp_replace(file_name, r"^[^/]*(//[^/]*)?/", ""), "/")
    dirs = F.slice(
        segments, root.depth + 1, greatest(size(segments) - root.depth - 1, lit(0))
    )
    split_matches = transform(
        dirs, lambda name: regexp_extract(name, _SPLIT_FOLDER_PATTERN, 1)
    )
    splits = array_remove(array_distinct(split_matches), "")
    non_split_dirs = F.filter(dirs, lambda name: ~name.rlike(_SPLIT_FOLDER_PATTERN))
    category_dir = get(F.filter(dirs, lambda name: name.startswith("category=")), 0)
    partition_value = unescape(
        replace(substring_index(category_dir, "=", -1), lit(_HIVE_DEFAULT_PARTITION))
    )

    split_pos = array_position(split_matches, get(splits, 0))
    allows_default_split = (
        root.is_flat
        & (size(dirs) == 0)
        & ~element_at(segments, -1).rlike(_TEST_NAME_PATTERN)
    )
    ambiguous_field = (
        when(
            category_dir.isNull() & (split_pos > 1) & (size(non_split_dirs) > 1),
            "its category",
        )
        .when(root.split == ANY_SPLIT, lit(None))
        .when((size(splits) > 1) | (get(splits, 0) != root.split), "its split")
        .when(
            root.split.isNull() & (size(splits) == 0) & ~allows_default_split,
            "its split",
        )
    )
    message = "the path of %s leaves %s in doubt; use <split>/<category>/ folders or SplitFiles"
    inferred = struct(
        coalesce(partition_value, get(non_split_dirs, 0), lit(DEFAULT_CATEGORY)).alias(
            "category"
        ),
        coalesce(root.split, get(splits, 0), lit(DEFAULT_SPLIT)).alias("split"),
    )
    return when(ambiguous_field.isNull(), inferred).otherwise(
        raise_error(format_string(message, file_name, ambiguous_field))
    )
