"""Skew-aware joins of a large table to a smaller one, with a size check before every broadcast."""

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
)
from pyspark.sql.pandas.types import to_arrow_schema

from starcast.limits import BROADCAST_ROWS, INLINE_ROWS
from starcast.operators.portions import Portions
from starcast.staging import is_staged, stage


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, keeping a single copy of each join key."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    nullable_keys = {
        key for key in keys if left.schema[key].nullable and right.schema[key].nullable
    }
    conditions = (
        f"{key} {'<=>' if key in nullable_keys else '='} {right_aliases[key]}"
        for key in keys
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), expr(" AND ".join(conditions)), how
    )
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


class LookupTable:
    """A lookup table for joins on heavily skewed keys. The table must be cheap to scan.

    A table within the broadcast limit is broadcast in full. For a larger one, only the hot keys
    are broadcast: as many as fit the limit, ranked by ``popularity`` (e.g. document frequency).
    The remaining keys use a shuffle join, where adaptive query execution splits any hot key that
    is missing from the table. Without ``popularity``, hot keys are found by counting the rows on
    the probe side.

    Pass the table's row count or an upper bound as ``n_rows``, if known. ``absent`` lists keys
    that are missing from the table but are looked up more often than any other. ``row_size`` is
    the number of ordinary rows that each row counts as, for tables with long arrays.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        popularity: Column | None = None,
        n_rows: int | None = None,
        absent: DataFrame | None = None,
        row_size: int = 1,
    ):
        self.table = table
        self.keys = list(keys)
        self.n_rows = table.count() if n_rows is None else n_rows
        self._limit = BROADCAST_ROWS.of(table.sparkSession) // row_size
        self._fits = self.n_rows <= self._limit
        self._parts = None
        if not self._fits and popularity is not None:
            key_popularity = table.select(
                *keys, popularity.cast("double").alias("_popularity")
            )
            if absent is not None:
                key_popularity = key_popularity.union(
                    absent.select(*keys, lit(2.0**63))
                )
            self._parts = self._split(key_popularity)

    def shared(self, source: DataFrame) -> DataFrame:
        """Stage an expensive source if ``join`` will scan it for both hot and cold keys."""
        return source if self._fits or is_staged(source) else stage(source)

    def join(
        self, df: DataFrame, how: str = "inner", portions: Portions | None = None
    ) -> DataFrame:
        """Join ``df`` to the table: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        If ``df`` is partitioned by ``portions``, shuffled rows are repartitioned to match.
        """
        if self._fits:
            return null_safe_join(df, broadcast(self.table), self.keys, how)
        hot_keys, hot_lookup, cold_lookup = self._parts or self._split(self._demand(df))
        keeps_unmatched = how in ("left", "left_anti")
        hot_df = (
            null_safe_join(df, hot_keys, self.keys, "left_semi")
            if keeps_unmatched
            else df
        )
        cold_df = null_safe_join(df, hot_keys, self.keys, "left_anti")
        hot_df = null_safe_join(hot_df, hot_lookup, self.keys, how)
        cold_df = null_safe_join(cold_df, cold_lookup, self.keys, how)
        return hot_df.unionByName(portions.deal(cold_df) if portions else cold_df)

    def _demand(self, df: DataFrame) -> DataFrame:
        """Count each key in ``df``, emitting one row per matching table row, or one if none."""
        key_counts = df.groupBy(self.keys).agg(count("*").alias("_popularity"))
        return stage(
            null_safe_join(key_counts, self.table.select(self.keys), self.keys, "left")
        )

    def _split(
        self, key_popularity: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the hot keys and their table rows, both broadcast, and the remaining rows."""
        key_tiers = key_popularity.groupBy(self.keys).agg(
            floor(log1p(avg("_popularity"))).alias("_tier"), count("*").alias("_size")
        )
        tier_sizes = sorted(
            key_tiers.dropna(subset="_tier").groupBy("_tier").sum("_size").collect()
        )[::-1]
        cumulative_sizes = accumulate(size for _, size in tier_sizes)
        hot_tiers = [
            tier
            for (tier, _), size in zip(tier_sizes, cumulative_sizes)
            if size <= self._limit
        ]
        hot_keys = broadcast(
            stage(key_tiers.where(col("_tier").isin(hot_tiers)).select(self.keys))
        )
        hot_lookup = stage(null_safe_join(self.table, hot_keys, self.keys, "left_semi"))
        cold_lookup = null_safe_join(self.table, hot_keys, self.keys, "left_anti")
        return hot_keys, broadcast(hot_lookup), cold_lookup.hint("merge")


class GroupStats:
    """Aggregates with one row per group, computed once and joined back to each group's rows.

    The rows are never shuffled by group key, since one group may contain most of them. If ``by``
    is empty, the aggregates are a single row and are added as literals.
    """

    def __init__(self, stats: DataFrame, by: Sequence[str]):
        limit = INLINE_ROWS.of(stats.sparkSession)
        self._figures = stats
        self._by = list(by)
        self._first_rows = [row.asDict() for row in stats.take(limit + 1)]
        self._is_inlined = len(self._first_rows) <= limit

    @cached_property
    def table(self) -> DataFrame:
        """The statistics as a materialized DataFrame that is cheap to scan."""
        if not self._is_inlined:
            return stage(self._figures)
        schema = self._figures.schema
        arrow_table = pa.Table.from_pylist(self._first_rows, to_arrow_schema(schema))
        return self._figures.sparkSession.createDataFrame(arrow_table, schema)

    def total(self, column: str) -> int:
        """Return the sum of a statistic over all groups."""
        if self._is_inlined:
            return sum(row[column] for row in self._first_rows)
        return self.table.agg(F.sum(column)).first()[0]

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to its group's statistics; ``left`` also keeps unmatched rows."""
        if self._by:
            n_rows = len(self._first_rows) if self._is_inlined else None
            return LookupTable(self.table, self._by, n_rows=n_rows).join(df, how)
        (stats,) = self._first_rows
        return df.withColumns(
            {
                name: lit(stats[name]).cast(data_type)
                for name, data_type in self._figures.dtypes
            }
        )


def join_group_stats(
    df: DataFrame, stats: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's statistics; see ``GroupStats``."""
    return GroupStats(stats, by).attach_to(df, how)


def materialize_and_count(df: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """Materialize a DataFrame of at most ``max_rows`` rows and return it with its row count."""
    if max_rows > INLINE_ROWS.of(df.sparkSession):
        staged = stage(df)
        return staged, staged.count()
    arrow_table = df.toArrow()
    return df.sparkSession.createDataFrame(arrow_table, df.schema), len(arrow_table)
