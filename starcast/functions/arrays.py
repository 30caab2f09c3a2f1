"""Small helpers for array expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_remove,
    expr,
    lit,
    size,
    struct,
    transform,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` refers to it.

    An expression used inside a lambda is otherwise evaluated again for every array element,
    which makes long texts quadratic.
    """
    return transform(array(value), body)[0]


def typed_array(element_type: str, expressions: Iterable[str | float]) -> Column:
    """An array of SQL expressions or numbers that has its type even when there are none."""
    return expr(
        f"CAST(array({', '.join(map(str, expressions))}) AS array<{element_type}>)"
    )


def double_array(expressions: Iterable[str | float]) -> Column:
    return typed_array("double", expressions)


def array_sum(values: Column) -> Column:
    """The sum of a numeric array, 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def majority_vote(votes: Column) -> Column:
    """``struct<value, n_votes>`` of the commonest number in an array, the lowest on ties."""

    def winner(ballots: Column) -> Column:
        return array_min(
            transform(
                array_distinct(ballots),
                lambda value: struct(
                    size(array_remove(ballots, value)).alias("against"),
                    value.alias("value"),
                ),
            )
        )

    def tally(ballots: Column) -> Column:
        return bind(
            winner(ballots),
            lambda best: struct(
                best["value"].alias("value"),
                (size(ballots) - best["against"]).alias("n_votes"),
            ),
        )

    return bind(votes, tally)
