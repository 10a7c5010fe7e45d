"""Null-aware predicates and value mappings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, coalesce, concat_ws, lit, when


def is_one_of(value: Column, choices: Iterable[Any]) -> Column:
    """Like ``isin``, but false for a null, so that negating it keeps null rows."""
    return coalesce(value.isin(*choices), lit(False))


def first_matching_case(
    cases: Iterable[tuple[Any, Column]], otherwise: Any = None
) -> Column:
    """Return the result of the first ``(result, condition)`` pair whose condition is true."""
    case_expr = None
    for result, condition in cases:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark would otherwise re-evaluate it for each reference in a lambda. Aggregating an empty array
    binds it at no extra cost, whereas indexing a transformed array would make Spark recompute the
    result type of ``func`` for every row.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: func(acc))


def translate(
    value: Column, mapping: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Look up ``value`` in ``mapping`` by exact match, defaulting to ``otherwise``."""
    return first_matching_case(
        ((new, value == old) for old, new in mapping.items()), otherwise
    )


def join_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def null_if_not_finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def classify_step(box_delta: Column) -> Column:
    """Classify the transition between two boxes; a null delta means there is no previous box."""
    transitions = {
        "Same": box_delta == 0,
        "Next": box_delta == 1,
        "Skip Ahead": box_delta > 1,
        "Skip Back": box_delta < 0,
    }
    return first_matching_case(transitions.items(), otherwise="First")
