"""Row filters and unions. Null never matches a value, so excluding a value retains null rows."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, raise_error, when

from tutorprep.functions.names import named
from tutorprep.functions.parsing import starts_with_digit
from tutorprep.functions.values import is_one_of, join_true_condition_names


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.filter(
        reduce(operator.and_, (named(name).isNotNull() for name in columns))
    )


def filter_equal(df: DataFrame, column: str, value: Any) -> DataFrame:
    return df.filter(named(column) == value)


def exclude_values(df: DataFrame, column: str, values: Iterable[Any]) -> DataFrame:
    return df.filter(named(column).isNull() | ~named(column).isin(*values))


def split_by_value(
    df: DataFrame, column: str, value: Any
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows where ``column`` equals ``value`` and the remaining rows."""
    return filter_equal(df, column, value), exclude_values(df, column, [value])


def filter_numeric_answers(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose answer looks numeric, i.e. starts with a digit."""
    return df.filter(starts_with_digit(named(column)))


def passes_all_rules(rules: Mapping[str, Column]) -> Column:
    """Return whether every rule passes. A rule that evaluates to null counts as failed."""
    return reduce(
        operator.and_, (coalesce(rule, lit(False)) for rule in rules.values())
    )


def failed_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the failed rules, in rule order."""
    return join_true_condition_names(
        {name: ~is_one_of(rule, [True]) for name, rule in rules.items()}
    )


def quarantine_rows(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows. Invalid rows list failed rules in ``reasons``."""
    is_valid = passes_all_rules(rules)
    return df.filter(is_valid), df.filter(~is_valid).withColumn(
        "reasons", failed_rule_names(rules)
    )


def enforce_rules(
    df: DataFrame, rules: Mapping[str, Column], id_column: str
) -> DataFrame:
    """Return ``df`` with a lazy check that raises an error on the first row that fails a rule."""
    message = concat_ws(
        " ",
        lit(id_column),
        named(id_column),
        lit("breaks the rules:"),
        failed_rule_names(rules),
    )
    return df.filter(
        when(passes_all_rules(rules), True).otherwise(raise_error(message))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
