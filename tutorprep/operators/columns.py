"""Column projections. Unless stated otherwise, unspecified columns pass through unchanged."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from itertools import chain, count
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from tutorprep.functions.names import named
from tutorprep.functions.values import translate


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"The table lacks the columns {missing}")


def resolve_name_collisions(
    names: Iterable[str], reserved: Iterable[str]
) -> dict[str, str]:
    """Map each name to one that is unique under Spark's case-insensitive name resolution."""
    used = {name.lower() for name in reserved}
    resolved = {}
    for name in names:
        candidates = chain([name], (f"{name}.{suffix}" for suffix in count(1)))
        resolved[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used
        )
        used.add(resolved[name].lower())
    return resolved


def drop_columns(
    df: DataFrame, names: Collection[str], strict: bool = True
) -> DataFrame:
    """Drop columns. If ``strict``, raise on a missing column, which indicates schema drift."""
    if strict:
        require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two columns can swap names."""
    require_columns(df, mapping)
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def select_as(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select only the columns in ``mapping``, in order, aliased to their new names."""
    return df.select(*(named(old).alias(new) for old, new in mapping.items()))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that filtering on them does not evaluate them twice.

    Predicate pushdown copies a projection's expressions into the filter, duplicating the work.
    Spark does not push down filters on a generator's output, while filters on other columns are
    still pushed down. The values are computed in a projection below the generator, where common
    subexpression elimination applies.
    """
    temp_names = list(
        resolve_name_collisions(
            (f"_once_{i}" for i in range(len(columns))), df.columns
        ).values()
    )
    values = struct(
        *(named(temp_name).alias(name) for temp_name, name in zip(temp_names, columns))
    )
    computed = df.withColumns(dict(zip(temp_names, columns.values())))
    return computed.select("*", inline(array(values))).drop(*temp_names)


def move_first(df: DataFrame, *names: str) -> DataFrame:
    others = [name for name in df.columns if name not in names]
    return df.select(*map(named, [*names, *others]))


def move_last(df: DataFrame, *names: str) -> DataFrame:
    others = [name for name in df.columns if name not in names]
    return df.select(*map(named, [*others, *names]))


def recode_values(df: DataFrame, column: str, mapping: Mapping[Any, Any]) -> DataFrame:
    """Replace values that exactly match a key of ``mapping``, leaving other values unchanged."""
    return df.withColumn(
        column, translate(named(column), mapping, otherwise=named(column))
    )


def encode_label(
    df: DataFrame, column: str, mapping: Mapping[str, int], into: str | None = None
) -> DataFrame:
    """Encode string labels as integers. Unmapped labels become null."""
    return df.withColumn(into or column, translate(named(column), mapping))


def decode_label(
    df: DataFrame, column: str, mapping: Mapping[str, int], into: str | None = None
) -> DataFrame:
    """Invert ``encode_label`` given the same mapping. If labels share a code, use the first."""
    inverse_mapping = {code: label for label, code in reversed(mapping.items())}
    return df.withColumn(into or column, translate(named(column), inverse_mapping))
