"""Order-independent sums and means of decimal numbers.

Summing values such as 0.1 and 0.2 as doubles introduces a rounding error that depends on how the
rows are partitioned. Scaled to millionths, values with up to six decimal places become integers,
which doubles add exactly up to 2^53. Larger or more precise values fall back to ordinary
floating-point addition, so there is no truncation or overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, rint, when

MILLION = 1e6


def to_millionths(number: Column) -> Column:
    scaled = number * MILLION
    rounded = rint(scaled)
    return when(rounded / MILLION == number, rounded).otherwise(scaled)


def stable_sum(col_name: str) -> Column:
    """Return the sum of a column's non-null values, or null if there are none."""
    return F.sum(to_millionths(col(col_name))) / MILLION


def stable_mean(col_name: str) -> Column:
    """Return the mean of a column's non-null values, or null if there are none."""
    return avg(to_millionths(col(col_name))) / MILLION
