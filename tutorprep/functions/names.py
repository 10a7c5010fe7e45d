"""References to columns whose names come from the data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
