"""Column names for intermediate results that do not clash with those of the input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def all_of(df: DataFrame) -> list[Column]:
    """References to all columns of ``df``, for names with dots too."""
    return [F.col(f"`{c}`") for c in df.columns]
