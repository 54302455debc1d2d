"""Text helpers for rendering T-SQL scripts with built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_name(col: Column) -> Column:
    """Bracket-quote an identifier, doubling any ``]`` (T-SQL QUOTENAME)."""
    return F.concat(F.lit("["), F.replace(col, F.lit("]"), F.lit("]]")), F.lit("]"))


def sql_literal(col: Column) -> Column:
    """Text safe inside a single-quoted T-SQL literal: each ``'`` doubled."""
    return F.replace(col, F.lit("'"), F.lit("''"))


def on_off(col: Column) -> Column:
    """``ON`` for true, ``OFF`` for false or null."""
    return F.when(col, F.lit("ON")).otherwise(F.lit("OFF"))
