"""Small relational building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, per ``keys``, the row that is greatest by ``order`` (descending).

    A ``row_number() = 1`` filter lets Spark insert a partial group limit
    before the shuffle, so only one candidate per key and map task moves.
    """
    cols = [F.col(c).desc() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def is_valid_value(value: Column) -> Column:
    """A measurement value that is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def to_date(run_date: str) -> Column:
    return F.lit(run_date).cast("date")
