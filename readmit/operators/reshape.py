"""Long-to-wide reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_wide(df: DataFrame, key: str, position: str, value: str,
               positions=(1, 2, 3), prefix: str = "diag_") -> DataFrame:
    """One row per ``key``; column ``prefix + p`` holds ``value`` at position ``p``.

    Positions not listed are ignored, but their key still gets a row. This is
    a plain grouped aggregate, so partial aggregation runs before the shuffle
    and a hot key costs one row per input partition.
    """
    aggs = [F.max(F.when(F.col(position) == F.lit(p), F.col(value))).alias(f"{prefix}{p}")
            for p in positions]
    return df.groupBy(key).agg(*aggs)


def pivot_latest(df: DataFrame, key: str, position: str, value: str, latest: str,
                 positions=(1, 2, 3), prefix: str = "diag_") -> DataFrame:
    """:func:`pivot_wide` of the latest row per ``key`` and position, from rows with several versions.

    The newest ``latest`` (a timestamp) wins, then the smallest ``value``, NULLs last in both. Versions are
    compared within the one grouping by ``key``, so the rows are shuffled once, after partial aggregation.
    """
    age = F.coalesce(-F.unix_micros(latest), F.lit(2 ** 63 - 1))
    version = F.struct(age.alias("age"), F.col(value).isNull().alias("missing"), F.col(value).alias("value"))
    first = lambda p: F.min(F.when(F.col(position) == F.lit(p), version))["value"]
    return df.groupBy(key).agg(*(first(p).alias(f"{prefix}{p}") for p in positions))
