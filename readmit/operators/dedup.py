"""Keep one whole row per key: the latest landed version.

The plan is ``row_number() over (partition by key order by ...) = 1``. Spark
turns that shape into a partial per-partition top-1 before the shuffle and a
final top-1 after it, so even a key holding a third of the table (or the NULL
key group) ships at most one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survivor_order(df: DataFrame, keys: list[str], order_by: list[str] | None,
                   latest: str | None) -> list[Column]:
    """Ordering that puts the survivor first.

    The newest ``latest`` value wins; among rows that tie there, the remaining
    columns in schema order ascending, NULLs last, make the choice repeatable
    (identical rows collapse to one, and a retried task picks the same row).
    """
    order: list[Column] = []
    if latest is not None:
        order.append(F.col(latest).desc_nulls_last())
    rest = order_by if order_by is not None else [
        c for c in df.columns if c not in keys and c != latest
    ]
    order.extend(F.col(c).asc_nulls_last() for c in rest)
    return order


def dedup(df: DataFrame, keys: list[str], order_by: list[str] | None = None,
          latest: str | None = "loaded_at", keep: list[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` value (NULL keys form one group).

    ``latest`` names the load-time column that decides the survivor; ``keep``
    lists the output columns (default: all but ``latest``).

    The input must not be repartitioned by the keys beforehand: the shuffle
    has to come from the window itself for Spark to place the per-partition
    top-1 before it.
    """
    if latest is not None and latest not in df.columns:
        latest = None
    window = Window.partitionBy(*keys).orderBy(*survivor_order(df, keys, order_by, latest))
    out_cols = keep if keep is not None else [c for c in df.columns if c != latest]
    return (df.withColumn("_survivor_rank", F.row_number().over(window))
              .filter(F.col("_survivor_rank") == 1)
              .select(*out_cols))
