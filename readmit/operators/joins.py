"""Equi-joins that stay balanced when one key holds a large share of the rows.

A many-to-one join such as encounters to patients sends every row of a key to
one task. When a single key (an unregistered walk-in placeholder, say) holds a
third of the left side, that task does a third of the work. ``hot_keys`` finds
such keys with a partially aggregated count, and ``attach`` salts them: their
left rows are dealt over ``SALTS`` tasks by a hash of the row, and their right
row goes to each of these tasks. All other keys join as usual, in the same
join, so the left side is read and computed once.

What is copied stays small: a key is hot only if it holds at least
``hot_share`` of the left rows, so there are at most ``1 / hot_share`` hot
keys, and the right side must be unique on the key (many-to-one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Tasks that the left rows of one hot key are dealt over.
SALTS = 64


def hot_keys(df: DataFrame, key: str, hot_share: float = 0.01) -> list:
    """Key values holding at least ``hot_share`` of the rows (NULL excluded).

    At most ``1 / hot_share`` values come back to the driver.
    """
    threshold = max(int(df.count() * hot_share), 1)
    rows = (df.filter(F.col(key).isNotNull())
              .groupBy(key).count()
              .filter(F.col("count") >= F.lit(threshold))
              .select(key).collect())
    return [r[0] for r in rows]


def attach(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
           hot: list | None = None, salts: int = SALTS) -> DataFrame:
    """Join ``right`` (unique on ``key``) onto ``left`` on ``key``.

    ``hot`` lists the key values to salt. Rows are told apart by all columns of
    ``left``, so it should hold an id besides ``key``. Without ``hot``, the join
    is left to the optimizer (and to adaptive skew handling).
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    if not hot:
        return left.join(right, on=key, how=how)
    is_hot = F.col(key).isin(list(hot))
    none = F.lit(0).cast("bigint")
    dealt = F.when(is_hot, F.pmod(F.xxhash64(*left.columns), F.lit(salts))).otherwise(none)
    copies = F.when(is_hot, F.sequence(none, F.lit(salts - 1).cast("bigint"))).otherwise(F.array(none))
    return (left.withColumn("_salt", dealt)
            .join(right.withColumn("_salt", F.explode(copies)), [key, "_salt"], how).drop("_salt"))
