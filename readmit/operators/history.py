"""Per-key event history: earlier events of the same key and the time since the last one.

A window partitioned by the key alone would put every event of a key in one
task, so a key holding a third of all rows (a walk-in placeholder patient,
say) would make one task do a third of the work. Instead events are cut into
``(key, time slice)`` groups:

1. one row per ``(key, slice)`` with its event count and latest time (partial
   aggregation first, so a hot key costs one row per slice and partition);
2. a window over that slice table, partitioned by key, gives each slice the
   number of events in earlier slices and the latest time before it; a hot
   key has at most ``time span / slice width`` rows there;
3. events are ranked inside their own ``(key, slice)`` group only.

Events at the same instant are not earlier than each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Microseconds.
DAY = 86_400_000_000


def prior_events(df: DataFrame, key: str, ts: str, slice_seconds: int = 3600) -> DataFrame:
    """``df`` plus ``prior_count`` and ``prev_ts_micros`` per row.

    ``prior_count`` counts rows of the same ``key`` with a strictly earlier
    ``ts``; ``prev_ts_micros`` is the latest such time in microseconds since
    the epoch (NULL when there is none). ``key`` and ``ts`` must be non-NULL.
    """
    width = int(slice_seconds) * 1_000_000
    rows = (df.withColumn("_us", F.unix_micros(F.col(ts)))
              .withColumn("_slice", F.floor(F.col("_us") / F.lit(width))))
    slices = rows.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_n"),
                                             F.max("_us").alias("_smax"))
    by_slice = Window.partitionBy(key).orderBy("_slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        key, "_slice",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.lag("_smax").over(by_slice).alias("_prev_slice_max"))
    inside = Window.partitionBy(key, "_slice").orderBy("_us")
    inside_earlier = inside.rangeBetween(Window.unboundedPreceding, -1)
    return (rows.join(slices, [key, "_slice"])
                .select(*df.columns,
                        (F.col("_before") + F.rank().over(inside) - F.lit(1))
                        .cast("bigint").alias("prior_count"),
                        F.coalesce(F.max("_us").over(inside_earlier), F.col("_prev_slice_max"))
                        .alias("prev_ts_micros")))


def earlier_max(df: DataFrame, key: str, at: str, value: Column, name: str, slice_width: int = DAY) -> DataFrame:
    """``df`` with ``name``: the largest ``value`` among rows of the same ``key`` whose ``at`` is smaller.

    ``at`` is a whole number, such as a time in microseconds, and ``slice_width`` is in its units; ``key`` and ``at``
    must be non-NULL. Work is split by key and slice as described above, so one key may hold most rows.
    """
    rows = df.withColumn("_slice", F.floor(F.col(at) / slice_width)).withColumn("_value", value)
    slices = rows.groupBy(key, "_slice").agg(F.max("_value").alias("_top"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(key, "_slice", F.max("_top").over(before).alias("_carried"))
    inside = Window.partitionBy(key, "_slice").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    return (rows.join(slices, [key, "_slice"])
            .select(*df.columns, F.greatest(F.max("_value").over(inside), "_carried").alias(name)))


def as_of_join(left: DataFrame, right: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """Rows of ``left`` with the columns of the latest ``right`` row of their ``key`` whose ``since`` is not after ``at``.

    ``right`` has one row per ``key`` and ``since``. Rows of ``left`` that find none are left out, as are NULL keys and times.
    """
    added = [c for c in right.columns if c not in (key, since)]
    # Of equal times the right row comes first.
    versions = (right.where(F.col(key).isNotNull() & F.col(since).isNotNull())
                .select(key, (F.unix_micros(since) * 2).alias("_at"), F.struct(since, *added).alias("_version")))
    asked = (left.where(F.col(key).isNotNull() & F.col(at).isNotNull())
             .select(key, (F.unix_micros(at) * 2 + 1).alias("_at"), F.struct(*left.columns).alias("_row")))
    both = asked.unionByName(versions, allowMissingColumns=True)
    found = earlier_max(both, key, "_at", F.col("_version"), "_found", 2 * DAY)
    return found.where("_row is not null and _found is not null").select("_row.*", *(f"_found.{c}" for c in added))
