"""Latest version per key kept in Spark's state store, emitted as a change log.

The merge-based jobs in :mod:`readmit.streaming.jobs` rewrite the buckets that
a micro-batch touches. Here the state store holds the current row of every
key, so a micro-batch costs work in proportion to its own rows:

1. a streaming aggregation keeps, per key, ``min_by`` of the row over an order
   key (latest load time first, then the other columns in schema order,
   ascending, NULLs last), entirely in the JVM;
2. in update mode each micro-batch yields the keys it touched with their
   current row, published as its own folder of the change log.

The current table is the best row per key over the change log
(:func:`current_from_log` over :func:`read_log`); a batch job may compact the
log into a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from readmit.operators.merge import key_present, latest_per_key
from readmit.session import setting
from readmit.sources.tables import current_version, publish_table, published_children

#: Keeps the state on local disk with a bounded cache; Spark's default holds every key on the executors' heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _rank_columns(df: DataFrame, keys: list[str], load_time: str) -> list:
    rest = [f for f in df.schema.fields if f.name not in keys and f.name != load_time]
    cols = [(-F.coalesce(F.unix_micros(F.col(load_time)), F.lit(-(2 ** 62)))).alias("_r0")]
    for i, f in enumerate(rest, start=1):
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        default = F.lit("") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")
        cols.append(F.col(f.name).isNull().cast("int").alias(f"_n{i}"))
        cols.append(F.coalesce(c.cast("string") if isinstance(f.dataType, T.StringType)
                               else c.cast("bigint"), default).alias(f"_v{i}"))
    return cols


def latest_changes(stream: DataFrame, keys: list[str], load_time: str = "loaded_at") -> DataFrame:
    """Per key, the best row seen so far, as a streaming aggregation (update mode).

    ``min_by`` over the order key runs in the JVM: rows are reduced per key
    within each task before the shuffle, so even a very hot key sends one row
    per task, and the state store keeps one row per key. Rows with a NULL key
    part are left out.
    """
    rows = stream.filter(key_present(keys))
    payload = list(stream.columns)
    ranked = rows.select(*keys, F.struct(*payload).alias("_row"),
                         F.struct(*_rank_columns(rows, keys, load_time)).alias("_rank"))
    return ranked.groupBy(*keys).agg(F.min_by("_row", "_rank").alias("_row")).select("_row.*")


def start_changelog(stream: DataFrame, keys: list[str], log_path: str, checkpoint: str,
                    set_aside_path: str | None = None, available_now: bool = True,
                    load_time: str = "loaded_at") -> list[StreamingQuery]:
    """Publish, per micro-batch, the keys whose best row it touched, under ``log_path``.

    Each micro-batch goes to its own folder ``batch-<id>`` as a published
    version, so a replayed batch replaces its own output and is never counted
    twice. With ``set_aside_path``, rows with a NULL key part are published
    there per micro-batch in the same way. The state lies in RocksDB; a checkpoint begun
    with another state store keeps that one. Returns the running queries.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, f"{log_path}/batch-{batch_id:012d}")

    changes = (latest_changes(stream, keys, load_time).writeStream
               .outputMode("update").foreachBatch(apply)
               .option("checkpointLocation", f"{checkpoint}/changes"))
    queries = []
    for writer in ([changes] + ([stream.filter(~key_present(keys)).writeStream
                                 .foreachBatch(lambda b, i: publish_table(
                                     b, f"{set_aside_path}/batch-{i:012d}"))
                                 .option("checkpointLocation", f"{checkpoint}/set_aside")]
                                if set_aside_path else [])):
        writer = writer.trigger(availableNow=True) if available_now \
            else writer.trigger(processingTime="1 minute")
        with setting(stream.sparkSession, "spark.sql.streaming.stateStore.providerClass", STATE_STORE):
            queries.append(writer.start())
    return queries


def read_log(spark, log_path: str) -> DataFrame:
    """The rows of every published micro-batch under ``log_path``, in one scan."""
    batches = published_children(spark, log_path, "batch-")
    return spark.read.parquet(*(current_version(spark, b) for b in batches))


def current_from_log(log: DataFrame, keys: list[str], load_time: str = "loaded_at") -> DataFrame:
    """The current table: the best row per key over the change log."""
    return latest_per_key(log, keys, load_time)
