"""What the corpus operators share: reading tables, labelled samples, and scoring texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from readmit.session import checkpoint_root, ship_package

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def prepare(spark: SparkSession) -> None:
    """Make sure that workers can import this package and that checkpoints have a folder."""
    context = spark.sparkContext
    root = checkpoint_root(spark)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    ship_package(spark)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """Text and label of at most ``size`` labelled documents that are not held out.

    The sample is the labels with the smallest hashes of their ids, so reruns agree. It bounds
    what a classifier is fitted on, and is small enough to broadcast.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id"))


def add_score(docs: DataFrame, column: str, scorer: Callable[[], Callable[[list[str]], np.ndarray]]) -> DataFrame:
    """``docs`` with a double ``column`` that a scorer computes from the whole texts.

    ``scorer`` is called once per task and returns the function that scores a list of texts; a NULL
    text counts as empty. All other columns pass through; one that is already called ``column`` is
    replaced.
    """
    docs = docs.drop(column)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score(texts), pa.float64())], [*part.schema.names, column])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(column, DoubleType())]))
