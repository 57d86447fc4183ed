"""Mixing sources to target weights by cube-method balanced sampling."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readmit.llm.corpus import WORD, prepare, read_table

#: Documents that one task balances at once.
BLOCK = 4096
_EDGE = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    Sources in code-point order, NULL last, take the weights in turn and divide ``share`` times
    all words by them. A source gives ``most`` times its own words at most; what is cut off goes to
    the others by weight until none is above its limit. In order of limit per weight, the sources
    below the common level are the capped ones, so running sums give that level directly.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, onward = ratio.rowsBetween(Window.unboundedPreceding, -1), ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = (by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
              .withColumn("limit", F.col("source_size") * F.lit(float(most)))
              .withColumn("ratio", F.col("limit") / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) * share
                                    - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)))
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"]
    return ranked.withColumn("common", level).select(
        "source", "source_size", "n_docs",
        F.least("limit", F.coalesce(F.col("common") * F.col("weight"), "limit")).alias("target"))


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round chances to 0 or 1, keeping their sum and their size-weighted sum.

    Three open documents always leave one direction that changes neither total. Moving along it, one
    way or the other at odds that keep every chance's mean, settles at least one of them. At most two
    documents stay open.
    """
    chance, open_, draws = chance.tolist(), [], rng.random(2 * len(chance) + 2)
    size, draw = size.tolist(), 0
    for k in range(len(chance)):
        if _EDGE < chance[k] < 1 - _EDGE:
            open_.append(k)
        while len(open_) == 3:
            a, b, c = open_
            step = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            if step == (0, 0, 0):
                step = (1, -1, 0)
            ahead = min((1 - chance[i]) / s if s > 0 else chance[i] / -s for i, s in zip(open_, step) if s)
            back = min(chance[i] / s if s > 0 else (1 - chance[i]) / -s for i, s in zip(open_, step) if s)
            move = ahead if draws[draw] * (ahead + back) < back else -back
            draw += 1
            for i, s in zip(open_, step):
                chance[i] += move * s
            open_ = [i for i in open_ if _EDGE < chance[i] < 1 - _EDGE]
    return np.clip(np.where(np.abs(np.array(chance) - 0.5) > 0.5 - _EDGE, np.round(chance), chance), 0, 1)


def land(chance: np.ndarray, size: np.ndarray, due: float, free: np.ndarray) -> np.ndarray:
    """Round the documents left open, then flip single ``free`` ones while that brings the words nearer to ``due``."""
    chance = np.round(chance)
    for _ in range(20):
        missing = due - float(chance @ size)
        after = np.where(free, np.abs(missing - np.where(chance == 0, size, -size)), np.inf)
        best = int(after.argmin())
        if after[best] >= abs(missing):
            break
        chance[best] = 1 - chance[best]
    return chance


def _balance(block: pd.DataFrame) -> pd.DataFrame:
    """One flight over a block; the last of a source also lands."""
    block = block.sort_values(["size", "order"], ascending=[False, True], ignore_index=True)
    name = block["source"].iloc[0]
    seed = [zlib.crc32(str(name).encode()), int(block["block"].iloc[0]), int(block["round"].iloc[0])]
    size, due = block["size"].to_numpy(float), block["chance"].to_numpy(float)
    chance = flight(due, size, np.random.default_rng(seed))
    if block["n_blocks"].iloc[0] == 1:
        chance = land(chance, size, float(due @ size), (due > _EDGE) & (due < 1 - _EDGE))
    return block.assign(chance=chance)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Choose how often the mix takes each document so that sources reach their target weights.

    A document's due is its source's target over the source's words; the whole part is taken for
    sure, and the cube method draws the rest. Blocks of a source balance words and documents by
    themselves and leave two documents open at most; these meet in the next round, until one small
    block per source is left, which lands. The draw depends only on ids and sizes, so reruns agree.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns a row per input row: ``doc_id``,
    ``text_key`` (hash of the text), ``size`` in words (NULL text: 0), ``source_size``, ``target``,
    ``copies`` and ``taken`` (copies times size). NULL is a source of its own.
    """
    columns = ["doc_id", "source", "size", "text_key", "source_size", "n_docs", "target", "whole", "order"]
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                        F.xxhash64("text").alias("text_key")).checkpoint()
    targets = source_targets(sized, weights, share, most)
    due = F.coalesce(F.least(F.try_divide("target", "source_size"), F.lit(float(most))), F.lit(1.0))
    open_ = (_with_source(sized, targets).withColumn("due", due).withColumn("whole", F.floor("due"))
             .withColumn("chance", F.col("due") - F.col("whole")).withColumn("order", F.xxhash64("doc_id", "text_key"))
             .withColumn("n_open", F.col("n_docs")).drop("due"))
    settled, number = [], 0
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in open_.select(*columns, "chance", "n_open").schema)
    while True:
        blocks = F.ceil(F.col("n_open") / BLOCK)
        done = (open_.withColumn("round", F.lit(number)).withColumn("n_blocks", blocks)
                .withColumn("block", F.pmod(F.xxhash64("order", F.lit(number)), blocks))
                .groupBy("source", "block").applyInPandas(_balance, schema + ", round int, n_blocks bigint, block bigint")
                .checkpoint())
        settled.append(done.where("chance in (0, 1)").select(*columns, "chance"))
        rest = done.where("chance not in (0, 1)").drop("n_open", "round", "n_blocks", "block")
        if rest.isEmpty():
            break
        left = rest.groupBy("source").agg(F.count("*").alias("n_open"))
        open_, number = _with_source(rest, left), number + 1
    mixed = settled[0]
    for more in settled[1:]:
        mixed = mixed.unionByName(more)
    copies = (F.col("whole") + F.col("chance")).cast("bigint")
    return mixed.select("doc_id", "text_key", "size", "source_size", "target", copies.alias("copies"),
                        (copies * F.col("size")).alias("taken"))


def _with_source(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Join a row per source. The derived key makes Spark shuffle both sides for the join alone, so
    that adaptive execution can split a very large source (or broadcast a small table)."""
    key: Column = F.concat(F.lit("="), "source")
    side = by_source.withColumn("key", F.coalesce(key, F.lit(""))).drop("source")
    return rows.withColumn("key", F.coalesce(key, F.lit(""))).join(side, "key").drop("key")


def take_copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them; rows that repeat id and text count once, together."""
    counts = mix.groupBy("doc_id", "text_key").agg(F.sum("copies").alias("_copies")).select(
        F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("doc_id").isNull().alias("_none"),
        F.col("text_key").alias("_key"), "_copies").where("_copies > 0")
    first = Window.partitionBy("_id", "_none", "_key").orderBy("_id")
    # The rows travel as one column, so that their own columns can have any names.
    return (docs.select(F.struct("*").alias("_all"), F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("doc_id").isNull().alias("_none"), F.xxhash64("text").alias("_key"))
            .join(counts, ["_id", "_none", "_key"]).withColumn("_row", F.row_number().over(first)).where("_row = 1")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select("_all.*"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix takes from each document, with sources weighted 5, 2, 1 in turn.

    The mix holds 150 % of all words; no document is taken more than twice.
    """
    prepare(spark)
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")
