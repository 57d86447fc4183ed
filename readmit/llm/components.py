"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Return ``node, component`` for every node of ``links`` (two bigint columns).

    ``component`` is the smallest node that can be reached. Every round hangs the larger
    neighbours of a node on its smallest neighbour, then does the same for the smaller ones
    (Kiveris et al., "Connected Components in MapReduce and Beyond"), until every node hangs on
    one that hangs on no other. Each round is checkpointed, so a lost executor costs one round at
    most. Links with a NULL end and links of a node with itself are ignored.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint())
    rounds = 0
    while not _settled(stars):
        if rounds == max_rounds:
            raise RuntimeError(f"components did not settle in {max_rounds} rounds")
        stars = _small_star(_large_star(stars)).checkpoint()
        rounds += 1
    roots = stars.select(F.col("low").alias("node")).distinct()
    return (stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))


def _settled(stars: DataFrame) -> bool:
    """Whether each node either hangs on a single other one or has others hanging on it, never both."""
    ends = (stars.select(F.col("high").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
            .unionByName(stars.select(F.col("low").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))))
    most = ends.groupBy("node").agg((F.sum("hangs") + F.max("holds")).alias("roles")).agg(F.max("roles")).first()[0]
    return most is None or most < 2


def _large_star(stars: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    smallest = (stars.select(F.col("low").alias("at"), F.col("low").alias("root")).distinct()
                .unionByName(stars.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("root")))
                .groupBy("at").agg(F.min("root").alias("root")))
    return _joined(stars, "low", smallest).select("high", F.col("root").alias("low")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    smallest = stars.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("root"))
    moved = (_joined(stars, "high", smallest).where("low != root")
             .select(F.col("low").alias("high"), F.col("root").alias("low")))
    return smallest.select(F.col("at").alias("high"), F.col("root").alias("low")).unionByName(moved).distinct()


def _joined(stars: DataFrame, key: str, smallest: DataFrame) -> DataFrame:
    """Join on a derived key: both sides are then shuffled for the join alone, which lets
    adaptive execution split the partition of a node that very many links share."""
    return (stars.withColumn("key", F.bitwise_not(key))
            .join(smallest.select(F.bitwise_not("at").alias("key"), "root"), "key"))


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest reachable index for each of ``count`` indices, by hooking and pointer jumping."""
    roots = np.arange(count)
    while len(left):
        low, high = np.minimum(roots[left], roots[right]), np.maximum(roots[left], roots[right])
        open_ = low != high
        if not open_.any():
            break
        left, right = left[open_], right[open_]
        np.minimum.at(roots, high[open_], low[open_])
        while True:
            jumped = roots[roots]
            if (jumped == roots).all():
                break
            roots = jumped
    return roots
