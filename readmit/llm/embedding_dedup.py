"""Near-duplicate vectors found by counting collisions on one-dimensional projections."""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit.llm.components import connected_components, local_roots
from readmit.llm.corpus import prepare, read_table

PROJECTIONS = 24
#: Half a window's width, in standard deviations of the projected distance of a pair at the threshold.
REACH = 2.0
#: Chance that a pair at the threshold misses the required number of collisions.
MISS = 1e-9
#: Distinct vectors of a label that meet in one block, and queries counted at once.
BLOCK, QUERIES = 4000, 256


def required_collisions() -> int:
    """The largest count that a pair at the threshold reaches but for a chance of ``MISS``.

    The projected distance of a pair is normal, so windows collide independently with a known chance.
    """
    hit, tail = erf(REACH / sqrt(2)), 0.0
    for k in range(PROJECTIONS + 1):
        tail += comb(PROJECTIONS, k) * hit ** k * (1 - hit) ** (PROJECTIONS - k)
        if tail > MISS:
            return k
    return PROJECTIONS


def _near_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Yield index pairs of unit vectors whose cosine reaches the threshold, for some queries at a time."""
    axes = np.random.default_rng(left.shape[1]).standard_normal((left.shape[1], PROJECTIONS))
    reach, needed = REACH * sqrt(max(2 - 2 * threshold, 1e-12)), required_collisions()
    own, other = left @ axes, right @ axes
    orders = np.argsort(other, axis=0, kind="stable")
    windows = []
    for j in range(PROJECTIONS):
        line = other[orders[:, j], j]
        windows.append((np.searchsorted(line, own[:, j] - reach), np.searchsorted(line, own[:, j] + reach, "right")))
    for at in range(0, len(left), QUERIES):
        hits = np.zeros((min(QUERIES, len(left) - at), len(right)), np.uint8)
        for j, (low, high) in enumerate(windows):
            order = orders[:, j]
            for row in range(len(hits)):
                hits[row, order[low[at + row]:high[at + row]]] += 1
        query, found = np.nonzero(hits >= needed)
        for part in range(0, len(query), 200_000):
            q, f = query[part:part + 200_000] + at, found[part:part + 200_000]
            near = np.einsum("ij,ij->i", left[q], right[f]) >= threshold
            yield q[near], f[near]


def _link_block(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within a block, or between two: per vector their number and one way towards its group."""
    vectors = np.array(rows["embedding"].tolist(), dtype=np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    size, ids, block = (rows[c].to_numpy() for c in ("size", "id", "block"))
    one = np.flatnonzero(block == rows["low"].iloc[0])
    same = rows["low"].iloc[0] == rows["high"].iloc[0]
    two = one if same else np.flatnonzero(block == rows["high"].iloc[0])
    links, roots = np.zeros(len(rows), np.int64), np.arange(len(rows))
    if len(one) and len(two):
        for a, b in _near_pairs(vectors[one], vectors[two], threshold):
            a, b = one[a], two[b]
            a, b = a[a != b], b[a != b]
            links += np.bincount(a, size[b], len(rows)).astype(np.int64)
            if not same:
                links += np.bincount(b, size[a], len(rows)).astype(np.int64)
            every = np.arange(len(rows))
            roots = local_roots(len(rows), np.concatenate([every, a]), np.concatenate([roots, b]))
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[roots[linked]]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine reaches ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns a row per input row: ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest id that links lead to) and
    ``kept``. Rows with a NULL label or id, and vectors that are NULL, empty, zero or not finite
    throughout, link with nothing. Only vectors of the same length are compared.

    Equal vectors are compared once, as a class with a size. Classes of a label are dealt into blocks
    and every two blocks meet in a task: there each vector opens a window around itself on many
    sorted projections, and pairs that share enough windows are verified by their cosine. Tasks return
    a count and one link per vector, however many neighbours it has.
    """
    number = F.col("embedding")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(number) > 0)
              & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(number, lambda x: x != 0))
    rows = vectors.select("vec_id", "label", "embedding")
    classes = (rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("size"))
               .withColumn("width", F.size("embedding")).checkpoint())
    blocks = classes.groupBy(F.col("label").alias("of"), F.col("width").alias("wide")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    met = (classes.join(blocks, (F.col("label") == F.col("of")) & (F.col("width") == F.col("wide")))
           .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("label", "width", "id", "size", "embedding", "block",
                   F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    found = (met.groupBy("label", "width", "low", "high")
             .applyInPandas(lambda block: _link_block(block, threshold), "id bigint, links bigint, root bigint").checkpoint())
    homes = connected_components(found.select("id", "root"))
    per_class = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                 .join(homes, F.col("id") == F.col("node"), "left")
                 .select("label", "embedding", "width", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.withColumn("width", F.when(usable, F.size("embedding"))).join(per_class, ["label", "embedding", "width"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.98 or more."""
    prepare(spark)
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
