"""Hard negatives for training embedding models, searched through an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readmit.llm.corpus import prepare

#: Vectors that one task indexes, and anchors that are broadcast at a time.
SHARD_ROWS, BLOCK_ANCHORS = 1 << 13, 1 << 14
#: Codes of each half-space, and the vectors of a shard that its codebooks are fitted on.
CODES, FITTED = 16, 4096
#: Components count as integers of this many steps per unit; larger ones than ``LARGEST`` have no exact scores.
SCALE, LARGEST = 256, 1 << 31


class MultiIndex:
    """Vectors in cells, one for each pair of a code of the first half-space and one of the second."""

    def __init__(self, vectors: np.ndarray):
        self.cut = vectors.shape[1] // 2
        self.halves = []
        codes = []
        for half in (vectors[:, :self.cut], vectors[:, self.cut:]):
            centres = _codebook(half[:FITTED])
            code = _nearest(half, centres)
            away = np.linalg.norm(half - centres[code], axis=1)
            radius = np.zeros(len(centres))
            np.maximum.at(radius, code, away)
            self.halves.append((centres, radius))
            codes.append(code)
        cell = codes[0] * CODES + codes[1]
        self.rows = np.argsort(cell, kind="stable")
        self.edges = np.searchsorted(cell[self.rows], np.arange(CODES * CODES + 1))

    def visit(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield rows in falling order of their cells' bounds, with a score that no later row exceeds.

        A half-score is at most that of the code plus the query's length times the code's radius. A heap
        walks the two sorted lists of half-scores, so that cells come by their summed bounds.
        """
        bounds = [centres @ part + np.linalg.norm(part) * radius * (1 + 1e-9) + 1e-3
                  for part, (centres, radius) in zip((query[:self.cut], query[self.cut:]), self.halves)]
        one, two = (np.argsort(-b) for b in bounds)
        heap, taken, size, step = [(-(bounds[0][one[0]] + bounds[1][two[0]]), 0, 0)], [], 0, 256
        while heap:
            _, i, j = heapq.heappop(heap)
            for a, b in ((i + 1, 0), (i, j + 1)) if j == 0 else ((i, j + 1),):
                if a < len(one) and b < len(two):
                    heapq.heappush(heap, (-(bounds[0][one[a]] + bounds[1][two[b]]), a, b))
            cell = one[i] * CODES + two[j]
            taken.append(self.rows[self.edges[cell]:self.edges[cell + 1]])
            size += len(taken[-1])
            if size >= step or not heap:
                yield np.concatenate(taken), -heap[0][0] if heap else -np.inf
                taken, size, step = [], 0, 2 * step


def _codebook(points: np.ndarray, rounds: int = 5) -> np.ndarray:
    centres = points[np.linspace(0, len(points) - 1, min(CODES, len(points))).astype(int)].astype(np.float64)
    for _ in range(rounds):
        code = _nearest(points, centres)
        for c in np.unique(code):
            centres[c] = points[code == c].mean(axis=0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: in floating point where that is exact, else in 64-bit integers."""
    if np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * max(len(query), 1) < 1 << 53:
        return (vectors @ query).astype(np.int64)
    return vectors.astype(np.int64) @ query.astype(np.int64)


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]


def _positives(index, vectors, ids, labels, anchor, count):
    found = (np.empty(0, np.int64), np.empty(0, np.int64))
    for rows, rest in index.visit(anchor["vector"]):
        rows = rows[(labels[rows] == anchor["label"]) & (ids[rows] != anchor["id"])]
        found = _first(np.concatenate([found[0], ids[rows]]), np.concatenate([found[1], _scores(vectors[rows], anchor["vector"])]), count)
        if len(found[0]) == count and found[1][-1] > rest:
            break
    for other, score in zip(*found):
        yield anchor["id"], other, score, None, None


def _negatives(index, vectors, ids, labels, anchor, count, low):
    """The first rows of other labels in the score window below each positive; a window is certified, and left
    alone, once no later row can enter it."""
    windows = {p: (s, (np.empty(0, np.int64), np.empty(0, np.int64))) for p, s in zip(anchor["positives"], anchor["scores"]) if s >= 0}
    left = set(windows)
    for rows, rest in index.visit(anchor["vector"]):
        if not left:
            break
        rows = rows[labels[rows] != anchor["label"]]
        scores = _scores(vectors[rows], anchor["vector"])
        for positive in list(left):
            top, (others, known) = windows[positive]
            inside = (100 * scores >= low * top) & (scores <= top)
            found = _first(np.concatenate([others, ids[rows[inside]]]), np.concatenate([known, scores[inside]]), count)
            windows[positive] = top, found
            if 100 * rest < low * top or (len(found[0]) == count and found[1][-1] > rest):
                left.remove(positive)
    for positive, (top, found) in windows.items():
        for other, score in zip(*found):
            yield anchor["id"], positive, top, other, score


def _search(shards: DataFrame, anchors: list[dict], find, *limits) -> DataFrame:
    """What ``find`` returns for all anchors on each shard, a partition of ``shards``."""
    shared = shards.sparkSession.sparkContext.broadcast(anchors)
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        lists = table["vector"].combine_chunks()
        widths = np.diff(lists.offsets.to_numpy())
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            vectors = lists.take(pa.array(own)).flatten().to_numpy().reshape(-1, width).astype(np.float64)
            ids, labels = (table[c].to_numpy()[own] for c in ("vec_id", "label"))
            index = MultiIndex(vectors)
            rows = [row for anchor in shared.value if len(anchor["vector"]) == width for row in find(index, vectors, ids, labels, anchor, *limits)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return shards.mapInArrow(run, ", ".join(f"{n} bigint" for n in names))


def _best(found: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80) -> DataFrame:
    """Vectors of other labels that score almost as high as an anchor's positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks the anchors among its rows. Components
    count as ``floor(256 * x)``, and a score is the inner product with the anchor. An anchor's positives are
    the ``positives`` best other rows of its label. For each, the ``negatives`` best rows of other labels follow whose score is at least
    ``low_percent`` percent of the positive's and not above it. Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Rows with a NULL id, label or
    vector, with NULL or non-finite components or with components of 8 million or more take no part, and only
    vectors of the same length are compared. Of rows that repeat an id each is a candidate.

    Every partition of the vectors is indexed by itself. Blocks of anchors of a fixed size are broadcast to all of them in turn,
    once for the positives and once for the negatives.
    """
    spark = vectors.sparkSession
    prepare(spark)
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < LARGEST / SCALE, F.floor(x.cast("double") * SCALE)))
    usable = (vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), whole.alias("vector"), is_anchor.alias("anchor"))
              .where("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)"))
    known = usable.checkpoint()
    shards = known.select("vec_id", "label", "vector").repartition(max(1, -(-known.count() // SHARD_ROWS)), F.xxhash64("vec_id", "vector")).checkpoint()
    anchors = known.where("anchor").dropDuplicates(["vec_id"]).select("vec_id", "label", "vector").checkpoint()
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    found = None
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").collect()
        queries = {r["vec_id"]: {"id": r["vec_id"], "label": r["label"], "vector": np.array(r["vector"], np.float64), "positives": [], "scores": []} for r in chosen}
        for r in _best(_search(shards, list(queries.values()), _positives, positives), ["anchor_id"], "positive", positives).collect():
            queries[r["anchor_id"]]["positives"].append(r["positive_id"])
            queries[r["anchor_id"]]["scores"].append(r["positive_score"])
        near = _search(shards, list(queries.values()), _negatives, negatives, low_percent)
        part = _best(near, ["anchor_id", "positive_id"], "negative", negatives)
        part = part.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").checkpoint()
        found = part if found is None else found.unionByName(part)
    return found
