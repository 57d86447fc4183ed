"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readmit.llm.components import connected_components, local_roots
from readmit.llm.corpus import prepare, read_table

BITS = 64
BLOCK_BYTES = 1 << 20
#: Variants that a task holds at once.
MAX_VARIANTS = 4_000_000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included."""
    ones, total = np.zeros(BITS, np.int64), 0
    for hashes in _hash_blocks(text.lower(), shingle):
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big") if total else 0


def _hash_blocks(data: bytes, shingle: int) -> Iterator[list[int]]:
    """XXH64 of every shingle, for one block of text after another."""
    start, tail, seen = 0, [], False
    while start < len(data):
        end = start + BLOCK_BYTES
        while end < len(data) and not data[end:end + 1].isspace():
            end += 1
        words = tail + data[start:end].split()
        start = end
        if len(words) >= shingle:
            seen = True
            runs = zip(*(words[i:] for i in range(shingle)))
            yield [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
            tail = words[len(words) - shingle + 1:]
        else:
            tail = words
    if tail and not seen:
        yield [xxhash.xxh64_intdigest(b" ".join(tail), 42)]


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (bigint) of every row; a text without words has fingerprint zero."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_buffer().to_pybytes(), shingle) if t.is_valid else 0
                               for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        hashed, "doc_id bigint, fingerprint bigint")


def masks(width: int, flips: int) -> np.ndarray:
    """All numbers of ``width`` bits with at most ``flips`` bits set."""
    return np.array([sum(1 << b for b in bits) for k in range(flips + 1)
                     for bits in combinations(range(width), k)], dtype=np.uint64)


def ball_links(prints: DataFrame, max_distance: int, route_bits: int = 10) -> DataFrame:
    """Links that connect all fingerprints within ``max_distance`` bits of each other.

    ``prints`` holds distinct fingerprints with an ``id``. Every fingerprint stands for all its
    variants within half the distance; two fingerprints are close exactly when they share a
    variant. Variants are dealt out by their lowest ``route_bits`` bits, and a fingerprint travels
    once to each place that one of its variants has, where the variants are spelled out. Fingerprints
    that collide are verified by their bit distance. From each place comes at most one link per
    fingerprint, however many copies resemble each other.
    """
    radius = max_distance // 2
    low = (1 << route_bits) - 1
    upper = [masks(BITS - route_bits, k) for k in range(radius + 1)]

    def linked(place: pd.DataFrame) -> pd.DataFrame:
        values = place["fingerprint"].to_numpy(np.int64).view(np.uint64)
        flips = np.bitwise_count((values ^ np.uint64(place["place"].iloc[0])) & np.uint64(low))
        groups = [(np.flatnonzero(flips == k), upper[radius - k]) for k in range(radius + 1)]
        roots = local_roots(len(values), *_collisions(values, values >> np.uint64(route_bits), groups, max_distance))
        ids, moved = place["id"].to_numpy(), np.flatnonzero(roots != np.arange(len(values)))
        return pd.DataFrame({"a": ids[moved], "b": ids[roots[moved]]})

    ways = F.array(*(F.lit(int(m)) for m in masks(route_bits, radius)))
    return (prints.withColumn("way", F.explode(ways))
            .select("id", "fingerprint", F.col("fingerprint").bitwiseAND(F.lit(low)).bitwiseXOR(F.col("way")).alias("place"))
            .groupBy("place").applyInPandas(linked, "a bigint, b bigint"))


def _collisions(values: np.ndarray, tops: np.ndarray, groups: list, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of indices that share a variant, each one with the first that has it."""
    total = sum(len(who) * len(flips) for who, flips in groups)
    parts = np.uint64(-(-total // MAX_VARIANTS) or 1)

    def variants(part: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for who, flips in groups:
            step = max(1, MAX_VARIANTS // len(flips))
            for at in range(0, len(who), step):
                own = who[at:at + step]
                made = (tops[own][:, None] ^ flips[None, :]).ravel()
                owners = np.repeat(own, len(flips))
                if parts > 1:
                    mine = (made * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % parts == part
                    made, owners = made[mine], owners[mine]
                yield made, owners

    left, right = [np.empty(0, int)], [np.empty(0, int)]
    for part in range(int(parts)):
        made = np.sort(np.concatenate([m for m, _ in variants(part)] or [np.empty(0, np.uint64)]))
        shared = np.unique(made[1:][made[1:] == made[:-1]])
        if not len(shared):
            continue
        found = []
        for made, owners in variants(part):
            at = np.minimum(np.searchsorted(shared, made), len(shared) - 1)
            hit = shared[at] == made
            found.append((at[hit], owners[hit]))
        at, owners = (np.concatenate(x) for x in zip(*found))
        first = np.full(len(shared), len(values))
        np.minimum.at(first, at, owners)
        pairs = np.unique(np.stack([first[at], owners], axis=1), axis=0)
        near = np.bitwise_count(values[pairs[:, 0]] ^ values[pairs[:, 1]]) <= max_distance
        pairs = pairs[near & (pairs[:, 0] != pairs[:, 1])]
        left.append(pairs[:, 0])
        right.append(pairs[:, 1])
    return np.concatenate(left), np.concatenate(right)


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose fingerprints differ in few bits.

    Returns a row per input row: ``doc_id``, ``fingerprint`` as 16 hex digits, and ``component_id``,
    the smallest ``doc_id`` that links lead to, itself included. Upper and lower case of A-Z are
    one; NULL and empty texts have fingerprint zero and are linked like any other. Rows with a NULL
    ``doc_id`` take the component of rows with the same fingerprint and link nothing by themselves.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: each side covers half of it")
    own = fingerprints(docs, shingle).checkpoint()
    distinct = (own.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
                .checkpoint())
    found = connected_components(ball_links(distinct, max_distance))
    homes = distinct.join(found, F.col("id") == F.col("node"), "left").select(
        F.bitwise_not("fingerprint").alias("key"), F.coalesce("component", "id").alias("component_id"))
    return (own.withColumn("key", F.bitwise_not("fingerprint")).join(homes, "key", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with the document of smallest ``doc_id`` of every near-duplicate group.

    Of rows that repeat both ``doc_id`` and ``text`` one stays. Rows with a NULL ``doc_id`` can't be told
    apart by a group's decision and stay, but for such repeats.
    """
    gone = near_duplicates(docs, shingle, max_distance).where("doc_id != component_id").select("doc_id").distinct()
    # The rows travel as one column, so that their own columns can have any names.
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("all"))
    first = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("doc_id"))
    return rows.join(gone, "doc_id", "left_anti").withColumn("turn", first).where("turn = 1").select("all.*")


def simhash_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    prepare(spark)
    return near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_distance=4)
