"""Removal of passages that stand more than once in a corpus, found with suffix arrays.

A passage is any string of ``span`` bytes. Every place where one could start belongs to a group: that of
the smallest hash among the short strings inside the passage. Equal passages therefore meet in one group, wherever they
stand. Groups without a second text are done; the others are dealt into shards of bounded size, and each shard builds the suffix
array of its texts and reads repeated passages off common prefixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit.llm.corpus import prepare, read_table
from readmit.llm.suffixes import common_prefixes, suffix_array

#: Bytes that a string inside a passage has, at most: a fifth of the passage.
GRAM_SHARE = 5
#: Bytes that are hashed at a time, passages in one piece of text, and bytes in one suffix array.
PART, PIECE, SHARD = 1 << 20, 4096, 1 << 21
#: Odd multipliers of two rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def rolling_hashes(data: np.ndarray, width: int, base: int = BASES[0]) -> np.ndarray:
    """A 64-bit hash of every string of ``width`` bytes."""
    size = len(data)
    up, down = np.full(size + 1, base, np.uint64), np.full(size + 1, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(up)[:size], out=sums[1:])
    hashes = (sums[width:] - sums[:size - width + 1]) * np.cumprod(down)[:size - width + 1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value in every window of ``width`` values."""
    size = len(values)
    blocks = np.concatenate([values, np.full(-size % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size - width + 1], ahead[width - 1:size])


def _parts(texts: list[bytes], span: int) -> Iterator[tuple[list[int], list[int], bytes]]:
    """Short texts together and long ones in parts, with each text's number and the place where its part starts."""
    who, starts, held, size = [], [], [], 0
    for k, text in enumerate(texts):
        for at in range(0, max(len(text) - span + 1, 0), PART):
            part = text[at:at + PART + span - 1]
            who.append(k)
            starts.append(at)
            held.append(part)
            size += len(part)
            if size >= PART:
                yield who, starts, held
                who, starts, held, size = [], [], [], 0
    if held:
        yield who, starts, held


def cut_pieces(texts: list[bytes], span: int) -> Iterator[tuple]:
    """Yield ``text number, start, passages, group, loops, bytes`` for runs of passages that belong to one group.

    ``loops`` is 1 where a run holds its smallest hash in several places, so that it may repeat itself.
    """
    gram = max(1, span // GRAM_SHARE)
    for who, starts, held in _parts(texts, span):
        joined = b"".join(held)
        length = np.array([len(p) for p in held])
        offset = np.cumsum(length) - length
        hashes = rolling_hashes(np.frombuffer(joined, np.uint8), gram)
        # With their places as lowest bits, minima tell where they stand; of equal ones the first counts.
        mask = np.uint64((1 << len(joined).bit_length()) - 1)
        least = window_minima(hashes & ~mask | np.arange(len(hashes), dtype=np.uint64), span - gram + 1) & mask
        part = np.repeat(np.arange(len(held)), length - span + 1)
        place = np.arange(len(part)) + np.repeat(offset - np.cumsum(length - span + 1) + length - span + 1, length - span + 1)
        least = least[place]
        group = hashes[least]
        moves = np.cumsum(np.append(False, least[1:] != least[:-1]))
        first = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (part[1:] != part[:-1])]))
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(part)]):
            for at in range(a, b, PIECE):
                begin, many, k = int(place[at]), min(PIECE, b - at), part[at]
                loops = int(moves[at + many - 1] > moves[at])
                yield who[k], starts[k] + begin - int(offset[k]), many, group[at], loops, joined[begin:begin + many + span - 1]


def repeated_starts(pieces: list[bytes], counts: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings of ``span`` bytes start in ``pieces``, and how often each of them stands there in all.

    Returns piece, place in it and number. ``counts`` says how often each piece occurs.
    """
    length = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff\xff", np.uint8).astype(np.uint16) + 2
    # Borders sort before all bytes, the end before the borders.
    text[text == 257] = 1
    text[-1] = 0
    order = suffix_array(text)
    shared = common_prefixes(text, order)
    piece = np.repeat(np.arange(len(pieces)), length + 1)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(length + 1) - length - 1, length + 1)
    fits = np.append(place + span <= length[piece], False)
    order = order[fits[order]]
    passage = np.cumsum(shared[order] < span) if len(order) else order
    total = np.bincount(passage, counts[piece[order]]).astype(np.int64)
    return piece[order], place[order], total[passage]


def _runs(piece: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring places: piece, first and last place."""
    order = np.lexsort((place, piece))
    piece, place = piece[order], place[order]
    new = (piece[1:] != piece[:-1]) | (place[1:] != place[:-1] + 1)
    first, last = np.append(True, new)[:len(piece)], np.append(new, True)[-len(piece):][:len(piece)]
    return piece[first], place[first], place[last]


def _search_shard(rows: pd.DataFrame, span: int) -> pd.DataFrame:
    """Repeated passages of one shard. If its groups reach over several shards, the passages themselves go
    on too, by two hashes, each distinct one once; ``high`` is then set where a passage still lacks a second place."""
    rows = rows.drop_duplicates("digest")
    digests, pieces = rows["digest"].to_numpy(), rows["data"].tolist()
    piece, place, total = repeated_starts(pieces, rows["n"].to_numpy(), span)
    own, low, high = _runs(piece[total > 1], place[total > 1])
    found = pd.DataFrame({"digest": digests[own], "low": low, "high": high, "one": None, "two": None})
    if rows["salts"].iloc[0] > 1:
        offset = np.cumsum([0, *(len(p) - span + 1 for p in pieces)])[piece] + place
        hashes = np.stack([np.concatenate([rolling_hashes(np.frombuffer(p, np.uint8), span, base) for p in pieces])[offset].view(np.int64) for base in BASES], axis=1)
        kept = np.unique(hashes, axis=0, return_index=True)[1]
        sent = pd.DataFrame({"digest": digests[piece[kept]], "low": place[kept], "high": np.where(total[kept] == 1, place[kept], None), "one": hashes[kept, 0], "two": hashes[kept, 1]})
        found = pd.concat([found, sent], ignore_index=True) if len(found) else sent
    return found.astype({c: "Int64" for c in ("low", "high", "one", "two")})


def repeated_passages(docs: DataFrame, span: int = 400) -> DataFrame:
    """``text_key, runs`` for every distinct text that shares a passage of ``span`` bytes with another place.

    ``runs`` lists first and last starts of such passages, in bytes; ``text_key`` is the start of the text's SHA-256. Rows
    with the same text are places of their own. Equal pieces of text are counted before any of them is moved.
    """
    cut = (docs.select(F.col("doc_id").cast("string").alias("doc"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
           .where(F.octet_length("data") >= span).withColumn("text_key", _text_key("data")))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [(k, start, many, group, loops, hashlib.blake2b(data, digest_size=16).digest())
                         for k, start, many, group, loops, data in cut_pieces(part["data"].to_pylist(), span)]
                who, start, many, group, loops, digest = zip(*found)
                who = pa.array(who, pa.int64())
                yield pa.record_batch([part["doc"].take(who), part["text_key"].take(who), pa.array(start, pa.int64()), pa.array(many, pa.int64()),
                                       pa.array(np.array(group, np.uint64).view(np.int64)), pa.array(loops, pa.int64()), pa.array(digest, pa.binary())],
                                      ["doc", "text_key", "start", "passages", "group", "loops", "digest"])

    places = cut.mapInArrow(pieces, "doc string, text_key binary, start bigint, passages bigint, group bigint, loops bigint, digest binary").checkpoint()
    distinct = places.groupBy("digest", "group").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "doc", "start", "passages")).alias("at"))
    shared = places.groupBy("group").agg(F.sum(F.col("loops") + 1).alias("members")).where("members > 1").select("group")
    wanted = distinct.join(shared, "group").checkpoint()
    size = F.col("at.passages") + span
    # A group over the size of a shard is dealt out by piece.
    large = wanted.groupBy("group").agg(F.ceil(F.sum(size) / SHARD).alias("salts")).where("salts > 1")
    shards = max(1, -(-(wanted.agg(F.sum(size)).first()[0] or 0) // SHARD))
    lists = (wanted.join(large, "group", "left")
             .withColumn("salts", F.coalesce("salts", F.lit(1)))
             .withColumn("shard", F.when(F.col("salts") == 1, F.pmod("group", F.lit(shards))).otherwise(F.xxhash64("group", F.pmod(F.xxhash64("digest"), "salts"))))
             .groupBy("at.text_key", "at.doc").agg(F.collect_list(F.struct("at.start", "at.passages", "digest", "n", "salts", "shard")).alias("pieces")))
    texts = cut.alias("t").join(lists.alias("l"), (F.col("t.text_key") == F.col("l.text_key")) & F.col("t.doc").eqNullSafe(F.col("l.doc")))
    moved = (texts.select("data", F.explode("pieces").alias("p"))
             .select("p.shard", "p.digest", "p.n", "p.salts", F.expr(f"substring(data, cast(p.start + 1 as int), cast(p.passages + {span - 1} as int))").alias("data")))
    found = (moved.groupBy("shard", "salts").applyInPandas(lambda rows: _search_shard(rows, span), "digest binary, low bigint, high bigint, one bigint, two bigint")
             .checkpoint())
    # A passage that stands once in its shard may stand in another shard of its group.
    across = (found.where("one is not null").groupBy("one", "two").agg(F.count("*").alias("n"), F.collect_list(F.when(F.col("high").isNotNull(), F.struct("digest", "low", "high"))).alias("open"))
              .where("n > 1").select(F.explode("open").alias("o")).select("o.*"))
    repeated = found.where("one is null").select("digest", "low", "high").unionByName(across).groupBy("digest").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    moved_to = lambda run: F.struct((F.col("start") + run["low"]).alias("low"), (F.col("start") + run["high"]).alias("high"))
    return (places.select("digest", "text_key", "start").distinct().join(repeated, "digest").select("text_key", F.transform("runs", moved_to).alias("runs"))
            .groupBy("text_key").agg(F.flatten(F.collect_list("runs")).alias("runs")))


def _text_key(data: str):
    return F.substring(F.unhex(F.sha2(data, 256)), 1, 16)


def remove_repeated_passages(docs: DataFrame, span: int = 400) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Each byte goes that lies in a string of ``span`` bytes which also starts anywhere else, in the same document or
    another. ``removed`` lists the ranges (end exclusive), ``kept`` has the other bytes, which may cut a character. A NULL text counts as
    empty. Copies of a text are each other's repeats, rows with equal or NULL ids too; no copy stays. Other columns are not read.
    """
    prepare(docs.sparkSession)
    spans = repeated_passages(docs, span).withColumnRenamed("text_key", "key")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data")).withColumn("text_key", _text_key("data"))
    joined = rows.join(spans, F.col("text_key") == F.col("key"), "left").select("doc_id", "data", "runs")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for data, runs in zip(batch["data"], batch["runs"].to_pylist()):
                merged: list[dict] = []
                for run in sorted(runs or [], key=lambda r: r["low"]):
                    if merged and run["low"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], run["high"] + span)
                    else:
                        merged.append({"start": run["low"], "end": run["high"] + span})
                edges = [0, *(e for m in merged for e in (m["start"], m["end"]))]
                text = data.as_buffer()
                kept.append(b"".join(text[a:b].to_pybytes() for a, b in zip(edges[::2], [*edges[1::2], len(text)])))
                spans.append(merged)
            sizes = pa.array([len(d.as_buffer()) for d in batch["data"]], pa.int64())
            yield pa.record_batch([batch["doc_id"], sizes, pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "removed", "kept"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(removed, f"doc_id {key}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")


def remove_repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without repeated passages of 400 bytes, by size and digest."""
    left = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    lost = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, r: total + r["end"] - r["start"])
    return left.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
