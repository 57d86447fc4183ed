"""Best-fit packing of tokenised documents into training sequences."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit.llm.corpus import prepare, read_table

#: Pieces that one task packs.
GROUP = 50_000
#: Strings, and words, whose ids a worker remembers.
MEMO = 700_000
#: The one letter that lower-casing turns into a letter and a mark.
DOTTED = "\u0130"
TOKENIZER_FILE = "word_bpe_49k.json"
END = b"\0\0\0\0"


class Encoder:
    """Ids of texts by a word BPE that drops white space, lower-cases, and ends every word with its own token.

    Ids of strings between white space are remembered, and so are those of the words in them: a text costs
    little more than looking its strings up. New words are encoded together and told apart by their last tokens.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)
        vocabulary, suffix = self.tokenizer.get_vocab(), model["model"]["end_of_word_suffix"]
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.word = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = [t["content"].encode() for t in model["added_tokens"]]
        self.strings: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn_words(self, words: list[str]) -> None:
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        cuts = np.flatnonzero(self.ends[ids]) + 1
        if len(cuts) != len(words):
            self.words.update((w, self._plain(w)) for w in words)
            return
        data, start = ids.tobytes(), 0
        for word, end in zip(words, cuts.tolist()):
            self.words[word] = data[4 * start:4 * end]
            start = end

    def encode(self, text: bytes) -> bytes:
        if any(s in text for s in self.specials):
            return self._plain(text.decode("utf-8", "replace"))
        strings, known = text.lower().split(), self.strings
        new = {s for s in strings if s not in known}
        if new:
            if len(known) > MEMO:
                known.clear()
                new = set(strings)
            if len(self.words) > MEMO:
                self.words.clear()
            parts = {}
            for string in new:
                decoded = string.decode("utf-8", "replace")
                # Beyond ASCII, lower-casing and composing may change what a word is.
                plain = decoded.isascii() or DOTTED not in decoded and unicodedata.is_normalized("NFC", decoded)
                parts[string] = self.word.findall(decoded) if plain else None
            if words := list({w for found in parts.values() if found for w in found if w not in self.words}):
                self._learn_words(words)
            for string, found in parts.items():
                known[string] = self._plain(string.decode("utf-8", "replace")) if found is None else b"".join([self.words[w] for w in found])
        return b"".join([known[s] for s in strings])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """One encoder per worker process, so that tasks go on from what earlier ones remembered."""
    return Encoder(definition)


def token_pieces(docs: DataFrame, definition: str, capacity: int) -> DataFrame:
    """Tokenise ``docs`` and cut what is longer than ``capacity``.

    Each document's ids are followed by id 0. Returns ``doc_id``, ``piece`` from 0, ``start`` (ids
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit). NULL and empty texts give one
    piece that holds id 0 alone. ``definition`` is the tokenizer's JSON text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_buffer().to_pybytes() if text.is_valid else b"") + END
                rows += [(doc_id, k, k * capacity, len(part) // 4, part) for k, part in enumerate(
                    ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity))]
                if len(rows) >= 2000:
                    yield _pieces(rows)
                    rows = []
            if rows:
                yield _pieces(rows)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids"])


class OpenBins:
    """Open bins by remaining room; a segment tree finds the tightest one that still fits."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.leaves = capacity, 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.made = 0

    def _change(self, room: int, by: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def _tightest(self, length: int) -> int | None:
        at = length + self.leaves
        if self.count[at]:
            return length
        while at > 1 and (at & 1 or not self.count[at + 1]):
            at >>= 1
        if at <= 1:
            return None
        at += 1
        while at < self.leaves:
            at = 2 * at + (not self.count[2 * at])
        return at - self.leaves

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the tightest bin, or a new one; return the bin and the offset there."""
        room = self._tightest(length)
        if room is None:
            room, bin_ = self.capacity, self.made
            self.made += 1
        else:
            bin_ = self.bins[room].pop()
            self._change(room, -1)
        if room > length:
            self.bins[room - length].append(bin_)
            self._change(room - length, 1)
        return bin_, self.capacity - room


def pack_pieces(pieces: DataFrame, capacity: int, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    Best-fit decreasing: the longest pieces go first, each into the fullest sequence that still has
    room. Tasks pack groups of about ``group`` pieces each on their own, which costs at most about one
    part-filled sequence per group. Further columns are passed through.
    """
    pieces = pieces.checkpoint()
    groups = max(1, -(-pieces.count() // group))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bins, first = OpenBins(capacity), int(rows.pop("_group").iloc[0]) << 32
        places = np.array([bins.place(n) for n in rows["length"].tolist()], dtype=np.int64).reshape(-1, 2)
        return rows.assign(sequence_id=first + places[:, 0], offset=places[:, 1])

    # The row number of checkpointed rows stays the same when a task is run again.
    return (pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
            .groupBy("_group").applyInPandas(packed, schema))


def tokenizer_definition(path: str | None = None) -> str:
    """JSON text of the tokenizer at ``path``; by default the word BPE in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def pack_table(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of every document: ids as their CRC-32, not the ids themselves."""
    pieces = token_pieces(docs, tokenizer_definition(tokenizer), capacity)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    prepare(spark)
    return pack_table(read_table(spark, folder, "documents"))
