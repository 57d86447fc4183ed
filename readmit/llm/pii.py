"""Personal data in texts: exact patterns, and a character tagger for other ways of writing it."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit.llm.corpus import prepare, read_table
from readmit.llm.tagger import WINDOW, Tagger

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits is tried from its start only: a later start in it fails where the first one does.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Every kind of personal data that is looked for holds a digit or an @ sign.
SEED = re.compile(r"[0-9@]")
MARGIN = 24
#: Most windows that the tagger learns from.
SAMPLE = 1500
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_address(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` by exact pattern, leftmost first and not overlapping within a kind."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (host := HOST.match(text, at)):
            found.append((0, start, host.end()))
            free = host.end()
        at = text.find("@", max(at + 1, free))
    for kind, pattern, holds in ((1, ADDRESS, _is_address), (2, CARD, _is_card), (3, PHONE, _is_phone)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if holds(m[0])]
    return found


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches of text around digits and @ signs."""
    out: list[list[int]] = []
    for m in SEED.finditer(text):
        start, end = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if out and start <= out[-1][1]:
            out[-1][1] = end
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def windows(start: int, end: int) -> list[tuple[int, int, int]]:
    """Overlapping windows over a region: ``(window start, first and last position it decides)``."""
    step, edge = WINDOW // 2, WINDOW // 4
    starts = list(range(start, max(end - WINDOW, start) + step, step)) if end - start > WINDOW else [start]
    return [(s, s + edge if k else start, s + edge + step if k + 1 < len(starts) else end) for k, s in enumerate(starts)]


def _plausible(kind: int, piece: str) -> bool:
    """What a span that only the tagger sees must hold to count as personal data."""
    if kind == 0:
        name, at, host = piece.partition("@")
        return bool(at and name.strip() and re.fullmatch(r"\s*[\w-]+(\s?\.\s?[\w-]+)+", host))
    numbers = re.findall("[0-9]+", piece)
    if kind == 1:
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers) and "." in piece
    return _is_card(piece) if kind == 2 else _is_phone(piece) and len(numbers) >= 3 and ("+" in piece or "(" in piece)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger sees. Each position is decided by the window in which it lies innermost."""
    cut = [(row, r, *w) for row, text in enumerate(texts) for r, (a, b) in enumerate(regions(text)) for w in windows(a, b)]
    found: list[list[Span]] = [[] for _ in texts]
    run: list[int] | None = None
    before = None
    for at in range(0, len(cut), 2048):
        part = cut[at:at + 2048]
        tags = tagger.tag([texts[row][s:s + WINDOW] for row, _, s, _, _ in part])
        for (row, region, start, first, last), line in zip(part, tags):
            if (row, region) != before:
                run, before = None, (row, region)
            for position in range(first, min(last, start + WINDOW)):
                tag = int(line[position - start])
                if run and run[0] == tag - 1 and run[2] == position:
                    run[2] += 1
                    found[row][-1] = tuple(run)
                elif tag:
                    run = [tag - 1, position, position + 1]
                    found[row].append(tuple(run))
    return found


def find_personal_data(text: str, tagged: list[Span]) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and all spans: tagged ones are added where they hold up and touch no other."""
    base = pattern_spans(text)
    spans = list(base)
    # Stretches that spans cover, in order and apart from each other.
    starts: list[int] = []
    ends: list[int] = []
    for _, start, end in sorted(base, key=lambda s: s[1:]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for kind, start, end in tagged:
        piece = text[start:end]
        start, end = start + len(piece) - len(piece.lstrip()), end - len(piece) + len(piece.rstrip())
        while kind and "0" <= text[start - 1:start] <= "9":  # a number counts whole or not at all
            start -= 1
        while kind and "0" <= text[end:end + 1] <= "9":
            end += 1
        at = bisect_right(starts, start)
        free = (not at or ends[at - 1] <= start) and (at == len(starts) or end <= starts[at])
        if free and _plausible(kind, text[start:end]):
            spans.append((kind, start, end))
            starts.insert(at, start)
            ends.insert(at, end)
    return sorted(base), sorted(spans)


def _rewritten(text: str, rng: np.random.Generator) -> tuple[str, np.ndarray]:
    """A training window with its tags, some of its data written in another way."""
    tags = np.zeros(len(text), np.int64)
    for kind, start, end in pattern_spans(text):
        tags[start:end] = kind + 1
    chars = list(text)
    if rng.random() < 0.3:
        for k, char in enumerate(chars):
            if tags[k] == 1 and char == "@":
                chars[k] = " @ "
            elif tags[k] == 2 and char == ".":
                chars[k] = " . "
            elif tags[k] == 3 and char in " -":
                chars[k] = "."
            elif tags[k] == 4 and char == "+":
                chars[k] = ""
    return "".join(chars), np.repeat(tags, [len(c) for c in chars])


def fit_tagger(docs: DataFrame, sample: int = SAMPLE) -> Tagger:
    """Train the tagger on at most ``sample`` windows whose spans the patterns label.

    The windows with the smallest hashes are taken, half of them with personal data if there are as
    many. Without any, the tagger tags nothing.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = [text[a:a + WINDOW - 8] for text in batch["text"] for a, _ in regions(text)[:50]]
            yield pd.DataFrame({"piece": pieces, "private": [bool(pattern_spans(p)) for p in pieces]})

    pieces = (docs.where(F.col("text").rlike("[0-9@]")).select("text").mapInPandas(cut, "piece string, private boolean")
              .distinct().checkpoint())
    chosen = [r["piece"] for private in (True, False) for r in
              pieces.where(F.col("private") == private).orderBy(F.xxhash64("piece"), "piece").limit(sample // 2).collect()]
    rng = np.random.default_rng(5)
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit([_rewritten(piece, rng) for piece in chosen])
    return tagger


def personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Personal data of every whole text: ``doc_id``, ``base`` and ``spans``.

    Both are arrays of ``kind, start, end`` in code points, end exclusive, by kind (in the order of
    ``KINDS``) and start. ``base`` holds the pattern spans, ``spans`` those and the tagger's. NULL
    texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = "array<struct<kind:string,start:int,end:int>>"

    def named(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [find_personal_data(t, s) for t, s in zip(batch["text"], tagged_spans(list(batch["text"]), shared.value))]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": [named(b) for b, _ in both], "spans": [named(s) for _, s in both]})

    rows = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    seeded = F.col("text").rlike("[0-9@]")
    none = F.array().cast(kind)
    return (rows.where(seeded).mapInPandas(searched, f"doc_id string, base {kind}, spans {kind}")
            .unionByName(rows.where(~seeded).select("doc_id", none.alias("base"), none.alias("spans")))
            .withColumn("doc_id", F.col("doc_id").cast("bigint")))


def find_document_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all documents: counts per kind, all spans, and a digest of the pattern spans."""
    prepare(spark)
    docs = read_table(spark, folder, "documents")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return personal_data(docs, fit_tagger(docs)).select(
        "doc_id", *(number(k).alias(f"n_{k}") for k in KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
