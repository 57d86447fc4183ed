"""Suffix arrays and passage removal against plain versions. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from readmit.llm import passage_dedup
from readmit.llm.suffixes import common_prefixes, suffix_array

SCHEMA = "doc_id bigint, text string, runs int, digest string"


@pytest.mark.parametrize("letters", [1, 2, 3, 20])
def test_suffix_arrays_match_sorting(letters):
    rng = np.random.default_rng(letters)
    for size in [0, 1, 2, 7, 30, 100, 300]:
        for motif in (None, 1, 2, 5):
            body = rng.integers(1, letters + 1, size) if motif is None else np.resize(rng.integers(1, letters + 1, motif), size)
            text = np.append(body, 0).astype(np.uint16)
            plain = bytes(text.astype(np.uint8))
            order = suffix_array(text)
            assert order.tolist() == sorted(range(len(plain)), key=lambda k: plain[k:])
            shared = common_prefixes(text, order)
            for a, b in zip(order, order[1:]):
                assert shared[b] == next(k for k in range(size + 1) if plain[a + k] != plain[b + k])


def removed(texts, span):
    """Kept bytes of each text after looking up every string of ``span`` bytes."""
    places: dict[bytes, int] = {}
    for text in texts:
        for k in range(len(text) - span + 1):
            places[text[k:k + span]] = places.get(text[k:k + span], 0) + 1
    out = []
    for text in texts:
        gone = set()
        for k in range(len(text) - span + 1):
            if places[text[k:k + span]] > 1:
                gone.update(range(k, k + span))
        out.append(bytes(b for k, b in enumerate(text) if k not in gone))
    return out


def corpus():
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(n))
    passage, frame = words(30), words(12)
    texts = [words(rng.randint(1, 60)) for _ in range(20)]
    # A common passage between other words, copies, a text that repeats itself, and near copies.
    texts += [f"{words(rng.randint(0, 9))}{rng.choice(['', ' '])}{passage} {words(3)}" for _ in range(40)]
    texts += [texts[0], texts[0], "ab" * 300, "x" * 900, frame + words(2) + frame + words(1) + frame, None, "", "short"]
    texts += [passage[:k] + "#" + passage[k:] for k in (20, 45, 90)]
    return [(k, t, 1, "x") for k, t in enumerate(texts)] + [(None, texts[3], None, None), (5, texts[5], None, None)]


@pytest.mark.parametrize("shard, part", [(1 << 21, 1 << 20), (700, 150)])
def test_removal_matches_looking_up_every_string(spark, monkeypatch, shard, part):
    """Shards of 700 bytes split the common passage's group, so that its texts are compared across shards."""
    monkeypatch.setattr(passage_dedup, "SHARD", shard)
    monkeypatch.setattr(passage_dedup, "PART", part)
    rows = corpus()
    got = passage_dedup.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4), span=40).collect()
    texts = [(r[1] or "").encode() for r in rows]
    want = sorted((str(r[0]), len(t), k) for r, t, k in zip(rows, texts, removed(texts, 40)))
    assert sorted((str(r["doc_id"]), r["n_bytes"], bytes(r["kept"])) for r in got) == want
    for r in got:
        assert r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["removed"])


def test_no_rows(spark):
    assert passage_dedup.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
