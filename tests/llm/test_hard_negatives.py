"""Hard negatives against a plain search over all rows. All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from readmit.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, rank int, anchor string"


def searched(rows, low=80, count=5):
    known = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, label, v, *_ in rows
             if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for anchor, label, vector in {r[0]: r for r in known if r[0] % 4 == 0}.values():
        scored = sorted((-int(v @ vector), i, other == label) for i, other, v in known if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2]][:count]:
            inside = [s for s in scored if not s[2] and low * -score <= 100 * -s[0] <= 100 * -score]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside[:count], 1)}
    return sorted(found)


@pytest.mark.parametrize("shard, block", [(8192, 16384), (40, 9)])
def test_negatives_match_a_search(spark, monkeypatch, shard, block):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 8))
    vectors = [centres[i % 6] + 0.7 * rng.standard_normal(8) for i in range(300)]
    rows = [(i, int(rng.integers(3)), [float(x) for x in v], 1, "x") for i, v in enumerate(vectors)]
    rows += [(300 + i, 1, rows[i][2], 1, None) for i in range(20)]
    rows += [(400, None, rows[0][2], 1, ""), (404, 1, None, 1, ""), (408, 1, [None] * 8, 1, ""), (412, 1, [float("nan")] * 8, 1, ""),
             (416, 1, [1.0, 2.0], 1, ""), (417, 2, [1.0, 1.9], 1, ""), (418, 1, [1.0, 2.5], 1, ""), (420, 7, [0.0] * 8, 1, "")]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 4 == 0)
    assert sorted(tuple(r) for r in got.collect()) == searched(rows)


def test_no_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 4 == 0).count() == 0
