"""Point-in-time features and episodes of care. All stays and patients are made up for the test."""

from __future__ import annotations

import datetime
import random

import duckdb
import pytest
from pyspark.sql import functions as F
from readmit.operators.history import as_of_join, earlier_max
from readmit.plans import features, timeline
from readmit.sources.tables import read_raw

UTC = datetime.timezone.utc
START = datetime.datetime(2024, 1, 1, tzinfo=UTC)


def test_earlier_max_over_slices(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 2), rng.randint(-50, 50), rng.choice([None, rng.randint(0, 99)])) for _ in range(400)]
    df = spark.createDataFrame(rows, "k int, at bigint, v int")
    for r in earlier_max(df, "k", "at", F.col("v"), "top", slice_width=7).collect():
        known = [v for k, at, v in rows if k == r["k"] and at < r["at"] and v is not None]
        assert r["top"] == max(known, default=None)


def test_as_of_join_takes_the_latest_known_version(spark):
    at = lambda hours: START + datetime.timedelta(hours=hours)
    left = spark.createDataFrame([(1, at(h), h) for h in range(0, 200, 7)] + [(2, at(5), -1), (None, at(5), -2), (1, None, -3)], "k int, t timestamp, n int")
    right = spark.createDataFrame([(1, at(h), f"v{h}") for h in (7, 30, 31, 140)] + [(2, at(6), "late"), (3, at(0), "x")], "k int, s timestamp, v string")
    got = {r["n"]: r["v"] for r in as_of_join(left, right, "k", "t", "s").collect()}
    assert got == {h: f"v{max(s for s in (7, 30, 31, 140) if s <= h)}" for h in range(7, 200, 7)}


def stays():
    """One patient with dense stays and some with few; long stays reach over many days."""
    rng = random.Random(8)
    rows = []
    for k in range(500):
        patient = 1 if k % 2 else rng.randint(2, 40)
        length = rng.choice([None, -1, 0, 0, 1, 1, 2, 40 if patient != 1 else 0])
        rows.append((patient, START + datetime.timedelta(hours=12 * rng.randint(0, 1400)), length, rng.choice([0, 1, None])))
    return [*rows, (None, START, 1, 1), (5, None, 1, 1)]


def test_episodes_match_a_plain_merge(spark):
    want = set()
    by_patient: dict = {}
    for patient, begin, length, label in stays():
        if patient is not None and begin is not None:
            by_patient.setdefault(patient, []).append((begin, begin + datetime.timedelta(days=max(length or 0, 0)), label == 1))
    for patient, own in by_patient.items():
        merged: list = []
        for begin, end, label in sorted(own):
            if merged and begin <= merged[-1][1]:
                merged[-1] = [merged[-1][0], max(end, merged[-1][1]), merged[-1][2] + 1, merged[-1][3] + label]
            else:
                merged.append([begin, end, 1, int(label)])
        for k, (begin, end, n, labelled) in enumerate(merged):
            days = (merged[k + 1][0] - end).total_seconds() / 86400 if k + 1 < len(merged) else None
            want.add((patient, begin.replace(tzinfo=None), end.replace(tzinfo=None), n, labelled, days, int(days is not None and days <= 30)))
    df = spark.createDataFrame(stays(), "patient_nbr bigint, admitted_at timestamp, time_in_hospital bigint, readmitted_label int").repartition(4)
    got = timeline.episodes_of_care(df).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("episode_start", "episode_end")})
    assert set(map(tuple, got.collect())) == want


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_episodes_match_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW encounters AS SELECT * FROM '{folder}/encounters.parquet'")
    want = con.execute(f"SELECT epoch_us(episode_start), epoch_us(episode_end), * EXCLUDE (episode_start, episode_end) FROM ({timeline.READMISSION_EPISODES_SQL})").fetchall()
    got = timeline.readmission_episodes(spark, folder)
    got = got.select(F.unix_micros("episode_start"), F.unix_micros("episode_end"), *(c for c in got.columns if not c.startswith("episode")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
