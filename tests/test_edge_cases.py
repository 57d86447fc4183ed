"""A hand-made dataset that pins down the cleaning, joining and feature rules.

Every row lands at the same time, so ties between versions of a key are
settled by the remaining columns in order, ascending, NULLs last.
"""

from __future__ import annotations

import datetime as dt

import pytest

from readmit import schemas
from readmit.plans import  features

LOADED = dt.datetime(2024, 1, 1)
ADMITTED = dt.datetime(2023, 12, 20)

PATIENTS = [
    (1, "[70-80)", "Female", "Caucasian"),
    (1, "[70-80)", "Female", "Other"),
    (2, " [0-10) ", "", "?"),
    (3, None, "\tMale", None),
    (None, "[50-60)", "Male", "Asian"),
]
ENCOUNTERS = [
    (10, 1, 4, 1, 0, 2, 1),
    (10, 1, 4, 1, 0, 2, 1),
    (11, 2, 0, None, None, None, None),
    (12, 3, 8, 0, 0, 0, 0),
    (13, 1, 2, 3, 2, 0, 1),
    (14, None, 3, 0, 0, 0, 1),
    (15, 2, 5, 0, 0, 0, 0),
    (16, 2, 1, 3, 2, 1, 1),
]
TREATMENTS = [
    (10, 10, 40, 2, "Up", "Ch", "Yes"),
    (10, None, 40, 2, "Up", "Ch", "Yes"),
    (11, 5, None, 1, None, None, None),
    (12, None, 20, 4, " Steady ", "", "true"),
    (13, 3, 10, 0, "No", "No", "yes"),
    (14, 1, 1, 1, "No", "No", "No"),
    (16, 7, 5, None, "Down", "Ch", "1"),
]
DIAGNOSES = [
    (10, 1, "250.83"), (10, 1, "428"), (10, 2, "V45"), (10, 3, "E849"),
    (12, 1, "38.9"), (12, 3, None), (13, 4, "401"), (16, 2, "?"), (99, 1, "401"),
]

EXPECTED = {
    10: (1, 4, 10, 40, 2, 1, 0, 2, 3, 2.5, 0.5, 1, 1, 1, 1, 75, "Female", "Caucasian", "Up",
         "Ch", "Yes", "250", "V45", "E84"),
    11: (0, 0, 5, 0, 1, 0, 0, 0, 0, 0.0, 0.0, 0, 0, 0, 0, 5, "Unknown", "?", "Unknown", "No",
         "No", "UNK", "UNK", "UNK"),
    12: (0, 8, 0, 20, 4, 0, 0, 0, 0, 0.0, 0.5, 1, 1, 0, 0, None, "Male", "Unknown", "Steady",
         "No", "Yes", "38.", "UNK", "UNK"),
    13: (1, 2, 3, 10, 0, 3, 2, 0, 5, 1.5, 0.0, 0, 0, 0, 0, 75, "Female", "Caucasian", "No",
         "No", "No", "UNK", "UNK", "UNK"),
    16: (1, 1, 7, 5, 0, 3, 2, 1, 6, 7.0, 0.0, 1, 1, 1, 0, 5, "Unknown", "?", "Down", "Ch", "Yes",
         "UNK", "?", "UNK"),
}


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("edge"))
    rows = {
        "patients": [(*r, LOADED) for r in PATIENTS],
        "encounters": [(*r, ADMITTED, LOADED) for r in ENCOUNTERS],
        "treatments": [(*r, LOADED) for r in TREATMENTS],
        "diagnoses": [(*r, LOADED) for r in DIAGNOSES],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, schemas.RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_feature_rows(spark, raw_dir):
    got = {r["encounter_id"]: tuple(r)[2:]
           for r in features.build_feature_table_keyed(spark, raw_dir).collect()}
    assert got == EXPECTED


def test_ranking_metrics_of_no_rows_are_null(spark):
    from readmit.operators import ranking

    none = spark.createDataFrame([], "actual int, score double")
    assert ranking.roc_auc(none).first()["roc_auc"] is None
    assert ranking.average_precision(none).first()["average_precision"] is None
