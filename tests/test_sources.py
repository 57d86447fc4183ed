"""Reading with declared schemas, CSV round trips and publishing."""

from __future__ import annotations

import pytest

from readmit import schemas
from readmit.sources import files, tables


def test_type_mismatch_is_an_error(spark, tmp_folder):
    path = f"{tmp_folder}/diagnoses.parquet"
    spark.createDataFrame([(1, 1, 428.0)], "encounter_id bigint, diag_seq bigint, diag_code double") \
        .write.parquet(path)
    with pytest.raises(tables.SchemaMismatchError):
        tables.read_table(spark, path, schemas.DIAGNOSES_RAW, schemas.JOB_COLUMNS["diagnoses"])


def test_csv_round_trip_keeps_text(spark, tmp_folder):
    # Made-up values chosen to stress quoting: delimiters, quotes, line breaks, blanks.
    rows = [("a, b", 1), ('say "hi"', 2), ("line1\nline2", 3), ("", 4), (None, 5),
            ("  padded\t", 6), ("00123", 7)]
    df = spark.createDataFrame(rows, "s string, n bigint")
    files.write_csv(df, f"{tmp_folder}/out")
    back = files.read_csv(spark, f"{tmp_folder}/out", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert files.csv_shape(spark, f"{tmp_folder}/out") == (7, 2)


def test_publish_replaces_and_ignores_uncommitted(spark, tmp_folder):
    target = f"{tmp_folder}/t"
    tables.publish_table(spark.range(5), target)
    _, partial = tables.begin_version(target)
    spark.range(100).write.parquet(partial)
    assert tables.read_published(spark, target).count() == 5
    out = tables.replace_table(spark.range(3).selectExpr("id * 2 AS x"), target)
    assert sorted(r[0] for r in out.collect()) == [0, 2, 4]
    assert out.columns == ["x"]


def test_replaced_table_is_readable_by_name(spark, tmp_folder):
    for df in (spark.range(5), spark.range(3).selectExpr("id * 2 AS x")):
        tables.replace_table(df, f"{tmp_folder}/t", name="replaced_numbers")
    now = spark.table("replaced_numbers")
    assert now.columns == ["x"] and sorted(r["x"] for r in now.collect()) == [0, 2, 4]


def test_version_tags(spark, tmp_folder):
    target = f"{tmp_folder}/t"
    tables.publish_table(spark.range(1), target, tag="b000000000007")
    assert tables.current_tag(spark, target) == "b000000000007"
    tables.publish_table(spark.range(1), target)
    assert tables.current_tag(spark, target) is None


def test_confusion_and_metrics_files(spark, tmp_folder):
    path = files.write_confusion_matrix(spark, {"tn": 210, "fp": 20, "fn": 9, "tp": 761},
                                        f"{tmp_folder}/cm.csv")
    with open(path) as fh:
        assert fh.read().splitlines() == [",pred_0,pred_1", "actual_0,210,20", "actual_1,9,761"]
    files.write_metrics(spark, {"precision": 0.5, "roc_auc": float("nan")}, f"{tmp_folder}/m.json")
    row = files.read_metrics(spark, f"{tmp_folder}/m.json").first()
    assert row["precision"] == 0.5 and row["roc_auc"] is None
