"""CSV folders, and the two small evaluation artifacts (confusion CSV, metrics JSON).

CSV exports keep text exactly: values are quoted when they hold the
delimiter, quotes or line breaks, surrounding white space is not stripped,
and an empty string is written as ``""`` so it reads back apart from NULL.

The confusion matrix and the metrics are a handful of numbers. They are
written as one file each through the Hadoop file system of the target URI, so
they land on any storage Spark can reach.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
}
# On read, a NULL is an unquoted empty field; the null token below only keeps a
# quoted empty string ("") from being taken for NULL, and never occurs in data.
NULL_TOKEN = "\u0000null\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a folder of header CSV part files."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a header CSV folder.

    With a schema, columns are taken by header name and cast to the declared
    types, so text columns stay text even when every value is digits, and a
    value that does not parse raises instead of turning into NULL. Without a
    schema, Spark infers the types.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    raw = reader.option("inferSchema", "false").csv(path)
    present = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    return raw.select(*(F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name)
                        for f in schema.fields))


def csv_shape(spark: SparkSession, path: str) -> tuple[int, int]:
    """(data rows, header fields) of a CSV folder, read back with its header."""
    df = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(path)
    return df.count(), len(df.columns)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_confusion_matrix(spark: SparkSession, counts: dict[str, int], path: str) -> str:
    """Write tn/fp/fn/tp as a 2x2 CSV: rows actual_0, actual_1; columns pred_0, pred_1.

    The first header cell is empty, as in a table whose index has no name.
    """
    text = (
        ",pred_0,pred_1\n"
        f"actual_0,{int(counts['tn'])},{int(counts['fp'])}\n"
        f"actual_1,{int(counts['fn'])},{int(counts['tp'])}\n"
    )
    _write_text(spark, path, text)
    return path


def read_confusion_matrix(spark: SparkSession, path: str) -> DataFrame:
    """The confusion CSV as rows ``row_label, pred_0, pred_1``."""
    schema = "row_label string, pred_0 bigint, pred_1 bigint"
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


METRIC_NAMES = ["precision", "recall", "f1", "specificity", "balanced_accuracy",
                "roc_auc", "pr_auc"]


def write_metrics(spark: SparkSession, metrics: dict[str, float | None], path: str) -> str:
    """Write the seven evaluation metrics as one JSON object; undefined values as null."""
    clean = {}
    for name in METRIC_NAMES:
        value = metrics.get(name)
        clean[name] = None if value is None or (isinstance(value, float) and math.isnan(value)) \
            else float(value)
    _write_text(spark, path, json.dumps(clean, indent=2) + "\n")
    return path


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The metrics JSON object as one row of doubles."""
    schema = T.StructType([T.StructField(n, T.DoubleType(), True) for n in METRIC_NAMES])
    return spark.read.schema(schema).option("multiLine", "true").json(path)
