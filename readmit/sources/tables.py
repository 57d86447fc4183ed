"""Reading raw tables with declared schemas, and publishing result tables.

Raw tables are read with the schema the jobs declare instead of an inferred
one. A stored column of another type stops the read: a silent cast would hide
a changed upstream feed.

Published tables are written as immutable versions under the target folder.
A version becomes visible only after its write job has committed, through a
small marker file, so readers of the target see either the previous complete
table or the new complete one and a stopped run leaves nothing visible.

Tables that loads are merged into are kept in buckets by a hash of their key.
An update writes only the buckets that its rows fall into; a small file in the
new version says which version holds each of the others.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readmit import schemas


class SchemaMismatchError(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(raw_dir: str, name: str) -> str:
    """Location of raw table ``name`` inside ``raw_dir``."""
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def conformance(found: T.StructType, declared: T.StructType,
                columns: list[str] | None = None) -> list[tuple[str, str, str | None, bool]]:
    """Compare declared columns with a stored schema.

    Returns ``(column, expected_type, found_type, ok)`` per declared column;
    names match case-insensitively and extra stored columns are ignored.
    """
    by_name = {f.name.lower(): f for f in found.fields}
    out = []
    for field in declared.fields:
        if columns is not None and field.name not in columns:
            continue
        stored = by_name.get(field.name.lower())
        found_type = stored.dataType.simpleString() if stored is not None else None
        expected = field.dataType.simpleString()
        out.append((field.name, expected, found_type, found_type == expected))
    return out


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet table with a declared schema, keeping ``columns``.

    Only the file footers are inspected to check the stored types; the scan
    itself is pruned to the requested columns by the Parquet reader.
    """
    stored = spark.read.parquet(path).schema
    bad = [c for c in conformance(stored, schema, columns) if not c[3]]
    if bad:
        detail = ", ".join(f"{c}: expected {e}, found {f}" for c, e, f, _ in bad)
        raise SchemaMismatchError(f"{path}: {detail}")
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))


class RawTables(NamedTuple):
    patients: DataFrame
    encounters: DataFrame
    treatments: DataFrame
    diagnoses: DataFrame


def read_raw(spark: SparkSession, raw_dir: str, with_load_time: bool = True) -> RawTables:
    """The four raw hospital tables, each with its job columns.

    ``with_load_time`` keeps ``loaded_at`` (needed to pick the latest version
    of a key) and the encounters' ``admitted_at``.
    """
    frames = {}
    for name, schema in schemas.RAW_SCHEMAS.items():
        cols = list(schemas.JOB_COLUMNS[name])
        if with_load_time:
            cols = schema.fieldNames()
        frames[name] = read_table(spark, table_path(raw_dir, name), schema, cols)
    return RawTables(**frames)


# -- publishing -----------------------------------------------------------------

_DATA = "versions"
_MARKERS = "_published"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def _new_version(tag: str | None = None) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}" + (f"-{tag}" if tag else "")


def begin_version(target: str, tag: str | None = None) -> tuple[str, str]:
    """A new, not yet visible version folder of ``target``: ``(version, path)``.

    ``tag`` is appended to the version name, for example the micro-batch that
    produced it, so that a replayed batch can see it was already applied.
    """
    version = _new_version(tag)
    return version, f"{target.rstrip('/')}/{_DATA}/{version}"


def commit_version(spark: SparkSession, target: str, version: str) -> None:
    """Make ``version`` the current one by creating its marker."""
    fs, marker, _ = _fs(spark, f"{target.rstrip('/')}/{_MARKERS}/{version}")
    fs.create(marker, False).close()


def publish_table(df: DataFrame, target: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None,
                  partition_by: list[str] | None = None, tag: str | None = None) -> str:
    """Replace the table at ``target`` with ``df``; returns the new version path.

    The data goes to a new version folder first. Spark's file committer only
    moves task output into place when the whole job commits, so a run that
    stops part-way leaves no complete version and no marker. Writing the
    marker afterwards is the single step that makes the version current.
    Earlier versions are left for readers that still hold them.
    """
    version, data_path = begin_version(target, tag)
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(data_path)
    commit_version(df.sparkSession, target, version)
    return data_path


def current_version(spark: SparkSession, target: str) -> str | None:
    """Path of the newest published version of ``target``, if any."""
    fs, markers, _ = _fs(spark, f"{target.rstrip('/')}/{_MARKERS}")
    if not fs.exists(markers):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(markers))
    if not names:
        return None
    return f"{target.rstrip('/')}/{_DATA}/{names[-1]}"


def published_children(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Paths of the published tables directly under ``root`` whose names start with ``prefix``."""
    fs, path, _ = _fs(spark, root)
    if not fs.exists(path):
        return []
    children = sorted(st.getPath().toString() for st in fs.listStatus(path)
                      if st.getPath().getName().startswith(prefix))
    return [c for c in children if current_version(spark, c)]


def current_tag(spark: SparkSession, target: str) -> str | None:
    """The tag of the current version of ``target`` (None without a version or tag)."""
    path = current_version(spark, target)
    if path is None:
        return None
    parts = path.rsplit("/", 1)[-1].split("-", 2)
    return parts[2] if len(parts) == 3 else None


def read_published(spark: SparkSession, target: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Read the current version of a table written by :func:`publish_table` or :func:`update_buckets`."""
    path = current_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no published version under {target}")
    index = _read_index(spark, path)
    if index is not None:
        return _read_buckets(spark, target, index, index["buckets"])
    return spark.read.format(fmt).options(**(options or {})).load(path)


# -- tables in key buckets ----------------------------------------------------------

#: Buckets of a new table. An update rewrites whole buckets, so choose as many as make one a few GB.
BUCKETS = 32
_INDEX = "_buckets.json"


def _read_index(spark: SparkSession, path: str) -> dict | None:
    fs, index, jvm = _fs(spark, f"{path}/{_INDEX}")
    if not fs.exists(index):
        return None
    stream = fs.open(index)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _read_buckets(spark: SparkSession, target: str, index: dict, wanted) -> DataFrame:
    schema = T.StructType.fromJson(index["schema"])
    paths = [f"{target.rstrip('/')}/{_DATA}/{index['buckets'][b]}" for b in wanted if b in index["buckets"]]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def update_buckets(spark: SparkSession, target: str, new: DataFrame, keys: list[str],
                   merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                   tag: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Merge ``new`` into the table at ``target`` and return the new current table.

    ``merge(old, new)`` gets the current rows of the buckets that ``new`` falls
    into (None for a new table) and returns what these buckets hold from now
    on. It may only change rows whose ``keys`` stand in ``new``. Both tables have a
    column ``_bucket``; a result that keeps it must be dealt by it already, which saves
    another shuffle. Without rows
    in ``new`` an existing table stays as it is. ``buckets`` counts for a new
    table only.
    """
    path = current_version(spark, target)
    index = _read_index(spark, path) if path else None
    count = index["count"] if index else buckets
    bucket = F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")
    touched = sorted(r[0] for r in new.select(bucket.alias("b")).distinct().collect())
    if path and not touched:
        return read_published(spark, target)
    if path and index is None:  # a table published whole so far: all its rows move into buckets
        old, kept = read_published(spark, target), {}
    else:
        old = _read_buckets(spark, target, index, [str(b) for b in touched]) if index else None
        kept = {b: p for b, p in index["buckets"].items() if int(b) not in touched} if index else {}
    merged = merge(old if old is None else old.withColumn("_bucket", bucket), new.withColumn("_bucket", bucket))
    if "_bucket" not in merged.columns or old is None:
        merged = merged.withColumn("_bucket", bucket).repartition("_bucket")
    version, data_path = begin_version(target, tag)
    merged.write.partitionBy("_bucket").parquet(data_path)
    fs, folder, jvm = _fs(spark, data_path)
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    written = {n.split("=")[1]: f"{version}/{n}" for n in names if n.startswith("_bucket=")}
    out = fs.create(jvm.org.apache.hadoop.fs.Path(folder, _INDEX), False)
    try:
        out.write(bytearray(json.dumps({"count": count, "schema": merged.drop("_bucket").schema.jsonValue(),
                                        "buckets": kept | written}).encode()))
    finally:
        out.close()
    commit_version(spark, target, version)
    return read_published(spark, target)


def replace_table(df: DataFrame, target: str, name: str | None = None) -> DataFrame:
    """Publish ``df`` over whatever ``target`` held and return the table as read back.

    The target then holds exactly the new rows with the new schema; writing
    the same result twice gives the same table. With ``name``, the catalog view
    of that name shows the new rows from then on, to any reader of the catalog.
    """
    path = publish_table(df, target)
    if name:
        df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return read_published(df.sparkSession, target)
