"""Exact duplicates found by comparing lists of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit.llm.corpus import prepare, read_table

#: A chunk runs on to the first sentence or line end after 256 characters, and to 4,096 at most.
CHUNK = r"(?s).{256,4095}?[.!?\n]|.{1,4096}"


def exact_duplicates(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose texts are identical.

    A text is cut into chunks at places that its own content sets. Each chunk gets a short
    identifier, which is verified: all chunks that share it must share their SHA-256 too. Texts are
    equal when their ordered lists of identifiers are. Only these lists move between machines,
    never the texts. If an identifier is found to stand for two chunks, identifiers are widened by
    the digest. ``id_bits`` sets the length of the short identifiers.

    Returns a row per input row: ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``
    in rows, ``kept``, ``text_sha256``. A NULL text counts as empty. Rows that repeat both id and
    text are one document and carry the same result; rows with a NULL id are kept only where their
    group has no other id.
    """
    text = F.coalesce("text", F.lit(""))
    cut = docs.select(
        "doc_id", F.sha2(text, 256).alias("text_sha256"),
        F.transform(F.regexp_extract_all(text, F.lit(CHUNK), 0), lambda c: _identify(c, id_bits)).alias("chunks"),
    ).checkpoint()
    clash = (cut.select(F.explode("chunks").alias("c")).groupBy("c.id")
             .agg(*(f(f"c.{x}").alias(f"{n}_{x}") for x in ("a", "b") for n, f in (("low", F.min), ("high", F.max))))
             .where("low_a != high_a or low_b != high_b"))
    recipe = F.col("chunks") if not clash.isEmpty() else F.col("chunks.id")
    rows = cut.select("doc_id", "text_sha256", recipe.alias("recipe"), F.size("chunks").alias("n_chunks"))
    groups = (rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .withColumn("n_chunks", F.size("recipe")))
    # With n_chunks as a second key both sides are shuffled for the join alone, so that adaptive
    # execution can split a partition that a very large group of copies fills.
    return rows.join(groups, ["recipe", "n_chunks"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _identify(chunk: Column, id_bits: int) -> Column:
    digest = F.sha2(chunk, 256)
    part = lambda start: F.conv(F.substring(digest, start, 15), 16, 10).cast("bigint")
    return F.struct(F.shiftrightunsigned(F.xxhash64(chunk), 64 - id_bits).alias("id"),
                    part(1).alias("a"), part(16).alias("b"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents; of equal texts the largest ``doc_id`` is kept."""
    prepare(spark)
    return exact_duplicates(read_table(spark, folder, "documents"))
