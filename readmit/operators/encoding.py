"""Fitted preprocessing for the network: impute, scale, one-hot encode.

Numeric features are filled with their exact median, then centred and divided
by the population standard deviation (1.0 for a constant column).
Categorical features are filled with their most frequent value (the smallest
in code-point order on a tie) and one-hot encoded over every category seen in
fitting, sorted by code point; a value not seen encodes as all zeros.

Fitting never brings rows or categories to the driver. The feature columns are
unpivoted to ``(feature, value)`` rows and counted by value. Medians and the slots
of the categories come from sorting these counts over the whole cluster, so no
task holds all values of a feature. What is collected is one row of statistics
per feature.

Applying the fit stays in the JVM: imputation and scaling are column
expressions, and each categorical value finds its slot by a join with the table
of slots, which is broadcast only while it is small. Two layouts are offered: a compact one
for the network (15 scaled numbers plus one global slot per categorical
feature, -1 for unseen) and the dense assembled vector.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readmit.operators.order import cut_ranges, number_within
from readmit.session import checkpoint_root

#: Bytes of categories up to which their slots are broadcast.
BROADCAST_BYTES = 32 << 20


def _stack(df: DataFrame, cols: list[str], value_type: str) -> DataFrame:
    """Unpivot ``cols`` to rows ``(feature, value)``."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast(value_type).alias("value"))
             for c in cols]
    return df.select(F.inline(F.array(*pairs)))


def fit_medians(df: DataFrame, cols: list[str], exact: bool = True,
                accuracy: int = 100_000) -> DataFrame:
    """``feature, median, n_missing`` per numeric column; NaN counts as missing.

    The exact median is the mean of the two middle values for an even count. Values are counted
    first; then only the range of values that holds the middle is looked into. ``exact=False``
    uses a quantile summary in a single pass instead (rank error at most ``1 / accuracy`` of the
    rows, the value returned being one that occurs).
    """
    stacked = _stack(df, cols, "double")
    value = F.when(~F.isnan("value"), F.col("value"))
    if not exact:
        return (stacked.groupBy("feature")
                .agg(F.percentile_approx(value, 0.5, accuracy).alias("median"),
                     F.count_if(value.isNull()).cast("bigint").alias("n_missing")))
    checkpoint_root(df.sparkSession)
    counts = stacked.groupBy("feature", value.alias("value")).agg(F.count("*").alias("n")).checkpoint()
    missing = counts.groupBy("feature").agg(F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_missing"))
    ranges, sums = cut_ranges(counts.where("value is not null"), "feature", "value", "n")
    totals = sums.groupBy("feature").agg(F.sum("_sum").alias("_all"))
    low, high = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)
    middle = sums.join(totals, "feature").where((F.col("_before") <= high) & (F.col("_before") + F.col("_sum") > low))
    holds = lambda rank: F.max(F.when((F.col("_before") <= rank) & (F.col("_before") + F.col("n") > rank), F.col("value")))
    medians = (number_within(ranges, middle, "feature", "value", "n").groupBy("feature")
               .agg((holds(low) * 0.5 + holds(high) * 0.5).alias("median")))
    return missing.join(medians, "feature", "left").select("feature", "median", "n_missing")


def fit_scaling(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """``feature, mean, scale`` per numeric column after median filling."""
    filled = [_filled(c, medians[c]) .alias(c) for c in medians]
    stacked = _stack(df.select(*filled), list(medians), "double")
    std = F.stddev_pop("value")
    return (stacked.groupBy("feature")
            .agg(F.avg("value").alias("mean"),
                 F.when(std == 0, F.lit(1.0)).otherwise(std).alias("scale")))


def fit_categories(df: DataFrame, cols: list[str]) -> DataFrame:
    """``feature, category, n`` per categorical column and value (NULL included)."""
    return (_stack(df, cols, "string").groupBy("feature", "value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .withColumnRenamed("value", "category"))


def fit_modes(counts: DataFrame) -> DataFrame:
    """``feature, mode``: the most frequent category of each feature, the smallest on a tie."""
    return (counts.filter(F.col("category").isNotNull()).groupBy("feature")
            .agg(F.min_by("category", F.struct((-F.col("n")).alias("n"),
                                               F.col("category"))).alias("mode")))


def category_slots(counts: DataFrame) -> DataFrame:
    """``feature, category, slot, n`` from the counts of :func:`fit_categories`.

    Missing values count towards the mode; slots number the categories of a
    feature from 1 in code-point order. The modes are one row per feature, so
    they are broadcast.
    """
    filled = (counts.join(F.broadcast(fit_modes(counts)), "feature")
              .groupBy("feature", F.coalesce("category", "mode").alias("category"))
              .agg(F.sum("n").cast("bigint").alias("n")))
    numbered = number_within(*cut_ranges(filled, "feature", "category"), "feature", "category")
    return numbered.select("feature", "category", (F.col("_before") + 1).cast("int").alias("slot"), "n")


def _filled(c: str, median: float | None) -> Column:
    v = F.col(c).cast("double")
    v = F.when(~F.isnan(v), v)
    return F.coalesce(v, F.lit(median if median is not None else 0.0).cast("double"))


def one_hot_block(idx: Column, width: int) -> Column:
    """``width`` doubles: 1.0 at position ``idx`` and 0.0 elsewhere; all 0.0 when
    ``idx`` is -1, as for a value not seen in fitting.

    A slice of one constant array, which holds 1.0 once between zeros: copying it is
    compiled code, while a function over the slots would be interpreted for each of them.
    """
    zeros = lambda n: F.array_repeat(F.lit(0.0), F.lit(n))
    return F.slice(F.concat(zeros(width - 1), F.array(F.lit(1.0)), zeros(width)), F.lit(width) - idx, F.lit(width))


@dataclass
class Preprocessor:
    """A fitted encoder: statistics of each feature, and the table of category slots.

    ``slots`` (``feature, category, slot, n``) stays on the cluster, whatever its size.
    """

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    n_missing_numeric: dict[str, int] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    n_missing_categorical: dict[str, int] = field(default_factory=dict)
    slot_counts: dict[str, int] = field(default_factory=dict)
    slots: DataFrame | None = None
    slot_bytes: int = 0

    # -- fitting ----------------------------------------------------------------

    @classmethod
    def fit(cls, df: DataFrame, numeric: list[str], categorical: list[str],
            exact_median: bool = True) -> "Preprocessor":
        checkpoint_root(df.sparkSession)
        p = cls(list(numeric), list(categorical))
        if numeric:
            for r in fit_medians(df, numeric, exact=exact_median).collect():
                p.medians[r["feature"]] = r["median"]
                p.n_missing_numeric[r["feature"]] = r["n_missing"]
            for r in fit_scaling(df, {c: p.medians.get(c) for c in numeric}).collect():
                p.means[r["feature"]] = r["mean"]
                p.scales[r["feature"]] = r["scale"]
        if categorical:
            counts = fit_categories(df, categorical).checkpoint()
            missing = F.sum(F.when(F.col("category").isNull(), F.col("n")).otherwise(0)).alias("n_missing")
            for r in counts.groupBy("feature").agg(missing).join(fit_modes(counts), "feature", "left").collect():
                p.modes[r["feature"]], p.n_missing_categorical[r["feature"]] = r["mode"], r["n_missing"]
            p._hold(category_slots(counts).checkpoint())
        return p

    def _hold(self, slots: DataFrame) -> None:
        sizes = slots.groupBy("feature").agg(F.count("*").alias("n"), F.sum(F.octet_length("category") + 32).alias("bytes")).collect()
        self.slots, self.slot_counts = slots, {r["feature"]: r["n"] for r in sizes}
        self.slot_bytes = sum(r["bytes"] for r in sizes)

    # -- shape ------------------------------------------------------------------

    @property
    def widths(self) -> list[int]:
        return [self.slot_counts.get(c, 0) for c in self.categorical]

    @property
    def offsets(self) -> list[int]:
        out, pos = [], len(self.numeric)
        for w in self.widths:
            out.append(pos)
            pos += w
        return out

    @property
    def dim(self) -> int:
        return len(self.numeric) + sum(self.widths)

    # -- applying ---------------------------------------------------------------

    def numeric_columns(self) -> list[Column]:
        return [((_filled(c, self.medians.get(c)) - F.lit(self.means.get(c) or 0.0))
                 / F.lit(self.scales.get(c) or 1.0)).alias(f"_num_{c}") for c in self.numeric]

    def _indexed(self, df: DataFrame) -> DataFrame:
        """``df`` with the slot of each categorical feature from 0 on (``_idx_``), NULL if not seen in fitting."""
        for c in self.categorical:
            own = self.slots.where(F.col("feature") == c).select(F.col("category").alias(f"_cat_{c}"), (F.col("slot") - 1).alias(f"_idx_{c}"))
            value = F.coalesce(F.col(c).cast("string"), F.lit(self.modes.get(c)))
            df = df.withColumn(f"_cat_{c}", value).join(F.broadcast(own) if self.slot_bytes <= BROADCAST_BYTES else own, f"_cat_{c}", "left")
        return df

    def compact(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus ``num`` (scaled numbers) and ``cat`` (global slots, -1 unseen)."""
        indexed = self._indexed(df.select(*keep, *self.numeric, *self.categorical))
        slots = []
        for c, off in zip(self.categorical, self.offsets):
            slots.append(F.coalesce(F.col(f"_idx_{c}") + F.lit(off), F.lit(-1)))
        return indexed.select(
            *keep,
            F.array(*self.numeric_columns()).cast("array<float>").alias("num"),
            F.array(*slots).cast("array<int>").alias("cat"),
        )

    def assemble(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus ``features``: numeric block then one-hot blocks, as doubles.

        Each one-hot block is built by :func:`one_hot_block`, a JVM array
        expression, so no row leaves the JVM.
        """
        indexed = self._indexed(df.select(*keep, *self.numeric, *self.categorical))
        blocks = [F.array(*self.numeric_columns()).cast("array<double>")]
        for c, width in zip(self.categorical, self.widths):
            if width == 0:
                blocks.append(F.array().cast("array<double>"))
                continue
            blocks.append(one_hot_block(F.coalesce(f"_idx_{c}", F.lit(-1)), width))
        return indexed.select(*keep, F.concat(*blocks).alias("features"))

    # -- persistence ------------------------------------------------------------

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Fitted state as ``kind, feature, category, slot, value, count`` rows; ``slot`` orders the features."""
        rows = []
        for i, c in enumerate(self.numeric):
            rows.append(("numeric", c, None, i, self.medians.get(c), self.n_missing_numeric.get(c)))
            rows.append(("mean", c, None, i, self.means.get(c), None))
            rows.append(("scale", c, None, i, self.scales.get(c), None))
        for i, c in enumerate(self.categorical):
            rows.append(("mode", c, self.modes.get(c), i, None, self.n_missing_categorical.get(c)))
        stats = spark.createDataFrame(rows, "kind string, feature string, category string, slot int, value double, count bigint")
        if self.slots is None:
            return stats
        return stats.unionByName(self.slots.select(F.lit("category").alias("kind"), "feature", "category", "slot",
                                                   F.lit(None).cast("double").alias("value"), F.col("n").alias("count")))

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Preprocessor":
        rows = sorted(df.where("kind != 'category'").collect(), key=lambda r: r["slot"])
        p = cls([r["feature"] for r in rows if r["kind"] == "numeric"], [r["feature"] for r in rows if r["kind"] == "mode"])
        for r in rows:
            f = r["feature"]
            if r["kind"] == "numeric":
                p.medians[f], p.n_missing_numeric[f] = r["value"], r["count"]
            elif r["kind"] == "mean":
                p.means[f] = r["value"]
            elif r["kind"] == "scale":
                p.scales[f] = r["value"]
            else:
                p.modes[f], p.n_missing_categorical[f] = r["category"], r["count"]
        if p.categorical:
            p._hold(df.where("kind = 'category'").select("feature", "category", "slot", F.col("count").alias("n")))
        return p
