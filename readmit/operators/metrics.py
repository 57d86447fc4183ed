"""Binary classification metrics from actual and predicted classes.

Two conventions exist side by side. Reports rounded to a few places give
NULL when a denominator is 0; model evaluation keeps full precision and
gives 0.0 instead. F1 is ``2tp / (2tp + fp + fn)``.

All counts come from one aggregate of conditional counts, so any scored table
of any size reduces to one row before anything is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column, zero_division, digits: int | None) -> Column:
    value = num.cast("double") / den
    if digits is not None:
        value = F.round(value, digits)
    fallback = F.lit(None).cast("double") if zero_division is None \
        else F.lit(float(zero_division))
    return F.when(den > 0, value).otherwise(fallback)


def confusion_counts(df: DataFrame, actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """One row ``tp, tn, fp, fn``; rows whose classes are not 0 or 1 count nowhere."""
    a, p = F.col(actual), F.col(predicted)
    return df.agg(
        F.count_if((a == 1) & (p == 1)).cast("bigint").alias("tp"),
        F.count_if((a == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((a == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((a == 1) & (p == 0)).cast("bigint").alias("fn"),
    )


def scores_from_counts(counts: DataFrame, zero_division=None,
                       digits: int | None = None, extended: bool = False) -> DataFrame:
    """Add precision, recall and F1 (and specificity, balanced accuracy) to counts.

    ``counts`` holds ``tp, tn, fp, fn`` and possibly other columns, all kept.

    ``extended`` adds specificity and balanced accuracy. Balanced accuracy is
    the mean recall over the classes present; NULL when there are no rows.
    """
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    cols = [
        _ratio(tp, tp + fp, zero_division, digits).alias("precision"),
        _ratio(tp, tp + fn, zero_division, digits).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn, zero_division, digits).alias("f1"),
    ]
    if extended:
        pos, neg = tp + fn, tn + fp
        recall1 = tp.cast("double") / pos
        recall0 = tn.cast("double") / neg
        balanced = (F.when((pos > 0) & (neg > 0), (recall1 + recall0) / 2)
                     .when(pos > 0, recall1)
                     .when(neg > 0, recall0))
        cols += [_ratio(tn, tn + fp, zero_division, digits).alias("specificity"),
                 balanced.alias("balanced_accuracy")]
    return counts.select("*", *cols)


def binary_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                   zero_division=None, digits: int | None = None,
                   extended: bool = False) -> DataFrame:
    """Counts and scores of one scored table, as one row."""
    return scores_from_counts(confusion_counts(df, actual, predicted),
                              zero_division, digits, extended)


def confusion_long(df: DataFrame, actual: str = "actual",
                   predicted: str = "predicted") -> DataFrame:
    """``actual, predicted, n`` for each pair that occurs, sorted."""
    return (df.groupBy(actual, predicted).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
              .orderBy(actual, predicted))


def confusion_matrix(df: DataFrame, actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """Always two rows (actual 0 and 1) with ``pred_0`` and ``pred_1`` counts."""
    counts = confusion_counts(df, actual, predicted)
    return counts.select(F.inline(F.array(
        F.struct(F.lit(0).cast("bigint").alias("actual"), F.col("tn").alias("pred_0"),
                 F.col("fp").alias("pred_1")),
        F.struct(F.lit(1).cast("bigint").alias("actual"), F.col("fn").alias("pred_0"),
                 F.col("tp").alias("pred_1")),
    )))


def threshold_predict(score: str | Column, threshold: float = 0.5) -> Column:
    """Class 1 when the score reaches the threshold (inclusive), else 0."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
