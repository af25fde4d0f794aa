"""Binary classification metrics computed from ``(target, prediction, probability)`` rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_first,
    row_number,
    try_divide,
)

from textmood.functions.numbers import equal_width_bin, percentage
from textmood.operators.frames import stack_rows

# The cells of the confusion matrix: short name, actual class, predicted class and caption.
CONFUSION_CELLS = (
    ("tn", 0, 0, "True Neg"),
    ("fp", 0, 1, "False Pos"),
    ("fn", 1, 0, "False Neg"),
    ("tp", 1, 1, "True Pos"),
)


def is_correct() -> Column:
    """Return whether a row's prediction equals its target."""
    return col("prediction") == col("target")


def count_outcomes(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count prediction outcomes per group as ``(*by, test_rows, tn, fp, fn, tp)``."""
    cells = [
        count_if((col("target") == actual) & (col("prediction") == predicted)).alias(
            name
        )
        for name, actual, predicted, _ in CONFUSION_CELLS
    ]
    return predictions.groupBy(*by).agg(count("target").alias("test_rows"), *cells)


def balanced_accuracy() -> Column:
    """Compute balanced accuracy (ROC AUC of hard predictions) from outcome counts; null if a class is absent."""
    tn, fp, fn, tp = (col(name) for name, *_ in CONFUSION_CELLS)
    return (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all four cells as ``(*by, actual, predicted, cell, n, pct)``, including those with a zero count."""
    cells = stack_rows(
        {"actual": actual, "predicted": predicted, "cell": caption, "n": col(name)}
        for name, actual, predicted, caption in CONFUSION_CELLS
    )
    stacked = count_outcomes(predictions, by).select(*by, "test_rows", cells)
    return stacked.withColumn("pct", percentage(col("n"), col("test_rows"), 2)).drop(
        "test_rows"
    )


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute support, precision, recall and F1 for both classes. A metric is null if its denominator is 0."""

    def build_class_metrics(
        label: int,
        true_positives: Column,
        false_negatives: Column,
        false_positives: Column,
    ) -> dict:
        support = true_positives + false_negatives
        predicted = true_positives + false_positives
        return {
            "label": label,
            "support": support,
            "predicted": predicted,
            "correct": true_positives,
            "precision": try_divide(true_positives, predicted),
            "recall": try_divide(true_positives, support),
            "f1": try_divide(2 * true_positives, predicted + support),
        }

    tn, fp, fn, tp = (col(name) for name, *_ in CONFUSION_CELLS)
    class_metrics = stack_rows(
        [build_class_metrics(0, tn, fp, fn), build_class_metrics(1, tp, fn, fp)]
    )
    return count_outcomes(predictions, by).select(*by, class_metrics)


def roc_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC curves for ``prediction`` and ``probability``, with the cumulative area at each point.

    Probabilities are rounded to six decimals and aggregated first, so a curve has at most a million
    points regardless of the row count (Fawcett, Pattern Recognition Letters 2006).
    """
    target = col("target")
    scores = {
        "prediction": col("prediction").cast("double"),
        "probability": F.round("probability", 6),
    }
    threshold_rows = []
    for curve, score in scores.items():
        threshold_rows.append(
            {"curve": curve, "threshold": None, "positives": 0, "negatives": 0}
        )
        threshold_rows.append(
            {
                "curve": curve,
                "threshold": score,
                "positives": target,
                "negatives": 1 - target,
            }
        )
    counts = (
        predictions.select(*by, stack_rows(threshold_rows))
        .groupBy(*by, "curve", "threshold")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )

    curve_window = Window.partitionBy(*by, "curve")
    cumulative_window = curve_window.orderBy(desc_nulls_first("threshold")).rowsBetween(
        Window.unboundedPreceding, 0
    )

    def divide_by_total(numerator: Column, count_col: str) -> Column:
        return try_divide(numerator, F.sum(count_col).over(curve_window))

    rates = counts.withColumns(
        {
            "point": row_number().over(cumulative_window) - 1,
            "fpr": divide_by_total(
                F.sum("negatives").over(cumulative_window), "negatives"
            ),
            "tpr": divide_by_total(
                F.sum("positives").over(cumulative_window), "positives"
            ),
            "width": divide_by_total(col("negatives"), "negatives"),
            "rise": divide_by_total(col("positives"), "positives"),
        }
    )
    area = F.sum(col("width") * (col("tpr") - col("rise") / 2)).over(cumulative_window)
    points = rates.select(
        *by, "curve", "point", "threshold", "fpr", "tpr", area.alias("area")
    )
    return points.dropna(subset=["area"])


def roc_auc(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the total area ``auc`` under each curve from :func:`roc_curve`."""
    return points.groupBy(*by, "curve").agg(F.max("area").alias("auc"))


def calibration(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Return the mean predicted probability and observed fraction of positives per non-empty probability bin."""
    return (
        predictions.groupBy(
            equal_width_bin(col("probability"), 0, 1, bins).alias("bin")
        )
        .agg(
            count("*").alias("n"),
            count_if(col("target") == 1).alias("positives"),
            avg("probability").alias("mean_probability"),
        )
        .withColumn("positive_share", col("positives") / col("n"))
    )
