"""ROC and precision-recall curves with one point per distinct score, without downsampling."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.numbers import ratio
from tallyard.operators.ranking import running_totals


@dataclass(frozen=True)
class ThresholdSweep:
    """True and false positive counts using each distinct score as the classification threshold.

    ``steps`` holds the class counts at the threshold (``positives``, ``negatives``) and at or above it
    (``tp``, ``fp``). The previous point is derived by subtraction, so computing AUC needs no global window.
    """

    steps: DataFrame
    n_positive: int
    n_negative: int

    @classmethod
    def of(
        cls, scored_df: DataFrame, label_col: str, score_col: str
    ) -> "ThresholdSweep":
        counts_df = (
            scored_df.filter(F.col(score_col).isNotNull())
            .groupBy(F.col(score_col).alias("threshold"))
            .agg(
                F.count_if(F.col(label_col) == 1).alias("positives"),
                F.count_if(F.col(label_col) == 0).alias("negatives"),
            )
        )
        cumulative = running_totals(
            counts_df, F.desc("threshold"), {"tp": "positives", "fp": "negatives"}
        )
        return cls(cumulative.rows, cumulative.totals["tp"], cumulative.totals["fp"])

    def areas(self) -> DataFrame:
        """Return one row with trapezoidal ``roc_auc`` and ``pr_auc``, each null if a required class is absent."""
        tp, fp, positives, negatives = map(
            F.col, ("tp", "fp", "positives", "negatives")
        )
        mean_precision = (
            _precision(tp, fp) + _precision(tp - positives, fp - negatives)
        ) / 2
        return self.steps.agg(
            self._true_rate(
                self._false_rate(F.sum(negatives * (tp - positives / 2)))
            ).alias("roc_auc"),
            self._true_rate(F.sum(positives * mean_precision)).alias("pr_auc"),
        )

    def roc_curve(self) -> DataFrame:
        """Return the ROC curve, including a starting point with a null threshold; ``auc`` is on every row."""
        return self._points().select(
            "threshold",
            "tp",
            "fp",
            self._true_rate(F.col("tp")).alias("tpr"),
            self._false_rate(F.col("fp")).alias("fpr"),
            self.areas().select("roc_auc").scalar().alias("auc"),
        )

    def precision_recall_curve(self) -> DataFrame:
        """Return the precision-recall curve, starting at precision 1 and recall 0; ``auc`` is on every row."""
        return self._points().select(
            "threshold",
            _precision(F.col("tp"), F.col("fp")).alias("precision_score"),
            self._true_rate(F.col("tp")).alias("recall_score"),
            self.areas().select("pr_auc").scalar().alias("auc"),
        )

    def _points(self) -> DataFrame:
        origin_df = self.steps.sparkSession.range(1, numPartitions=1).select(
            F.lit(None), F.lit(0), F.lit(0)
        )
        return self.steps.select("threshold", "tp", "fp").union(origin_df)

    def _true_rate(self, count: Column) -> Column:
        return ratio(count, F.lit(self.n_positive))

    def _false_rate(self, count: Column) -> Column:
        return ratio(count, F.lit(self.n_negative))


def _precision(tp: Column, fp: Column) -> Column:
    """Return precision, or 1 if there are no predicted positives."""
    return F.coalesce(ratio(tp, tp + fp), F.lit(1.0))
