"""Exploratory analysis comparing risky and normal invoices."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.profiling import box_statistics, histogram, value_counts
from tallyard.operators.sampling import (
    DEFAULT_SEED,
    ROW_ID,
    sample_exactly,
    with_row_id,
)
from tallyard.operators.statistics import correlations, welch_tests
from tallyard.plans.risk.dataset import ALL_FEATURES, FEATURES, report_class_balance
from tallyard.plans.risk.labels import (
    DERIVED_COLUMNS,
    INVOICE_COLUMN_RENAMES,
    LABEL,
    invoice_labels,
    invoice_reconciliation,
)
from tallyard.sources import Source
from tallyard.sources.publish import Report, publish
from tallyard.sources.schemas import INVOICE_DATES
from tallyard.sources.scratch import materialize


def class_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return normal and risky invoice counts with balanced class weights, and warn on class imbalance."""
    return report_class_balance(
        spark, dict(invoice_labels(spark, source).groupBy(LABEL).count().collect())
    )


def risk_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations among the six risk features and the label."""
    return correlations(invoice_labels(spark, source), [*FEATURES, LABEL]).drop("n")


def reconciliation_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate all nine features and the label in the uncleaned reconciliation to detect target leakage."""
    return correlations(invoice_reconciliation(spark, source), [*ALL_FEATURES, LABEL])


def freight_histogram(spark: SparkSession, source: Source, bins: int = 40) -> DataFrame:
    """Compute a histogram of freight costs for the labelled invoices."""
    return histogram(
        materialize(invoice_labels(spark, source).select("freight"), "freight"),
        "freight",
        bins,
    )


def delay_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics of receiving delay for normal and risky invoices."""
    delays = materialize(
        invoice_labels(spark, source).select(LABEL, "avg_receiving_delay"), "delays"
    )
    return box_statistics(delays, "avg_receiving_delay", LABEL)


def reconciliation_explore(
    spark: SparkSession, source: Source, output: Source | None = None
) -> DataFrame:
    """Write four chart datasets for the uncleaned reconciliation to ``output`` and return a combined summary.

    The datasets are ``label_counts``, ``freight_histogram``, ``freight_scatter`` (unsampled) and ``delay_box_stats``.
    """
    chart_df = invoice_reconciliation(spark, source).select(
        LABEL, "invoice_dollars", "freight", "avg_receiving_delay"
    )
    charts = build_exploration_charts(materialize(chart_df, "reconciled-figures"))
    published = publish(spark, output, charts)
    label_counts, freight_bins, scatter_points, box_stats = (
        published.read(spark, name) for name in charts
    )
    bounds = F.min("invoice_dollars").cast("double").alias("lo"), F.max(
        "invoice_dollars"
    ).cast("double").alias("hi")
    summaries = {
        "labels": label_counts.withColumnRenamed(LABEL, "position"),
        "freight": freight_bins.withColumnRenamed("bin", "position"),
        "scatter": scatter_points.agg(
            F.lit(1).alias("position"), F.count("*").alias("n"), *bounds
        ).filter("n > 0"),
        "delay": box_stats.withColumnsRenamed(
            {LABEL: "position", "whisker_low": "lo", "whisker_high": "hi"}
        ),
    }
    tagged_summaries = (
        df.select(F.lit(chart).alias("chart"), "*") for chart, df in summaries.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_summaries
    )


def build_exploration_charts(reconciled: DataFrame) -> dict[str, Report]:
    return {
        "label_counts": value_counts(reconciled, LABEL),
        "freight_histogram": lambda: histogram(reconciled, "freight", bins=40),
        "freight_scatter": reconciled.select(
            "invoice_dollars", "freight", LABEL
        ).dropna(),
        "delay_box_stats": lambda: box_statistics(
            reconciled, "avg_receiving_delay", LABEL
        ),
    }


def welch_ttest(spark: SparkSession, source: Source) -> DataFrame:
    """Run Welch's t-test on each of the six risk features, comparing the means of risky and normal invoices."""
    return welch_tests(invoice_labels(spark, source), FEATURES, LABEL).drop(
        "n_flagged", "n_normal"
    )


def significant_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the features, out of all nine, whose means differ significantly by label in the uncleaned reconciliation."""
    return filter_significant(
        welch_tests(invoice_reconciliation(spark, source), ALL_FEATURES, LABEL)
    )


def filter_significant(test_results: DataFrame) -> DataFrame:
    return test_results.filter("significant").drop("t_stat", "significant")


def scatter_sample(
    spark: SparkSession, source: Source, size: int = 2000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample invoices uniformly within each label for scatter plots of freight against quantity and value."""
    invoices = (
        invoice_labels(spark, source)
        .drop(*DERIVED_COLUMNS)
        .withColumnsRenamed(
            {renamed: original for original, renamed in INVOICE_COLUMN_RENAMES.items()}
        )
        # Only one date format is valid, so casting back to string restores the source value.
        .withColumns({column: F.col(column).cast("string") for column in INVOICE_DATES})
        .filter(F.col("dollars").isNotNull())
    )
    materialized = materialize(
        with_row_id(invoices, invoices.columns), "labelled-invoices"
    )
    return sample_exactly(materialized, size, seed, stratify=LABEL).drop(ROW_ID)
