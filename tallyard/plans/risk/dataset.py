"""Prepare training data for risk models by labelling, splitting and scaling the raw tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.predicates import all_not_null
from tallyard.operators.cleaning import DUPLICATE_COUNT, audit_cleaning
from tallyard.operators.frames import create_small_df
from tallyard.operators.profiling import missing_values
from tallyard.operators.sampling import (
    DEFAULT_SEED,
    DEFAULT_TEST_SHARE,
    ROW_ID,
    Split,
    hold_out,
    with_copy_ids,
    with_row_id,
)
from tallyard.operators.scaling import Scaling, balanced_weights
from tallyard.plans.risk.labels import (
    DERIVED_COLUMNS,
    LABEL,
    cleaning_rules,
    invoice_labels,
    label_matched,
    matched_invoices,
)
from tallyard.sources import Source, load_table
from tallyard.sources.publish import publish
from tallyard.sources.scratch import materialize

logger = logging.getLogger(__name__)

FEATURES = (
    "invoice_quantity",
    "freight",
    "days_po_to_invoice",
    "days_to_pay",
    "total_brands",
    "total_item_quantity",
)

# Target leakage: the label is derived from the last three features. A model trained on them mostly relearns the
# rules, so its metrics overstate how well risk can be predicted before an invoice is reconciled with its order.
ALL_FEATURES = (
    *FEATURES,
    "invoice_dollars",
    "total_item_dollars",
    "avg_receiving_delay",
)

IMBALANCE_THRESHOLD = 0.2


@dataclass(frozen=True)
class StudyDataset:
    """The full materialized reconciliation and an unstratified split of the rows with all nine features non-null."""

    reconciled: DataFrame
    split: Split


def materialize_labelled(labelled: DataFrame) -> DataFrame:
    """Add row IDs to labelled invoices and materialize them for reuse."""
    return materialize(_with_invoice_row_ids(labelled), "labelled-invoices")


def split_labelled(
    labelled: DataFrame,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Split labelled invoices into the same stratified train and test sets as ``invoice_prepare``."""
    return hold_out(materialize_labelled(labelled), test_share, seed, stratify=LABEL)


def split_reconciled(
    reconciled: DataFrame,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> StudyDataset:
    """Split the uncleaned reconciliation into train and test sets, treating duplicate invoices as separate rows."""
    materialized = materialize(with_copy_ids(reconciled), "reconciled-invoices")
    return StudyDataset(
        materialized.drop(ROW_ID),
        hold_out(materialized.filter(all_not_null(ALL_FEATURES)), test_share, seed),
    )


def report_class_balance(
    spark: SparkSession, class_sizes: Mapping[int, int]
) -> DataFrame:
    """Return the count and balanced class weight for each label. Log a warning if the classes are imbalanced."""
    imbalance = (
        min(class_sizes.values()) / max(class_sizes.values())
        if len(class_sizes) > 1
        else None
    )
    is_imbalanced = imbalance is not None and imbalance < IMBALANCE_THRESHOLD
    if is_imbalanced:
        logger.warning(
            "The labels are imbalanced: the rarer one has %.3f invoices per invoice of the other",
            imbalance,
        )
    weights = balanced_weights(class_sizes)
    return create_small_df(
        spark,
        [
            (label, size, weights[label], imbalance, is_imbalanced)
            for label, size in sorted(class_sizes.items())
        ],
        f"{LABEL} int, n bigint, class_weight double, imbalance_ratio double, imbalance_warning boolean",
    )


def invoice_prepare(
    spark: SparkSession,
    source: Source,
    output: Source | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return labelled invoices with a stratified ``split`` and features standardized using training set statistics.

    The fitted scaling is attached to the result and can be retrieved with ``Scaling.of(result)``. Reports written
    to ``output``: ``missing_values``, ``cleaning_audit``, ``class_balance``, ``split_label_counts`` and ``scaling``.
    """
    invoices = load_table(spark, source, "vendor_invoice")
    purchases = load_table(spark, source, "purchases")
    matched = materialize(
        _with_invoice_row_ids(matched_invoices(invoices, purchases)), "matched-invoices"
    )
    split = hold_out(label_matched(matched), test_share, seed, stratify=LABEL)
    scaling = Scaling.fit(split.train, FEATURES)
    reports = {
        "missing_values": missing_values(matched.drop(DUPLICATE_COUNT, ROW_ID)),
        "cleaning_audit": audit_cleaning(matched, cleaning_rules()),
        "class_balance": report_class_balance(spark, split.sizes),
        "split_label_counts": _count_labels(split),
        "scaling": scaling.to_frame(spark),
    }
    publish(spark, output, reports)
    return scaling.apply(split.rows).drop(ROW_ID)


def split_label_counts(
    spark: SparkSession,
    source: Source,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count normal and risky invoices in the train and test sets to verify that both preserve the class ratio."""
    return _count_labels(
        split_labelled(invoice_labels(spark, source), test_share, seed)
    )


def _count_labels(split: Split) -> DataFrame:
    counts = {
        (subset, label): n
        for subset, label, n in split.rows.groupBy("split", LABEL).count().collect()
    }
    rows = []
    for subset in ("train", "test"):
        sizes = [counts.get((subset, label), 0) for label in (0, 1)]
        for label, name in enumerate(("Normal", "Risky")):
            rows.append(
                (
                    subset,
                    label,
                    name,
                    sizes[label],
                    sizes[label] / sum(sizes) if any(sizes) else None,
                )
            )
    return create_small_df(
        split.rows.sparkSession,
        rows,
        f"split string, {LABEL} int, label string, n long, share double",
    )


def _with_invoice_row_ids(df: DataFrame) -> DataFrame:
    """Add row IDs derived only from invoice columns, so late-arriving purchase lines do not change them."""
    return with_row_id(df, set(df.columns) - {*DERIVED_COLUMNS, DUPLICATE_COUNT, LABEL})
