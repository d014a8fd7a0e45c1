"""Clean, enrich and split raw invoices for freight model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.numbers import ratio
from tallyard.functions.predicates import all_of, all_not_null
from tallyard.operators.cleaning import (
    DUPLICATE_COUNT,
    audit_cleaning,
    count_duplicates,
)
from tallyard.operators.profiling import describe, missing_values
from tallyard.operators.quantiles import quantiles
from tallyard.operators.sampling import (
    DEFAULT_SEED,
    DEFAULT_TEST_SHARE,
    ROW_ID,
    Split,
    hold_out,
    with_row_id,
)
from tallyard.sources import Source, load_table
from tallyard.sources.publish import publish
from tallyard.sources.scratch import materialize

FEATURES = ("quantity", "dollars")
TARGET = "freight"
MEASURES = (*FEATURES, TARGET)

# Each model's report includes a prediction for this order as a sanity check.
SAMPLE_ORDER = {"quantity": 500, "dollars": 12000}


def cleaning_rules() -> dict[str, Column]:
    """Return the validation rules an invoice must pass for freight modeling, in evaluation order."""
    return {
        "positive_freight": F.col(TARGET) > 0,
        "required_values": all_not_null(FEATURES),
    }


def clean_invoices(invoices_df: DataFrame) -> DataFrame:
    """Return deduplicated invoices with positive freight and a non-null quantity and dollar amount."""
    return invoices_df.filter(all_of(cleaning_rules().values())).distinct()


def split_invoices(
    invoices_df: DataFrame,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Materialize the clean invoices for reuse and apply the same train/test split as ``freight_prepare``."""
    clean_df = materialize(
        with_row_id(clean_invoices(invoices_df), invoices_df.columns), "clean-invoices"
    )
    return hold_out(clean_df, test_share, seed)


def freight_per_unit() -> Column:
    """Return freight per billed unit, or null if the quantity is 0."""
    return ratio(F.col(TARGET), F.col("quantity"))


class OrderSizes:
    """Buckets invoices into small, medium and large orders using exact quantity quartiles."""

    def __init__(self, invoices_df: DataFrame):
        self._invoices = invoices_df
        quartiles = quantiles(invoices_df, "quantity", (0.25, 0.75)).get(
            None, (None, None)
        )
        self._q25, self._q75 = (
            F.lit(quartile).cast("double") for quartile in quartiles
        )

    def label(self) -> Column:
        """Return 'low' for quantity <= q25, 'medium' for q25 < quantity <= q75, and 'high' for quantity > q75."""
        quantity = F.col("quantity")
        q25 = self._q25
        q75 = self._q75
        return (
            F.when(quantity <= q25, "low")
            .when(quantity <= q75, "medium")
            .when(quantity > q75, "high")
        )

    def bulk_discount(self) -> DataFrame:
        """Return one row with order counts by size and the mean freight per unit for quantity <= q25 and >= q75."""
        low_per_unit = F.avg(F.when(F.col("quantity") <= self._q25, freight_per_unit()))
        high_per_unit = F.avg(
            F.when(F.col("quantity") >= self._q75, freight_per_unit())
        )
        return self._invoices.agg(
            self._q25.alias("q25"),
            self._q75.alias("q75"),
            *(
                F.count_if(self.label() == size).alias(f"n_{size}")
                for size in ("low", "medium", "high")
            ),
            low_per_unit.alias("low_per_unit"),
            high_per_unit.alias("high_per_unit"),
            F.when(low_per_unit == 0, 0.0)
            .otherwise(100 * ratio(low_per_unit - high_per_unit, low_per_unit))
            .alias("discount_pct"),
        )


def freight_prepare(
    spark: SparkSession,
    source: Source,
    output: Source | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the clean invoices with freight per unit, order size and a ``split`` column ('train' or 'test').

    Reports written to ``output``: ``raw_statistics``, ``missing_values``, ``cleaning_audit`` and ``bulk_discount``.
    """
    invoices_df = load_table(spark, source, "vendor_invoice")
    deduped_df = materialize(
        with_row_id(count_duplicates(invoices_df), invoices_df.columns),
        "distinct-invoices",
    )
    clean_df = deduped_df.filter(all_of(cleaning_rules().values())).drop(
        DUPLICATE_COUNT
    )
    order_sizes = OrderSizes(clean_df)
    enriched_df = clean_df.withColumns(
        {"freight_per_unit": freight_per_unit(), "order_size": order_sizes.label()}
    )
    split = hold_out(enriched_df, test_share, seed)
    reports = {
        "raw_statistics": lambda: describe(invoices_df),
        "missing_values": missing_values(deduped_df.drop(DUPLICATE_COUNT, ROW_ID)),
        "cleaning_audit": audit_cleaning(deduped_df, cleaning_rules()),
        "bulk_discount": order_sizes.bulk_discount(),
    }
    publish(spark, output, reports)
    return split.rows.drop(ROW_ID)
