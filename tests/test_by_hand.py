"""Check hand-computed results and column types on synthetic tables covering nulls, ties and threshold boundaries."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyard.errors import ModelNotFoundError
from tallyard.plans.forms import request_answer_text
from tallyard.plans.freight import analysis, quotes
from tallyard.plans.monitoring import model_drift
from tallyard.plans.reports import dashboard, margins, products, stock, vendors
from tallyard.plans.risk import dataset, labels, training
from tallyard.plans.risk.analysis import reconciliation_explore
from tallyard.plans.warehouse import quality
from tallyard.streaming.feeds import read_results
from tallyard.streaming.totals import track_monthly_freight
from tests.compare import assert_same_rows, read_output_tables
from tests.tables import write_source
from tests.test_streaming import StreamSource

TEXT = "string"
COUNT = "bigint"
REAL = "double"
PRICE = "decimal(18,2)"
TOTAL = "decimal(28,2)"
ORDERED = "2024-01-01"
BILLED = "2024-01-15"
PAID = "2024-03-14"
NOW = datetime(2024, 4, 1)

TABLES = {
    "purchases": [
        *[(1, None, "Acme", 1, "Gin", 10, 6, 60, ORDERED, "2024-01-11")] * 2,
        (1, None, "Acme", 2, "gin", 2.5, 12, 30, ORDERED, "2024-01-11"),
        (2, None, "Bolt", 1, "Gin", 10, None, -20, ORDERED, "2024-01-12"),
        (3, None, "Bolt", 3, "Rum", None, None, None, "N/A", None),
        (4, None, None, None, None, None, 12, 50, None, None),
        (None, None, "Cask", 4, "Ale", None, 1, None, None, None),
    ],
    # The clean invoices lie one dollar above or below freight = 1 + quantity / 2 + dollars / 10.
    "vendor_invoice": [
        *[(1, "Acme", 1, 10, 155, 20.5, ORDERED, BILLED, PAID)] * 2,
        (1, "Acme", 1, 20, 100, 20, ORDERED, BILLED, PAID),
        (2, "Bolt", 2, 10, 100, 17, ORDERED, "2024-02-29", PAID),
        (3, None, 9, 20, 155, 27.5, ORDERED, "2024-02-30", PAID),
        (4, "Cask", None, None, 0, 0, ORDERED, BILLED, None),
    ],
    "purchase_prices": [("Gin", 15), ("Gin", 18), ("Gin", 18), (None, 9)],
    # The inventory change per store ranges from -3 to 13 units and is null for one store.
    "begin_inventory": [(str(store), store, "Gin", 3) for store in range(17)]
    + [("x", None, "Gin", None)],
    "end_inventory": [(str(store), store) for store in range(17)] + [("x", 5)],
    "freight_requests": [
        (1, NOW, None, 100),
        (1, NOW, None, 100),
        (2, NOW, 5, None),
        (3, NOW, 2000, 10_000),
    ],
    "risk_requests": [
        (1, NOW, 10, 155, 20.5, 14, 59, 2, 24, 150, 10),
        (2, NOW, 20, 100, 20, 14, 59, 2, 24, 150, 10),
        (3, NOW, *[None] * 9),
    ],
}

MISMATCHES = {0: 3, 1: 3, 5: 2, 25: 2, 100: 1}
SLOW = {5: 3, 10: 1, 15: 0, 20: 0}
EXPECTED = {
    products.abc_product_value: (
        [TEXT, TOTAL],
        [("Gin", 100), (None, 50), ("gin", 30), ("Ale", None), ("Rum", None)],
    ),
    products.top_products: (
        [TEXT, COUNT, TOTAL],
        [
            ("Gin", 12, 100),
            ("gin", 12, 30),
            (None, 12, 50),
            ("Ale", 1, None),
            ("Rum", None, None),
        ],
    ),
    vendors.vendor_dependency: (
        [TEXT, COUNT, TOTAL],
        [("Acme", 2, 150), (None, 0, 50), ("Bolt", 2, -20), ("Cask", 1, None)],
    ),
    vendors.sole_source_exposure: (
        [TEXT, COUNT, COUNT, TOTAL, TOTAL, REAL],
        [
            ("Acme", 2, 1, 150, 30, 30 / 130),
            ("Bolt", 2, 1, -20, 0, 0.0),
            ("Cask", 1, 1, 0, 0, 0.0),
        ],
    ),
    vendors.vendor_scorecard: (
        [TEXT, TOTAL, COUNT, REAL, REAL, COUNT, COUNT],
        [
            ("Acme", 150, 2, 10.0, 6100 / 410, 2, 1),
            ("Bolt", -20, 2, 11.0, 17.0, 1, 1),
            ("Cask", None, 1, None, None, 0, 0),
            (None, 50, 0, None, 2750 / 155, 0, 0),
        ],
    ),
    margins.landed_cost_margin: (
        [TEXT, COUNT, TOTAL, REAL, REAL, PRICE, REAL],
        [
            ("Gin", 12, 120, 32.4, 12.7, 18, 5.3),
            ("gin", 12, 30, 8.1, 3.175, None, None),
            (None, 12, 50, 0.0, 50 / 12, None, None),
        ],
    ),
    dashboard.store_movement_summary: (
        [TEXT, *[COUNT] * 4],
        [("all", 18, 13, 3, 13), ("top15", 15, 13, 1, 13)],
    ),
    analysis.freight_overcharge: (
        [TEXT, COUNT, TOTAL, REAL, REAL, REAL],
        [
            ("Acme", 2, Decimal("40.5"), 42.5, -2.0, -200 / 42.5),
            ("Bolt", 1, 17, 16.0, 1.0, 6.25),
            (None, 1, Decimal("27.5"), 26.5, 1.0, 100 / 26.5),
        ],
    ),
    quotes.freight_unit_curve: (
        [COUNT, COUNT, PRICE, REAL, REAL],
        [
            (
                request_id,
                units,
                dollars,
                fixed_cost + units / 2,
                fixed_cost / units + 0.5,
            )
            for request_id, dollars, fixed_cost in [(1, 100, 11), (3, 10_000, 1001)]
            for units in range(10, 2001, 10)
        ],
    ),
    quotes.open_order_freight_forecast: (
        [COUNT, COUNT, TOTAL, REAL, REAL],
        [(3, None, None, None, None), (4, 12, 50, 12.0, 62.0)],
    ),
    labels.reconciliation_exceptions: (
        [COUNT, TEXT, COUNT, COUNT, TOTAL, TOTAL],
        [
            *(
                (1, reason, 3, 2, 150, 255)
                for reason in ("several_invoices", "dollar_mismatch")
            ),
            *(
                (2, reason, 1, 1, -20, 100)
                for reason in ("dollar_mismatch", "slow_receiving")
            ),
            (3, "no_invoice", 1, 0, 0, 0),
            (4, "no_invoice", 1, 0, 50, 0),
            (9, "no_lines", 0, 1, 0, 155),
        ],
    ),
    labels.risk_threshold_sweep: (
        ["int", "int", *[COUNT] * 4],
        [
            (gap, days, 3, n_mismatch, n_slow, max(n_mismatch, n_slow))
            for gap, n_mismatch in MISMATCHES.items()
            for days, n_slow in SLOW.items()
        ],
    ),
    quality.missing_report: (
        [TEXT, TEXT, COUNT, "decimal(5,2)"],
        [
            (flow, column, n_missing, 20 * n_missing)
            for flow, n_missing, columns in [
                ("freight", 0, "vendornumber dollars freight podate invoicedate"),
                ("freight", 1, "vendorname ponumber quantity paydate"),
                ("invoice", 0, "vendornumber invoice_dollars freight podate"),
                (
                    "invoice",
                    1,
                    "vendorname ponumber invoice_quantity invoicedate paydate days_po_to_invoice",
                ),
                (
                    "invoice",
                    2,
                    "days_to_pay total_brands total_item_quantity total_item_dollars avg_receiving_delay",
                ),
            ]
            for column in columns.split()
        ],
    ),
    dataset.split_label_counts: (
        [TEXT, "int", TEXT, COUNT, REAL],
        [("train", 0, "Normal", 1, 1 / 3), ("train", 1, "Risky", 2, 2 / 3)]
        + [("test", 0, "Normal", 0, None), ("test", 1, "Risky", 0, None)],
    ),
}
SORTED_REPORTS = (
    products.abc_product_value,
    products.top_products,
    vendors.vendor_dependency,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("by-hand"), **TABLES)


def assert_result(df, expected_types, expected_rows, ordered=False):
    assert [data_type for _, data_type in df.dtypes] == expected_types
    assert_same_rows(df.collect(), expected_rows, ordered)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows_and_types(spark, source, job):
    assert_result(job(spark, source), *EXPECTED[job], ordered=job in SORTED_REPORTS)


def test_reconciliation_thresholds_are_exclusive(spark, worked_source):
    exceptions = labels.reconciliation_exceptions(spark, worked_source).select(
        "ponumber", "reason"
    )
    assert sorted(exceptions.collect()) == [
        (2, "dollar_mismatch"),
        (3, "slow_receiving"),
        (5, "no_lines"),
    ]


def test_freight_unit_curve_spans_multiple_partitions(spark, small_source):
    assert (
        quotes.freight_unit_curve(spark, small_source)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )


def test_invoices_differing_only_in_pay_date_are_duplicates(spark, tmp_path):
    pay_dates = [
        ("2024-01-25", "2024-02-14", "N/A"),
        ("2024-01-12",),
        (None, None),
        ("pending", None),
        (None,),
    ]
    invoices = [(1, "Acme", n, 1, 10 * n or None, 2, ORDERED, BILLED) for n in range(5)]
    rows = [
        (*invoice, pay_date)
        for invoice, dates in zip(invoices, pay_dates)
        for pay_date in dates
    ]
    source = write_source(tmp_path, vendor_invoice=[*rows, {"paydate": PAID}])
    assert_result(
        quality.duplicate_invoices(spark, source).select(
            "ponumber", "n_rows", "n_pay_dates", "overpaid"
        ),
        [COUNT, COUNT, COUNT, TOTAL],
        [(0, 3, 2, 2), (2, 2, 0, 0), (3, 2, 0, 0)],
    )
    assert_result(
        vendors.vendor_payment_timing(spark, source),
        [TEXT, *[COUNT] * 4, TOTAL, TOTAL, COUNT, REAL, REAL, "int"],
        [
            ("Acme", 5, 2, 2, 1, 60, 30, 2, 3.5, 3.5, 10),
            (None, 1, 1, 0, 0, 0, 0, 0, None, None, None),
        ],
    )


def test_streaming_monthly_freight_totals(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    stream_source = StreamSource(spark, tmp_path / "arrivals")
    for start in (1, 0):
        stream_source.deliver("vendor_invoice", TABLES["vendor_invoice"][start::2])
    track_monthly_freight(
        stream_source.stream("vendor_invoice"), str(tmp_path / "job")
    ).awaitTermination()
    assert_result(
        read_results(spark, str(tmp_path / "job")),
        [TEXT, "date", COUNT, TOTAL, TOTAL, TOTAL],
        [
            ("Acme", date(2024, 1, 1), 3, 410, 61, Decimal("14.88")),
            ("Bolt", date(2024, 2, 1), 1, 100, 17, 17),
            ("Cask", date(2024, 1, 1), 1, 0, 0, None),
            (None, None, 1, 155, Decimal("27.5"), Decimal("17.74")),
        ],
    )


def test_surcharge_threshold_is_exclusive(spark, source):
    surcharges = analysis.freight_surcharges(spark, source, multiple=0.5).collect()
    expected = [(2, 16.0, 1.0, 6.25, 0.5), (9, 26.5, 1.0, 100 / 26.5, 0.5)]
    assert_same_rows([(row.ponumber, *row[9:]) for row in surcharges], expected)
    assert analysis.freight_surcharges(spark, source, multiple=1).isEmpty()


def test_stock_at_reorder_point_is_not_reordered(spark, worked_source):
    assert stock.reorder_plan(spark, worked_source, period_days=22).isEmpty()
    assert_result(
        stock.reorder_plan(spark, worked_source, period_days=21),
        [TEXT, COUNT, TEXT, COUNT, COUNT, REAL, COUNT, COUNT, TEXT, PRICE],
        [("1_A", 1, "Gin", 4, 16, 5.5, 5, 1, "Acme", 10)],
    )


def test_stock_without_cost_is_counted_but_not_valued(spark, worked_source):
    assert_result(
        stock.stock_valuation(spark, worked_source),
        [COUNT, COUNT, COUNT, REAL, REAL, COUNT, REAL],
        [(1, 2, 0, 200.0, 180.0, 0, 0.0), (2, 1, 1, 0.0, 0.0, 1, 0.0)],
    )


def test_idle_stock_only_covers_shortages_of_same_product(spark, tmp_path):
    # Each selling position sold ten units in ten days and has a five-day lead time, so its reorder point is five.
    selling = {
        "a": ("Gin", 0),
        "b": ("Gin", 3),
        "c": ("Gin", 5),
        "d": ("Rum", 4),
        "e": ("Ale", 0),
        "f": (None, 0),
    }
    positions = selling | {
        "g": ("Gin", 4),
        "h": ("Gin", 0),
        "i": ("Rum", 9),
        "j": ("ale", 9),
        "k": (None, 9),
    }
    delivery = {"quantity": 10, "podate": ORDERED, "receivingdate": "2024-01-06"}
    source_dir = write_source(
        tmp_path,
        purchases=[{"inventoryid": position, **delivery} for position in selling],
        begin_inventory=[
            (position, 1, product, units)
            for position, (product, units) in positions.items()
        ]
        * 2,
        end_inventory=[(position, units) for position, (_, units) in positions.items()],
    )
    assert_result(
        stock.stock_transfers(spark, source_dir, period_days=10),
        [TEXT, *[COUNT] * 6],
        [("Gin", 2, 7, 1, 4, 4, 3), ("Rum", 1, 1, 1, 9, 1, 0)],
    )


def test_price_variance_uses_lowest_price_per_brand_and_month(spark, tmp_path):
    lines = [
        ("Acme", 1, 10, 5, "2024-01-01"),
        *[("Bolt", 1, 12.5, 2, "2024-01-31")] * 2,
    ]
    lines += [
        ("Bolt", 1, 15, 2, "2024-02-01"),
        ("Bolt", 2, 20, 1, ORDERED),
        (None, 1, 10, 1, ORDERED),
    ]
    invalid = [
        (1, 0, 1, ORDERED),
        (1, 1, -1, ORDERED),
        (1, None, 1, ORDERED),
        (None, 1, 1, ORDERED),
        (1, 1, 1, "N/A"),
    ]
    lines += [("Cask", *line) for line in invalid]
    cols = ("vendorname", "brand", "purchaseprice", "quantity", "podate")
    assert_result(
        margins.purchase_price_variance(
            spark, write_source(tmp_path, purchases=[dict(zip(cols, x)) for x in lines])
        ),
        [TEXT, COUNT, TOTAL, TOTAL, REAL],
        [("Acme", 1, 50, 0, 0.0), ("Bolt", 4, 100, 10, 10.0), (None, 1, 10, 0, 0.0)],
    )


def test_insights_display_formats_panels(spark, source, empty_source):
    freight = [("1", None, "17.74%"), ("2", "Bolt", "17.00%"), ("3", "Acme", "14.88%")]
    freight += [
        ("highest", None, "17.74%"),
        ("median", None, "17.0%"),
        ("mean", None, "16.54%"),
    ]
    spend = [
        ("1", "Gin", "$0k"),
        ("2", "gin", "$0k"),
        ("3", None, "$0k"),
        ("4", "Ale", None),
        ("5", "Rum", None),
    ]
    stores = [(str(n), str(17 - n), f"{14 - n:+} units") for n in range(1, 16)] + [
        ("largest_gain", None, "+13 units")
    ]
    panels = {"freight": freight, "products": spend, "stores": stores}
    expected = [(panel, *item) for panel, items in panels.items() for item in items]
    assert_result(dashboard.insights_display(spark, source), [TEXT] * 4, expected)
    assert dashboard.insights_display(spark, empty_source).isEmpty()


def test_reconciliation_explore_builds_charts_from_raw_data(
    spark, source, empty_source, tmp_path
):
    bin_counts = {1: 1, 25: 1, 30: 3, 40: 1}
    nulls = [None] * 4
    assert_result(
        reconciliation_explore(spark, source, tmp_path),
        [TEXT, "int", COUNT, *[REAL] * 5, COUNT],
        [
            *(
                ("labels", label, n, None, None, *nulls)
                for label, n in [(0, 4), (1, 2)]
            ),
            *(
                (
                    "freight",
                    n,
                    bin_counts.get(n, 0),
                    0.6875 * (n - 1),
                    0.6875 * n,
                    *nulls,
                )
                for n in range(1, 41)
            ),
            ("scatter", 1, 6, 0.0, 155.0, *nulls),
            ("delay", 0, 2, *[10.0] * 5, 0),
            ("delay", 1, 2, 10.0, 11.0, 10.25, 10.5, 10.75, 0),
        ],
    )
    assert len(read_output_tables(tmp_path)["freight_scatter"]) == 6
    assert reconciliation_explore(spark, empty_source).isEmpty()


@pytest.fixture(scope="module")
def models(spark, source, tmp_path_factory):
    freight_dir, risk_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("freight", "risk")
    )
    analysis.freight_linear(spark, source, freight_dir)
    training.risk_tree(spark, source, risk_dir)
    return freight_dir, risk_dir


class TestSavedModels:
    def test_model_drift_reports_monthly_errors(self, spark, source, models):
        january = date(2024, 1, 1)
        february = date(2024, 2, 1)
        nulls = [None] * 5
        assert_result(
            model_drift(spark, source, *models),
            [TEXT, "date", COUNT, *[REAL] * 5, *[COUNT] * 3, *[REAL] * 3],
            [
                (
                    "freight",
                    january,
                    2,
                    -1.0,
                    -15.0,
                    1.0,
                    1.0,
                    50 / 20.5 + 50 / 20,
                    *nulls,
                    1.0,
                ),
                ("freight", february, 1, 1.0, None, 1.0, 1.0, 100 / 17, *nulls, 1.0),
                ("freight", None, 1, 1.0, None, 1.0, 1.0, 100 / 27.5, *nulls, 1.0),
                ("risk", january, 2, *nulls, 1, 0, 0, 0.0, 1.0, None),
                ("risk", february, 1, *nulls, 1, 0, 0, 0.0, 1.0, None),
            ],
        )

    def test_request_answer_text_formats_predictions(self, spark, source, models):
        assert_result(
            request_answer_text(spark, source, *models),
            [TEXT, COUNT, *[TEXT] * 5],
            [
                ("freight", 3, "$2,001.00", "20.01%", "$1.0005", None, None),
                ("risk", 1, None, None, None, "NORMAL INVOICE", "0.0%"),
                ("risk", 2, None, None, None, "RISKY INVOICE", "100.0%"),
                *(
                    (*request, *[None] * 5)
                    for request in [("freight", 1), ("freight", 2), ("risk", 3)]
                ),
            ],
        )

    @pytest.mark.parametrize("job", [model_drift, request_answer_text])
    def test_raises_on_missing_model_but_accepts_empty_tables(
        self, spark, source, empty_source, tmp_path, job
    ):
        with pytest.raises(ModelNotFoundError):
            job(spark, source, str(tmp_path))
        assert job(spark, empty_source).isEmpty()
