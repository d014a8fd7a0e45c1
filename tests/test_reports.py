import random
from decimal import Decimal

import pytest

from tallyard.errors import SourceNotFoundError
from tallyard.plans.reports import (
    dashboard,
    inventory,
    margins,
    pack,
    plain_sql,
    products,
    vendors,
)
from tallyard.sources import CatalogDatabase
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    read_output_tables,
)
from tests.plan_checks import get_physical_plan, get_shuffle_partitionings
from tests.tables import write_source


@pytest.mark.parametrize(
    "job, column, expected",
    [
        (vendors.top_vendors, "total_purchase_value", [("Acme", 140), ("Bolt", 65)]),
        (
            vendors.vendor_freight_ratio,
            "freight_percentage",
            [("Acme", Decimal("2.05")), ("Bolt", 2), ("Zero", None)],
        ),
        (
            dashboard.freight_outlier_vendors,
            "above_median",
            [("Acme", True), ("Bolt", False)],
        ),
        (inventory.inventory_change_by_store, "inventory_change", [(2, 5), (1, -4)]),
        (
            inventory.inventory_turnover,
            "inventory_used",
            [("Gin", 6), ("Rum", -2), ("Rye", -5)],
        ),
        (
            inventory.estimated_sales,
            "estimated_sales",
            [("Gin", 22), ("Rum", 1), ("Rye", None)],
        ),
        (
            inventory.product_stock_flow,
            "estimated_sales",
            [("Gin", 16), ("Rum", 3), ("Rye", -5)],
        ),
        (products.pareto_rank, "product_rank", [("Gin", 1), ("Rum", 1), ("Ale", 3)]),
        (
            margins.price_margin,
            "potential_profit",
            [("Gin", 8), ("Gin", 5), ("Rum", 1)] * 2,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reports_match_worked_example(spark, worked_source, job, column, expected):
    report_df = job(spark, worked_source)
    assert_same_rows(report_df.select(report_df.columns[0], column).collect(), expected)


def test_abc_class_thresholds_are_inclusive(spark, tmp_path):
    lines = [
        {"description": name, "dollars": value}
        for name, value in zip("abcd", ["0.80", "0.15", "0.05", "-9"])
    ]
    classes_df = products.abc_classes(spark, write_source(tmp_path, purchases=lines))
    assert sorted(classes_df.select("description", "abc_class").collect()) == [
        ("a", "A"),
        ("b", "B"),
        ("c", "C"),
    ]


@pytest.mark.parametrize(
    "null_costs, null_prices",
    [(0, 0), (1, 0.1), (0.1, 1), (0.97, 0.9), (0.9, 0.97), (1, 1)],
)
def test_price_margin_null_ordering_matches_unpruned_join(
    spark, tmp_path, null_costs, null_prices
):
    rng = random.Random(1)

    def make_rows(column, null_fraction):
        names = [*rng.choices("ab", k=40), *"cdefghijklmnop", None]
        amounts = [
            None if rng.random() < null_fraction else rng.randint(1, 30) for _ in names
        ]
        return [
            {"description": name, column: amount}
            for name, amount in zip(names, amounts)
        ]

    source = write_source(
        tmp_path,
        purchases=make_rows("purchaseprice", null_costs),
        purchase_prices=make_rows("price", null_prices),
    )
    assert_matches_sql(
        margins.price_margin(spark, source),
        source,
        plain_sql.PRICE_MARGIN,
        ordered=True,
    )
    distinct_sql = plain_sql.PRICE_MARGIN.replace("SELECT", "SELECT DISTINCT")
    assert_matches_sql(
        margins.price_margin(spark, source, distinct=True),
        source,
        distinct_sql,
        ordered=True,
    )


def test_price_margin_limits_rows_per_product_before_shuffle(
    spark, as_if_large, small_source
):
    plan = get_physical_plan(margins.price_margin(spark, small_source))
    assert (
        plan.count("row_number(), 10, Partial") == 2
        and plan.count("BroadcastHashJoin") == 2
    )


def test_price_margin_supports_large_limit(spark, messy_source):
    large_limit_sql = plain_sql.PRICE_MARGIN.replace("LIMIT 10", "LIMIT 60000")
    assert_matches_sql(
        margins.price_margin(spark, messy_source, 60_000),
        messy_source,
        large_limit_sql,
        ordered=True,
    )


def test_frequent_products_reuses_exchange_and_avoids_python_udfs(spark, small_source):
    report_df = products.approx_frequent_products(spark, small_source)
    report_df.collect()
    assert "ReusedExchange" in get_physical_plan(
        report_df
    ) and "InArrow" not in get_physical_plan(report_df)


def test_top_vendors_prunes_columns_and_avoids_global_sort(spark, small_source):
    report_df = vendors.top_vendors(spark, small_source)
    assert get_shuffle_partitionings(report_df) == ["hashpartitioning(vendorname)"]
    assert (
        "struct<vendorname:string,quantity:bigint,dollars:decimal(18,2)>"
        in get_physical_plan(report_df)
    )


def test_sole_source_exposure_scans_purchases_once(spark, small_source):
    report_df = vendors.sole_source_exposure(spark, small_source)
    report_df.collect()
    assert "ReusedExchange" in get_physical_plan(report_df)


@pytest.mark.parametrize("tables", ["messy_source", "medium_source", "empty_source"])
def test_estimates_match_exact_counts_within_tolerance(spark, request, tables):
    source = request.getfixturevalue(tables)
    exact_counts_sql = """
        SELECT vendorname, sum(dollars), count(DISTINCT description), count(DISTINCT ponumber) FROM purchases GROUP BY 1
    """
    assert_same_rows(
        vendors.approx_vendor_dependency(spark, source).collect(),
        fetch_sql_rows(source, exact_counts_sql),
    )

    units_purchased_sql = """
        SELECT description, sum(quantity) FROM purchases WHERE quantity > 0 AND description IS NOT NULL GROUP BY 1
    """
    units = dict(fetch_sql_rows(source, units_purchased_sql))
    total = sum(units.values())
    report_rows = products.approx_frequent_products(spark, source).collect()
    assert {name for name in units if units[name] >= 0.002 * total} <= {
        row["description"] for row in report_rows
    }
    for name, estimate, reported_total in report_rows:
        assert reported_total == total and units[name] >= 0.001 * total
        assert abs(estimate - units[name]) <= 0.0005 * total


def test_insights_refresh_overwrites_panels_and_summaries(
    spark, messy_source, worked_source, tmp_path
):
    for source in (messy_source, worked_source):
        dashboard.insights_refresh(spark, source, tmp_path)
    tables = read_output_tables(tmp_path)
    assert [
        len(tables[f"{name}_panel"])
        for name in ("vendors", "products", "freight", "stores")
    ] == [2, 3, 2, 2]
    assert tables["freight_summary"].values.tolist() == [
        [2.025, 2.025, Decimal("2.05"), "Acme", 1]
    ]
    assert tables["stores_summary"].values.tolist() == [["top15", 2, 1, 1, 5]]


def test_report_pack_creates_database_and_overwrites_tables(
    spark, messy_source, worked_source, tmp_path
):
    with pytest.raises(SourceNotFoundError):
        pack.report_pack(spark, tmp_path, "weekly")
    assert not spark.catalog.databaseExists("weekly")
    pack.report_pack(spark, messy_source, "weekly")
    assert_matches_sql(
        pack.report_pack(spark, worked_source, "weekly"),
        worked_source,
        plain_sql.REPORT_TOTALS,
    )
    assert len(CatalogDatabase("weekly").tables(spark)) == 10
    for job in (vendors.vendor_dependency, products.top_products, products.pareto_rank):
        published_df = spark.table(f"weekly.{job.__name__}")
        standalone_df = job(spark, worked_source)
        assert published_df.dtypes == standalone_df.dtypes
        assert_same_rows(published_df.collect(), standalone_df.collect())
