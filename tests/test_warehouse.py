import re
from collections import Counter

import numpy as np
import pytest

from tallyard.errors import SourceNotFoundError
from tallyard.plans.reports.vendors import top_vendors
from tallyard.plans.warehouse.console import SqlConsole, adhoc_sql
from tallyard.plans.warehouse.quality import (
    approx_describe,
    preview_rows,
    schema_profile,
)
from tests.compare import fetch_sql_rows
from tests.tables import WORKED_EXAMPLE, write_source


def test_preview_returns_subset_of_source_rows(spark, messy_source, worked_source):
    preview_counts = Counter(map(tuple, preview_rows(spark, messy_source).collect()))
    assert preview_counts.total() == 10 and preview_counts <= Counter(
        fetch_sql_rows(messy_source, "FROM purchases")
    )
    assert preview_rows(spark, worked_source).count() == 5


@pytest.mark.parametrize("tables", ["messy_source", "medium_source"])
def test_approximate_quartiles_are_within_rank_error_bound(spark, request, tables):
    source = request.getfixturevalue(tables)
    for name, n, mean, std, min_value, *quartiles, max_value in approx_describe(
        spark, source
    ).collect():
        values = np.array(
            fetch_sql_rows(
                source, f"SELECT {name}::DOUBLE FROM purchases WHERE {name} IS NOT NULL"
            )
        )
        assert (n, min_value, max_value) == (values.size, values.min(), values.max())
        assert (mean, std) == pytest.approx((values.mean(), values.std(ddof=1)))
        for p, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < quartile).sum() <= (p + 0.001) * n + 1
            assert (values <= quartile).sum() >= (p - 0.001) * n - 1


def test_schema_profile_lists_existing_tables_and_logs_missing_tables(
    spark, tmp_path, caplog
):
    with pytest.raises(SourceNotFoundError):
        schema_profile(spark, tmp_path)
    for table in ("end_inventory", "notes"):
        spark.range(2).toDF("Count").write.parquet(str(tmp_path / f"{table}.parquet"))
    assert schema_profile(spark, tmp_path).collect() == [
        ("end_inventory", "count", 1, "bigint", 2, 2)
    ]
    assert "purchases, vendor_invoice, purchase_prices, begin_inventory" in caplog.text
    assert schema_profile(spark, tmp_path, all_tables=True).count() == 2


class TestConsole:
    STATEMENT = (
        "SELECT count(*) AS n FROM purchases JOIN purchase_prices USING (Description);"
    )

    def test_repeated_statement_returns_cached_result(self, spark, worked_source):
        console = SqlConsole(spark, worked_source, results_kept=1)
        first_df = console.run(self.STATEMENT)
        assert first_df.collect() == [(6,)] and console.run(self.STATEMENT) is first_df

        second_df = console.run("SELECT * FROM end_inventory")
        assert second_df.is_cached and not first_df.is_cached
        console.forget()
        assert not second_df.is_cached

    def test_caches_last_sixteen_results_and_reuses_them_until_refresh(
        self, spark, tmp_path
    ):
        source = write_source(tmp_path, **WORKED_EXAMPLE)
        statements = [f"SELECT max(quantity) + {n} FROM purchases" for n in range(20)]
        results = [adhoc_sql(spark, source, statement) for statement in statements]
        assert [result.storageLevel.useMemory for result in results] == [False] * 4 + [
            True
        ] * 16

        write_source(tmp_path, purchases=[{"quantity": 100}])
        assert adhoc_sql(spark, source, statements[-1]).collect() == [(25,)]
        assert adhoc_sql(spark, source, statements[-1], refresh=True).collect() == [
            (119,)
        ]

    def test_commands_and_large_results_are_not_cached(self, spark, worked_source):
        console = SqlConsole(spark, worked_source, most_rows_kept=4)
        assert console.run("SHOW TABLES") is not console.run("SHOW TABLES")
        large_df = console.run("SELECT * FROM purchases")
        small_df = console.run("SELECT * FROM begin_inventory")
        assert (large_df.count(), large_df.is_cached, small_df.is_cached) == (
            5,
            False,
            True,
        )
        console.forget()

    def test_results_are_isolated_per_source(self, spark, worked_source, empty_source):
        results = [
            adhoc_sql(spark, source, self.STATEMENT)
            for source in (worked_source, empty_source)
        ]
        assert [result.first()["n"] for result in results] == [6, 0]
