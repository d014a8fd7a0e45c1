import pytest
from pyspark.sql import functions as F

from tallyard.plans.risk.order_summary import OrderSummary, po_rollup_merge
from tallyard.plans.risk.orders import order_totals
from tallyard.plans.risk.plain_sql import ORDER_TOTALS
from tallyard.sources import load_table
from tallyard.sources.versions import VersionedFolder
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import WORKED_EXAMPLE, write_source


@pytest.fixture
def batches(spark, messy_source):
    """Split purchase lines into three batches; most orders and many of their brands span multiple batches."""
    purchases_df = load_table(spark, messy_source, "purchases")
    return {
        f"batch {n}": purchases_df.filter(F.pmod(F.hash("*"), F.lit(3)) == n)
        for n in range(3)
    }


def test_incremental_merge_matches_full_aggregation_and_is_idempotent(
    spark, batches, tmp_path
):
    cumulative_df = None
    for name, batch_df in reversed(batches.items()):
        assert OrderSummary(spark, tmp_path).merge({name: batch_df}) == [name]
        assert (
            OrderSummary(spark, tmp_path).merge({name: batch_df.repartition(2)}) == []
        )
        cumulative_df = (
            batch_df if cumulative_df is None else cumulative_df.union(batch_df)
        )
        assert_same_rows(
            OrderSummary(spark, tmp_path).read().collect(),
            order_totals(cumulative_df).collect(),
        )


def test_corrected_batch_replaces_previous_version(spark, batches, tmp_path):
    summary, (unchanged_df, original_df, _) = (
        OrderSummary(spark, tmp_path),
        batches.values(),
    )
    summary.merge({"kept": unchanged_df, "changing": original_df})
    for batch_df in (
        original_df.filter("ponumber BETWEEN 40 AND 60"),
        original_df.limit(0),
        original_df,
    ):
        assert summary.merge({"changing": batch_df}) == ["changing"]
        assert_same_rows(
            summary.read().collect(),
            order_totals(unchanged_df.union(batch_df)).collect(),
        )


@pytest.mark.parametrize("n_commits", [1, 3, 4])
def test_interrupted_merge_completes_on_retry(
    spark, batches, messy_source, tmp_path, monkeypatch, n_commits
):
    summary = OrderSummary(spark, tmp_path)
    commit = VersionedFolder.commit
    allowed_commits = iter(range(n_commits))

    def fail_after_n_commits(folder, manifest):
        if next(allowed_commits, None) is None:
            raise ConnectionError
        commit(folder, manifest)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionedFolder, "commit", fail_after_n_commits)
        summary.merge(batches)
    resumed_summary = OrderSummary(spark, tmp_path)
    resumed_summary.merge(batches)
    assert_matches_sql(resumed_summary.read(), messy_source, ORDER_TOTALS)


def test_late_arriving_lines_and_backfilled_dates_require_full_refresh(
    spark, worked_source, tmp_path
):
    po_rollup_merge(spark, worked_source, tmp_path / "summary")
    *dated, undated = WORKED_EXAMPLE["purchases"]
    source = write_source(
        tmp_path / "later", purchases=[*dated, dated[0], (*undated[:-1], "2024-02-01")]
    )
    with pytest.raises(ValueError, match="other lines for month=2024-01"):
        po_rollup_merge(spark, source, tmp_path / "summary")
    assert_matches_sql(
        OrderSummary(spark, tmp_path / "summary").read(), worked_source, ORDER_TOTALS
    )
    assert_matches_sql(
        po_rollup_merge(spark, source, tmp_path / "summary", full_refresh=True),
        source,
        ORDER_TOTALS,
    )


@pytest.mark.parametrize(
    "months", [("01", "02", "01"), ("02", "01", "01")], ids="-".join
)
def test_merge_preserves_months_missing_from_source(spark, tmp_path, months):
    receipts_by_month = {
        "01": [(1, 10, 6, 60, "11"), (2, 10, 1, 5, "03")],
        "02": [(1, 20, 2, 40, "01"), (3, 10, 4, 8, "02")],
    }
    for run, month in enumerate(months):
        lines = [
            (
                po_number,
                None,
                None,
                brand,
                None,
                None,
                quantity,
                dollars,
                "2024-01-01",
                f"2024-{month}-{day}",
            )
            for po_number, brand, quantity, dollars, day in receipts_by_month[month]
        ]
        summary_df = po_rollup_merge(
            spark,
            write_source(tmp_path / str(run), purchases=lines),
            tmp_path / "summary",
        )
    assert sorted(summary_df.collect()) == [
        (1, 2, 8, 100, 20.5),
        (2, 1, 1, 5, 2),
        (3, 1, 4, 8, 32),
    ]


def test_incremental_sources_are_merged_as_named_batches(
    spark, worked_source, tmp_path
):
    for n, line in enumerate(WORKED_EXAMPLE["purchases"]):
        source = write_source(tmp_path / str(n), purchases=[line])
        summary_df = po_rollup_merge(spark, source, tmp_path / "summary", f"day {n}")
    assert_matches_sql(summary_df, worked_source, ORDER_TOTALS)
