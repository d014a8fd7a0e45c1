import os
import random
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyard.errors import ModelNotFoundError, SourceNotFoundError
from tallyard.plans.freight.analysis import freight_linear
from tallyard.plans.risk.scoring import score_invoice_risk
from tallyard.plans.risk.training import risk_tree
from tallyard.sources import load_table
from tallyard.sources.versions import VersionedFolder
from tallyard.streaming import answers, plain_sql, totals
from tallyard.streaming.feeds import read_parquet_stream, read_results
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import WORKED_EXAMPLE, make_arrow_table, make_messy_tables


class StreamSource:
    """File-based streaming source for tests, with one input directory per table."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder

    def deliver(self, table, rows, modified_at=None):
        (self._folder / table).mkdir(parents=True, exist_ok=True)
        staging_path = self._folder / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table(table, rows), staging_path)
        if modified_at:
            os.utime(staging_path, (modified_at, modified_at))
        staging_path.rename(self._folder / table / staging_path.name)

    def stream(self, table):
        (self._folder / table).mkdir(parents=True, exist_ok=True)
        return read_parquet_stream(
            self._spark, self._folder / table, table, files_per_batch=1
        )


@pytest.fixture
def feed(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return StreamSource(spark, tmp_path / "arrivals")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run_with_failures(feed, monkeypatch):
    """Stream each messy table as four files of shuffled rows, failing one batch before its commit and one after."""

    def run(start_query, *tables):
        rows = {
            table: random.Random(0).sample(data, len(data))
            for table, data in make_messy_tables(seed=1).items()
        }
        commit = VersionedFolder.commit

        def fail_before_commit(versioned_folder, manifest):
            raise ConnectionError

        def fail_after_commit(versioned_folder, manifest):
            commit(versioned_folder, manifest)
            raise ConnectionError

        for batch_index, failing_commit in enumerate(
            [None, fail_before_commit, fail_after_commit, None]
        ):
            for table in tables:
                feed.deliver(table, rows[table][batch_index::4])
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(VersionedFolder, "commit", failing_commit)
                    start_query(*map(feed.stream, tables)).awaitTermination()
            else:
                start_query(*map(feed.stream, tables)).awaitTermination()

    return run


@pytest.mark.parametrize(
    "job, tables, expected",
    [
        (totals.track_vendor_spend, ["purchases"], plain_sql.VENDOR_SPEND),
        (totals.track_monthly_freight, ["vendor_invoice"], plain_sql.MONTHLY_FREIGHT),
        (
            totals.track_billing_status,
            ["purchases", "vendor_invoice"],
            plain_sql.BILLING_STATUS,
        ),
    ],
    ids=["vendor spend", "monthly freight", "billing status"],
)
def test_aggregations_recover_from_failures(
    spark, run_with_failures, folder, messy_source, job, tables, expected
):
    run_with_failures(lambda *streams: job(*streams, folder), *tables)
    assert_matches_sql(read_results(spark, folder), messy_source, expected)


def test_each_invoice_is_flagged_or_rejected_exactly_once(
    spark, run_with_failures, folder, messy_source
):
    purchases = load_table(spark, messy_source, "purchases")
    run_with_failures(
        lambda invoices: answers.flag_invoices(invoices, purchases, folder),
        "vendor_invoice",
    )
    status_sql = f"FROM ({plain_sql.INVOICE_STATUS})"
    assert_matches_sql(
        read_results(spark, folder),
        messy_source,
        f"{status_sql} WHERE status <> 'rejected'",
    )
    assert_matches_sql(
        read_results(spark, folder, "rejected"),
        messy_source,
        f"{status_sql} WHERE status = 'rejected'",
    )


def test_restart_after_partial_commit_loses_no_invoices_when_new_purchases_arrive(
    spark, feed, folder, worked_source, monkeypatch
):
    purchases = load_table(spark, worked_source, "purchases")
    commit = VersionedFolder.commit
    feed.deliver("vendor_invoice", WORKED_EXAMPLE["vendor_invoice"])

    def fail_rejected_table_commit(versioned_folder, manifest):
        if versioned_folder.folder.endswith("rejected") and manifest["parts"]:
            raise ConnectionError
        commit(versioned_folder, manifest)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedFolder, "commit", fail_rejected_table_commit)
        answers.flag_invoices(
            feed.stream("vendor_invoice"), purchases.filter("ponumber < 3"), folder
        ).awaitTermination()
    answers.flag_invoices(
        feed.stream("vendor_invoice"), purchases, folder
    ).awaitTermination()
    for table, po_numbers in [("results", [1, 2]), ("rejected", [3, 4, 5])]:
        assert (
            sorted(
                invoice["ponumber"]
                for invoice in read_results(spark, folder, table).collect()
            )
            == po_numbers
        )


def test_processes_files_with_old_modification_times(spark, feed, folder):
    for modified_at in (None, 1_000_000_000):
        feed.deliver("purchases", WORKED_EXAMPLE["purchases"][:1], modified_at)
        totals.track_vendor_spend(feed.stream("purchases"), folder).awaitTermination()
    assert read_results(spark, folder).first()["n_lines"] == 2


def test_each_freight_request_is_quoted_exactly_once(
    spark, run_with_failures, folder, messy_source, tmp_path
):
    freight_linear(spark, messy_source, tmp_path / "model")
    run_with_failures(
        lambda requests: answers.quote_requests(requests, tmp_path / "model", folder),
        "freight_requests",
    )
    assert_matches_sql(
        read_results(spark, folder), messy_source, plain_sql.SCORED_FREIGHT_REQUESTS
    )


def test_streaming_risk_scores_match_batch_scores(
    spark, run_with_failures, folder, messy_source, tmp_path
):
    risk_tree(spark, messy_source, tmp_path / "model")
    run_with_failures(
        lambda requests: answers.score_requests(requests, tmp_path / "model", folder),
        "risk_requests",
    )
    streamed_df = read_results(spark, folder)
    requests = load_table(spark, messy_source, "risk_requests")
    batch_df = score_invoice_risk(spark, messy_source).join(requests, "request_id")
    assert_same_rows(
        streamed_df.collect(), batch_df.select(streamed_df.columns).distinct().collect()
    )


def test_billing_status_updates_as_late_rows_arrive(spark, feed, folder):
    purchase_lines = WORKED_EXAMPLE["purchases"]
    invoice = WORKED_EXAMPLE["vendor_invoice"][0]
    query = totals.track_billing_status(
        feed.stream("purchases"),
        feed.stream("vendor_invoice"),
        folder,
        every="50 milliseconds",
    )
    try:
        assert read_results(spark, folder).isEmpty()
        for table, row, expected_status in [
            ("vendor_invoice", invoice, "no_lines"),
            ("purchases", purchase_lines[0], "mismatch"),
            ("purchases", purchase_lines[1], "matched"),
            ("vendor_invoice", invoice, "matched"),
        ]:
            feed.deliver(table, [row])
            query.processAllAvailable()
            assert [
                order["status"] for order in read_results(spark, folder).collect()
            ] == [expected_status]
        assert any(
            "rocksdb" in name
            for name in query.lastProgress["stateOperators"][0]["customMetrics"]
        )
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_fails_to_start_when_source_or_model_is_missing(
    spark, feed, folder, tmp_path
):
    with pytest.raises(SourceNotFoundError):
        read_parquet_stream(spark, tmp_path / "nowhere", "purchases")
    with pytest.raises(ModelNotFoundError):
        answers.quote_requests(
            feed.stream("freight_requests"), tmp_path / "model", folder
        )
    with pytest.raises(ModelNotFoundError):
        answers.score_requests(feed.stream("risk_requests"), tmp_path / "model", folder)


def test_stream_writes_no_results_with_untrained_model(
    spark, feed, folder, empty_source, worked_source, tmp_path
):
    feed.deliver("risk_requests", make_messy_tables(seed=1)["risk_requests"])
    risk_tree(spark, empty_source, tmp_path / "model")
    with pytest.raises(StreamingQueryException, match="untrained"):
        answers.score_requests(
            feed.stream("risk_requests"), tmp_path / "model", folder
        ).awaitTermination()
    assert read_results(spark, folder).isEmpty()

    risk_tree(spark, worked_source, tmp_path / "model")
    answers.score_requests(
        feed.stream("risk_requests"), tmp_path / "model", folder
    ).awaitTermination()
    result_rows = read_results(spark, folder).collect()
    assert len(result_rows) == 60 and all(
        row["scored"] == (row["label"] is not None) for row in result_rows
    )
