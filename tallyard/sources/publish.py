"""Write a job's reports to an output store."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyard.session import run_concurrently
from tallyard.sources.scratch import new_scratch_path
from tallyard.sources.store import Store
from tallyard.sources.tables import Source, open_store

logger = logging.getLogger(__name__)

Report = DataFrame | Callable[[], DataFrame]


def publish(
    spark: SparkSession, output: Source | None, reports: Mapping[str, Report]
) -> Store:
    """Write each report as a table in ``output``, overwriting any existing table, and return the store.

    Reports are written concurrently. If building a report triggers Spark jobs, pass a callable instead of a
    DataFrame so those jobs also run concurrently. Without an ``output``, tables are written to a scratch folder.
    """
    store = open_store(output or new_scratch_path(spark, "reports"))

    def write_report(name: str, report: Report) -> None:
        store.write(report if isinstance(report, DataFrame) else report(), name)
        logger.info("Wrote %s to %s", name, store)

    run_concurrently(
        spark,
        {name: partial(write_report, name, report) for name, report in reports.items()},
    )
    return store
