"""An incremental Parquet table with exactly-once batch writes that avoid rewriting the whole table."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.errors import SourceNotFoundError
from tallyard.session import run_concurrently
from tallyard.sources.files import SharedPath
from tallyard.sources.retention import (
    RETAINED_VERSIONS,
    schedule_deletion,
    write_version,
)
from tallyard.sources.versions import VersionedFolder


class IncrementalTable:
    """A table that upserts each batch by ``key``, or appends it if there is no key.

    Each batch is written as a separate part, so write cost scales with the batch rather than the table. Once
    ``merge_every`` parts of one generation accumulate, they are compacted into one part of the next, which
    keeps the number of parts to read logarithmic in the number of batches. Superseded parts written by this
    application are deleted after ``versions_kept`` further compactions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge_every: int = 16,
        versions_kept: int = RETAINED_VERSIONS,
    ):
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)
        self._merge_every = merge_every
        self._versions_kept = versions_kept

    def create_if_absent(
        self, schema: StructType, key: Sequence[str] = (), order: Sequence[str] = ()
    ) -> "IncrementalTable":
        """Create the table if needed. Compaction sorts by ``order``, if given, so range queries can skip data."""
        if self._versions.manifest is None:
            table_spec = {
                "schema": schema.jsonValue(),
                "key": list(key),
                "order": list(order),
            }
            self._versions.commit({**table_spec, "parts": [], "progress": {}})
        return self

    @property
    def progress(self) -> dict:
        """Checkpoint metadata committed with the last batch, which lets writers detect replayed batches."""
        return self._manifest["progress"]

    def read(self) -> DataFrame:
        """Return a snapshot of the table. It is unaffected by later batches and valid until its parts are deleted."""
        return self._current_rows(self._manifest["parts"])

    def read_newest_part(self) -> DataFrame:
        """Return the rows of the latest batch, plus those of any batches just compacted with it."""
        return self._current_rows(self._manifest["parts"][-1:])

    def write(self, df: DataFrame, progress: dict) -> None:
        """Commit a batch and its ``progress`` atomically. Keys must be unique within the batch."""
        self._commit(self._write_part(df), progress)

    def write_each(self, batches: Sequence[tuple[DataFrame, dict]]) -> None:
        """Write a backlog of batches concurrently, then commit them one at a time in order. See ``write``."""
        write_actions = {
            index: partial(self._write_part, df)
            for index, (df, _) in enumerate(batches)
        }
        for part, (_, progress) in zip(
            run_concurrently(self._spark, write_actions).values(), batches
        ):
            self._commit(part, progress)

    @property
    def _manifest(self) -> dict:
        if self._versions.manifest is None:
            raise SourceNotFoundError(f"No stored table in {self._versions.folder}")
        return self._versions.manifest

    def _folder(self, part_name: str) -> SharedPath:
        return SharedPath(self._spark, self._versions.path(part_name))

    def _write_part(self, df: DataFrame, generation: int = 0) -> dict:
        name = self._versions.new_part()
        write_version(df, self._folder(name))
        return {"name": name, "generation": generation}

    def _commit(self, part: dict, progress: dict) -> None:
        parts = [*self._manifest["parts"], part]
        superseded_dirs = []
        while (
            len(parts) >= self._merge_every
            and parts[-self._merge_every]["generation"] == parts[-1]["generation"]
        ):
            older_parts, to_compact = (
                parts[: -self._merge_every],
                parts[-self._merge_every :],
            )
            parts = [
                *older_parts,
                self._write_part(
                    self._merged(to_compact), to_compact[0]["generation"] + 1
                ),
            ]
            superseded_dirs += [
                self._folder(input_part["name"]) for input_part in to_compact
            ]
        self._versions.commit({**self._manifest, "parts": parts, "progress": progress})
        if superseded_dirs:
            schedule_deletion(
                self._versions.folder, superseded_dirs, self._versions_kept
            )

    def _merged(self, parts: list[dict]) -> DataFrame:
        """Return the parts' rows, partitioned to avoid small files. Deduplicating by key already shuffles them."""
        df = self._current_rows(parts)
        order = self._manifest["order"]
        if order:
            return df.orderBy(*order)
        return df if self._manifest["key"] else df.hint("rebalance")

    def _current_rows(self, parts: list[dict]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(self._manifest["schema"]))
        paths = [self._versions.path(part["name"]) for part in parts]
        key = self._manifest["key"]
        if not key or len(paths) < 2:
            return reader.parquet(*paths)
        part_dfs = (
            reader.parquet(path).withColumn("_age", F.lit(age))
            for age, path in enumerate(reversed(paths))
        )
        recency_rank = F.row_number().over(Window.partitionBy(*key).orderBy("_age"))
        return (
            reduce(DataFrame.union, part_dfs)
            .withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
