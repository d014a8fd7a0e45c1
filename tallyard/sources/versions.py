"""Versioned folders with atomic commits, used for saved models and incremental tables."""

import json

from pyspark.sql import SparkSession

from tallyard.sources.files import SharedPath, generate_timestamped_id


class VersionedFolder:
    """A folder where data is written to new subfolders and a numbered manifest lists the current ones.

    Nothing is overwritten, so readers never see partial writes and a failed write leaves the previous
    version intact. Concurrency is optimistic: if two writers start from the same version, the second
    commit fails.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder).rstrip("/")
        self._manifests = SharedPath(spark, f"{self.folder}/versions")
        self._version = self._latest_version()
        self.manifest: dict | None = (
            json.loads(self._file(self._version).read_text()) if self._version else None
        )

    def new_part(self) -> str:
        """Return a unique subfolder name to list in the next manifest."""
        return f"data/{self._version + 1:08d}-{generate_timestamped_id()}"

    def path(self, part: str) -> str:
        """Return a part's full path. Manifests store relative paths, so the folder can be moved or copied."""
        return f"{self.folder}/{part}"

    def commit(self, manifest: dict) -> None:
        """Commit the manifest as the new current version."""
        self._file(self._version + 1).create(json.dumps(manifest, indent=1))
        self._version += 1
        self.manifest = manifest

    def _file(self, version: int) -> SharedPath:
        return self._manifests / f"{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, relying on versions being contiguous from 1."""
        latest, step = 0, 1
        while step:
            if self._file(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
