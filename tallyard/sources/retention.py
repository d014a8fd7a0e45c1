"""Clean up superseded table versions so they do not accumulate in a long-running application.

Only folders written by the current application are deleted. Versions from earlier runs or other writers are left
to the storage system's retention policy.
"""

from collections import defaultdict, deque
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallyard.sources.files import SharedPath

# Number of superseded versions to retain for in-flight readers.
RETAINED_VERSIONS = 1

_pending_deletions: dict[str, deque[list[SharedPath]]] = defaultdict(deque)


def write_version(df: DataFrame, folder: SharedPath) -> None:
    """Write ``df`` to a new folder and mark the folder as owned by this application."""
    df.write.parquet(str(folder))
    folder.claim()


def schedule_deletion(
    table: str, folders: Iterable[SharedPath], retained_versions: int
) -> None:
    """Queue a table version's folders for deletion once ``retained_versions`` newer versions have been queued."""
    queue = _pending_deletions[table]
    queue.append(list(folders))
    while len(queue) > retained_versions:
        for folder in queue.popleft():
            folder.remove_if_claimed()
