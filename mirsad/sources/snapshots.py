"""A table that is overwritten atomically, so readers and interrupted jobs only see complete snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mirsad.sources.files import Location, OwnedFolder
from mirsad.sources.tables import create_literal_df

_COMPLETE_MARKER = "_COMPLETE"


class SnapshotTable:
    """A table stored as versioned Parquet directories under ``root``. The latest complete version is current.

    A writer deletes its own outdated snapshots, except the previous version, which may still have active
    readers. Snapshots from earlier runs are left to the storage retention policy.
    """

    def __init__(self, root: Location, schema: StructType | str):
        self.root = root
        self.schema = schema
        self._written: list[OwnedFolder] = []

    def _numbers(self) -> list[int]:
        return sorted(int(name) for name in self.root.names() if name.isdecimal())

    def read(self) -> DataFrame:
        """Read the latest complete snapshot, or return an empty DataFrame if there is none."""
        for version in reversed(self._numbers()):
            snapshot = self.root / str(version)
            if (snapshot / _COMPLETE_MARKER).exists():
                return self.root.spark.read.schema(self.schema).parquet(
                    snapshot.pattern
                )
        return create_literal_df(self.root.spark, [], self.schema)

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the new snapshot. It may be derived from :meth:`read`."""
        snapshot = OwnedFolder(
            self.root.spark, f"{self.root.path}/{max(self._numbers(), default=0) + 1}"
        )
        df.write.parquet(snapshot.path, mode="append")
        (snapshot / _COMPLETE_MARKER).write_text("")
        self._written.append(snapshot)
        while len(self._written) > 2:
            self._written.pop(0).remove()
