"""A versioned Parquet table with atomic commits.

Each commit writes only its changes to a new folder, followed by a manifest listing the folders of
that version. A failure before the manifest is written leaves the previous version readable. Commits
are idempotent, so replaying a micro-batch is safe.
"""

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hextrail.operators.ranking import first_per_group
from hextrail.sources import files
from hextrail.sources.buckets import BucketedTable, get_buckets_for_keys, write_buckets

_VERSION = "commit_version"
_DELETED = "commit_deletes"


@dataclass(frozen=True)
class StoredTable:
    """A table that appends rows, or upserts them if it has a ``key``.

    Compaction is tiered: every ``merge_every`` commits are compacted into one folder, that many of those into a
    larger one, and so on. This keeps reads cheap on long-running streams and limits write amplification.

    If ``bucket_by`` (a subset of the key columns) is set, each folder is bucketed, with a count based on its size.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    merge_every: int = 16
    bucket_by: Sequence[str] = ()

    def next_version(self) -> int:
        """Return the next version number. Versions are contiguous from 0, so a binary search avoids listing them."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self._listing_path(version))

        upper_bound = 0
        while not is_uncommitted(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_uncommitted
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot as of ``version`` (default: latest). The table is empty before version 0."""
        return self._read(self._folders(version))

    def matching(
        self, rows: DataFrame, join_keys: Sequence[str], version: int | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``rows`` on ``join_keys``, a subset of the key columns.

        If the join keys include ``bucket_by``, only matching buckets are read. Otherwise a range filter on the
        first join key is pushed down to the scan, which skips older data when ids increase over time.
        """
        folders = self._folders(version)
        if self.bucket_by and set(self.bucket_by) <= set(join_keys):
            n_buckets = max(
                (self._in_buckets(folder).n_buckets for folder in folders), default=1
            )
            pruned_df = self._read(
                folders, get_buckets_for_keys(rows, self.bucket_by, n_buckets)
            )
        else:
            pruned_df = self._read(folders).filter(
                F.col(join_keys[0]).between(
                    *rows.agg(F.min(join_keys[0]), F.max(join_keys[0])).first()
                )
            )
        return pruned_df.join(
            rows.select(*join_keys).distinct(), list(join_keys), "left_semi"
        )

    def _read(self, folders: list[str], buckets: set[int] | None = None) -> DataFrame:
        if not self.key or len(folders) < 2:
            return self._live(self._scan(folders, buckets))
        # The first folder holds the bulk of the table, so only the later changes are sorted.
        base_df = self._scan(folders[:1], buckets)
        changes_df = self._scan(folders[1:], buckets)
        unchanged_df = base_df.join(changes_df, list(self.key), "left_anti")
        return self._live(self._newest(changes_df).unionByName(unchanged_df))

    def written_by(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by a single commit."""
        return self._live(self._scan([self._listing(version)["written"]]))

    def commit(
        self, version: int, rows: DataFrame, deleted_keys: DataFrame | None = None
    ) -> None:
        """Append or upsert ``rows`` and delete ``deleted_keys``. This is a no-op if ``version`` already exists.

        Columns are matched by name, and those missing from ``rows`` are null. If a key is both
        deleted and upserted, the upsert takes precedence.
        """
        expected_version = self.next_version()
        if version < expected_version:
            return
        if version > expected_version:
            raise ValueError(
                f"Cannot commit version {version} of {self.path}: version {expected_version} is missing"
            )
        changes_df = rows.withColumn(_DELETED, F.lit(False))
        if deleted_keys is not None:
            tombstones_df = deleted_keys.select(*self.key, F.lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        commit_folder = self._write(
            version, changes_df.withColumn(_VERSION, F.lit(version))
        )
        folders = self._merged(version, [*self._folders(version - 1), commit_folder])
        files.write_json(
            self.spark,
            self._listing_path(version),
            {"written": commit_folder, "folders": folders},
        )

    def _merged(self, version: int, folders: list[str]) -> list[str]:
        """Compact the trailing folders if this version completes a group of commits, and return the folder list."""
        n_folders, group_size = 1, self.merge_every
        while (version + 1) % group_size == 0:
            n_folders = n_folders + self.merge_every - 1
            group_size = group_size * self.merge_every
        if n_folders == 1:
            return folders
        older_folders = folders[:-n_folders]
        changes_df = self._newest(self._scan(folders[-n_folders:]))
        return [
            *older_folders,
            self._write(
                version,
                changes_df if older_folders else changes_df.filter(~F.col(_DELETED)),
            ),
        ]

    def _listing_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _listing(self, version: int) -> dict:
        return files.read_json(self.spark, self._listing_path(version))

    def _folders(self, version: int | None) -> list[str]:
        version = self.next_version() - 1 if version is None else version
        return [] if version < 0 else self._listing(version)["folders"]

    def _write(self, version: int, changes_df: DataFrame) -> str:
        folder = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        changes_df = changes_df.to(self._scan([]).schema)
        if self.bucket_by:
            write_buckets(changes_df, f"{self.path}/data/{folder}", self.bucket_by)
        else:
            changes_df.write.parquet(f"{self.path}/data/{folder}")
        return folder

    def _scan(
        self, folders: Sequence[str], buckets: set[int] | None = None
    ) -> DataFrame:
        if self.bucket_by and folders:
            return reduce(
                DataFrame.union,
                (self._in_buckets(folder).read(buckets) for folder in folders),
            )
        return self.spark.read.schema(self._file_schema).parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        )

    def _in_buckets(self, folder: str) -> BucketedTable:
        return BucketedTable(
            self.spark, f"{self.path}/data/{folder}", self._file_schema
        )

    @property
    def _file_schema(self) -> str:
        return f"{self.schema}, {_DELETED} boolean, {_VERSION} bigint"

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return (
            first_per_group(changes_df, self.key, [F.desc(_VERSION), _DELETED])
            if self.key
            else changes_df
        )

    @staticmethod
    def _live(changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(~F.col(_DELETED)).drop(_DELETED, _VERSION)
