"""A merge-on-read Parquet table whose upserts and deletes write only the changed rows."""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.frames import create_literal_df
from loanloom.sources import files
from loanloom.sources.lake import overwrite_parquet

TOMBSTONE_COLUMN = "is_removed"


@dataclass(frozen=True)
class _Snapshot:
    """Snapshot metadata: the table schema and the version that last wrote each bucket (None if it is empty)."""

    version: int
    schema: str
    written_in: list[int | None]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``, stored as snapshots and versioned change sets.

    Rewriting a version overwrites it, so micro-batch replays are idempotent, and readers see only
    fully written versions. Snapshots are hash-bucketed by key, with the bucket count fixed at the number of
    shuffle partitions when the table was created. Every ``snapshot_every`` versions, the changes are
    compacted into the affected buckets. Old versions are never deleted; ``superseded_folders`` lists what a
    retention job can safely remove.
    """

    spark: SparkSession
    path: str
    key: str | list[str]
    snapshot_every: int = 50

    def create_if_missing(self, df: DataFrame) -> None:
        """Write ``df`` as version 0 if the table does not exist."""
        if not self._versions("snapshots"):
            self._store_snapshot(
                df, 0, [None] * int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            )

    def upsert(
        self, df: DataFrame, version: int, removed: Column | bool = False
    ) -> None:
        """Write ``df`` (one row per changed key) as ``version``. Keys where ``removed`` is true are deleted."""
        overwrite_parquet(
            df.withColumn(TOMBSTONE_COLUMN, F.lit(removed)),
            self._folder("changes", version),
        )
        snapshot = self._snapshot()
        if version - snapshot.version >= self.snapshot_every:
            changed_buckets = self._buckets_of(
                self._changes_since(snapshot, version), snapshot
            )
            bucket_versions = [
                None if bucket in changed_buckets else v
                for bucket, v in enumerate(snapshot.written_in)
            ]
            self._store_snapshot(
                self._merged(snapshot, version, changed_buckets),
                version,
                bucket_versions,
            )

    def changes(self, version: int) -> DataFrame:
        """Return the rows that ``upsert`` wrote for ``version``, including ``TOMBSTONE_COLUMN``."""
        return self.spark.read.parquet(self._folder("changes", version))

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally filtered to ``keys``.

        ``keys`` should be materialized. Only the buckets that those keys hash to are read, and the key filter is
        applied before the snapshot and changes are merged.
        """
        snapshot = self._snapshot(version)
        buckets = (
            range(len(snapshot.written_in))
            if keys is None
            else self._buckets_of(keys, snapshot)
        )
        return self._merged(snapshot, version, buckets, keys)

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by the second-newest snapshot, which readers and replays no longer need."""
        retained_snapshot = self._snapshot(self._versions("snapshots")[-2:][0])
        folders = []
        for version in self._versions("snapshots", retained_snapshot.version - 1):
            version_pairs = enumerate(
                zip(self._snapshot(version).written_in, retained_snapshot.written_in)
            )
            stale_folders = [
                self._bucket_folder(version, bucket)
                for bucket, (old, new) in version_pairs
                if old == version != new
            ]
            folders += (
                stale_folders
                if version in retained_snapshot.written_in
                else [self._folder("snapshots", version)]
            )
        return folders + [
            self._folder("changes", version)
            for version in self._versions("changes", retained_snapshot.version)
        ]

    def _merged(
        self,
        snapshot: _Snapshot,
        version: int | None,
        buckets: Collection[int],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if keys is None
                else df.join(keys, self.key, "left_semi").select(*df.columns)
            )

        non_empty_buckets = [
            bucket for bucket in buckets if snapshot.written_in[bucket] is not None
        ]
        folders = [
            self._bucket_folder(snapshot.written_in[bucket], bucket)
            for bucket in non_empty_buckets
        ]
        snapshot_df = filter_by_keys(
            self.spark.read.schema(snapshot.schema).parquet(*folders)
        )
        if (changes_df := self._changes_since(snapshot, version)) is None:
            return snapshot_df
        changes_df = filter_by_keys(changes_df)
        unchanged_df = snapshot_df.join(changes_df, self.key, "left_anti").select(
            *snapshot_df.columns
        )
        latest_df = changes_df.groupBy(self.key).agg(
            F.max_by(F.struct(*snapshot_df.columns, TOMBSTONE_COLUMN), "version").alias(
                "row"
            )
        )
        return unchanged_df.union(
            latest_df.select("row.*")
            .filter(~F.col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
        )

    def _changes_since(
        self, snapshot: _Snapshot, version: int | None
    ) -> DataFrame | None:
        folders = [
            self._folder("changes", v)
            for v in self._versions("changes", version)
            if v > snapshot.version
        ]
        return (
            self.spark.read.option("basePath", f"{self.path}/changes").parquet(*folders)
            if folders
            else None
        )

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(
            F.hash(*([self.key] if isinstance(self.key, str) else self.key)),
            F.lit(n_buckets),
        )

    def _buckets_of(self, keys: DataFrame, snapshot: _Snapshot) -> set[int]:
        typed_keys_df = keys.to(
            create_literal_df(self.spark, [], snapshot.schema).select(self.key).schema
        )
        return {
            bucket
            for (bucket,) in typed_keys_df.select(
                self._bucket(len(snapshot.written_in))
            )
            .distinct()
            .collect()
        }

    def _store_snapshot(
        self, df: DataFrame, version: int, bucket_versions: list[int | None]
    ) -> None:
        folder = self._folder("snapshots", version)
        n_buckets = len(bucket_versions)
        bucketed_df = df.withColumn("bucket", self._bucket(n_buckets)).repartition(
            "bucket"
        )
        bucketed_df.write.partitionBy("bucket").parquet(folder, mode="overwrite")
        for path in files.glob(self.spark, folder, "bucket=*"):
            bucket_versions[int(path.rpartition("=")[2])] = version
        metadata = {
            "schema": df.schema.toNullable().toDDL(),
            "written_in": bucket_versions,
        }
        files.write_text(
            self.spark, f"{folder}/index/buckets.json", json.dumps(metadata)
        )
        files.mark_complete(self.spark, f"{folder}/index")

    def _snapshot(self, max_version: int | None = None) -> _Snapshot:
        version = self._versions("snapshots", max_version)[-1]
        metadata_json = files.read_text(
            self.spark, f"{self._folder('snapshots', version)}/index/buckets.json", ""
        )
        return _Snapshot(version, **json.loads(metadata_json))

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/version={version}"

    def _bucket_folder(self, version: int, bucket: int) -> str:
        return f"{self._folder('snapshots', version)}/bucket={bucket}"

    def _versions(self, kind: str, max_version: int | None = None) -> list[int]:
        versions = list_complete_versions(
            self.spark, f"{self.path}/{kind}", "/index" if kind == "snapshots" else ""
        )
        return [
            version
            for version in versions
            if max_version is None or version <= max_version
        ]


def list_complete_versions(
    spark: SparkSession, folder: str, suffix: str = ""
) -> list[int]:
    """Return the sorted versions in ``folder`` whose ``version=<number><suffix>`` path has a success marker."""
    complete_folders = files.list_complete_folders(spark, folder, f"version=*{suffix}")
    return sorted(
        int(path.removesuffix(suffix).rpartition("=")[2]) for path in complete_folders
    )
