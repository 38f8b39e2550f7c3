"""A merge-on-read Parquet table that supports upserts without a full rewrite per batch."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlift.sources import storage

SNAPSHOT = "snapshot"
PART = "part"


@dataclass(frozen=True)
class MergeTable:
    """A table stored as numbered Parquet directories: a snapshot, followed by one delta per merged batch.

    ``combine`` reduces rows to one per key and must be associative and commutative, like latest-by-timestamp,
    min or sum. Reads apply it to the latest snapshot and subsequent deltas; once there are more than
    ``max_changes``, they are compacted into a new snapshot.
    If ``part`` is set to an integer expression, such as a day or bucket, each directory is partitioned by it.

    A directory is visible only after Spark commits it, so an interrupted write leaves the previous version readable.
    Compaction retains the previous version for in-flight readers. Older data is deleted only if this instance
    wrote it; ``superseded`` lists all older directories. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    max_changes: int = 32
    part: str | None = None
    _discards: dict[str, Callable[[], None]] = field(
        default_factory=dict, init=False, repr=False
    )

    def read(self) -> DataFrame:
        """Return the current rows, one per key."""
        active_dirs = self._live()
        return (
            self.combine(self._load(active_dirs))
            if len(active_dirs) > 1
            else self._load(active_dirs)
        )

    def scan(self, partition_filter: Callable[[int], bool] | None = None) -> DataFrame:
        """Return unmerged snapshot and delta rows, optionally pruned by ``partition_filter``. Keys may repeat."""
        if partition_filter is None:
            return self._load(self._live())
        return self._load(
            [
                path
                for dir_name in self._live()
                for path in self._parts(dir_name, partition_filter)
            ]
        )

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values for the rows in ``df``."""
        return {
            partition for (partition,) in df.selectExpr(self.part).distinct().collect()
        }

    def has_batch(self, batch_id: str) -> bool:
        return self._folder_of(batch_id) is not None

    def merge(self, batch_id: str, df: DataFrame) -> DataFrame:
        """Upsert a batch and return its stored rows. Idempotent: an already merged ``batch_id`` is not rewritten."""
        batch_dir = self._folder_of(batch_id) or self._append(
            _change_label(batch_id), self.combine(df)
        )
        if len(self._live()) > self.max_changes:
            self.compact()
        return self._load([batch_dir])

    def compact(self) -> str:
        """Compact the table into one plain Parquet directory, readable by external tools, and return its path."""
        active_dirs = self._live()
        current_dir = (
            active_dirs[0]
            if len(active_dirs) == 1
            else self._append(SNAPSHOT, self.read())
        )
        # Delete only the data files. The directory and its commit marker record that the batch was merged.
        for dir_name in self._discards.keys() & self.superseded():
            self._discards.pop(dir_name)()
        return f"{self.path}/{current_dir}"

    def superseded(self) -> list[str]:
        """List the directories that belong to neither the current nor the previous table version."""
        dir_names = self._folders()
        snapshots = self._committed(
            dir_name for dir_name in dir_names if _parse_label(dir_name) == SNAPSHOT
        )
        next(snapshots, None)
        previous_snapshot = next(snapshots, "")
        return [dir_name for dir_name in dir_names if dir_name < previous_snapshot]

    def _folders(self) -> list[str]:
        """List all ``<number>_<label>`` directory names, newest first."""
        return [
            name
            for name in reversed(storage.list_folder(self.spark, self.path))
            if name[0].isdigit()
        ]

    def _parts(
        self, dir_name: str, partition_filter: Callable[[int], bool]
    ) -> list[str]:
        """List a directory's matching partitions, or all its data files if it is unpartitioned."""
        names = storage.list_folder(self.spark, f"{self.path}/{dir_name}")
        partitions = {
            name: name.removeprefix(f"{PART}=")
            for name in names
            if not name.startswith("_")
        }
        return [
            f"{dir_name}/{name}"
            for name, value in partitions.items()
            if value == name or partition_filter(int(value))
        ]

    def _committed(self, dir_names: Iterable[str]) -> Iterator[str]:
        return (
            dir_name
            for dir_name in dir_names
            if storage.exists(self.spark, f"{self.path}/{dir_name}/_SUCCESS")
        )

    def _live(self) -> list[str]:
        active_dirs = []
        for dir_name in self._committed(self._folders()):
            active_dirs.append(dir_name)
            if _parse_label(dir_name) == SNAPSHOT:
                break
        return active_dirs

    def _folder_of(self, batch_id: str) -> str | None:
        attempts = (
            dir_name
            for dir_name in self._folders()
            if _parse_label(dir_name) == _change_label(batch_id)
        )
        return next(self._committed(attempts), None)

    def _append(self, label: str, df: DataFrame) -> str:
        last_sequence = next(
            (int(dir_name.partition("_")[0]) for dir_name in self._folders()), 0
        )
        dir_name = f"{last_sequence + 1:010d}_{label}"
        writer = df.write
        if self.part:
            writer = (
                df.withColumn(PART, F.expr(self.part))
                .hint("rebalance", PART)
                .write.partitionBy(PART)
            )
        self._discards[dir_name] = storage.write_with_cleanup(
            self.spark, writer, f"{self.path}/{dir_name}"
        )
        return dir_name

    def _load(self, relative_paths: list[str]) -> DataFrame:
        if not relative_paths:
            return (
                self.spark.range(0)
                .select(F.inline(F.array().cast(f"array<struct<{self.schema}>>")))
                .filter("false")
            )
        paths = (f"{self.path}/{relative_path}" for relative_path in relative_paths)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


def _change_label(batch_id: str) -> str:
    return f"change_{quote(batch_id, safe='')}"


def _parse_label(dir_name: str) -> str:
    return dir_name.partition("_")[2]
