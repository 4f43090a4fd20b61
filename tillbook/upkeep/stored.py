"""A versioned table of Parquet or JSON files with atomic commits and idempotent loads.

Plain folders cannot be updated in place atomically. Instead, each change writes new data files and
then commits a small version file that lists the current data folders and the loads already applied.
A failure before the commit leaves the previous version intact, and replayed loads are skipped.
Concurrent writers are not supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from posixpath import basename, dirname
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tillbook.operators.joins import join_null_safe
from tillbook.operators.measures import Measure, combine
from tillbook.sources.files import Files
from tillbook.sources.scratch import cached

# Sized so that a partition fills roughly one Parquet file.
SALE_IDS_PER_PARTITION = 1_000_000
# Each append adds a folder to its partitions. A partition that reaches this limit is compacted into one folder.
MAX_FOLDERS_PER_PARTITION = 32
MAX_PARTITIONS_PER_TASK = 16
_MAX_ID_PARTITIONS = 65_536
_HASHED_ID_PARTITIONS = 1024

Transform = Callable[[DataFrame], DataFrame]


class Load(NamedTuple):
    """Idempotency key for a batch of rows. ``number`` increases per source; a one-off load needs only ``source``."""

    source: str
    number: int = 0


class _Version(NamedTuple):
    number: int
    folders: list[str]
    applied: dict[str, int]


def id_range_partition_expr(column: str, range_size: int) -> str:
    """Return a SQL expression that range-partitions by an increasing ID to co-locate recent rows.

    Non-numeric IDs fall back to hash partitioning.
    """
    range_expr = (
        f"pmod(try_cast({column} AS bigint) DIV {range_size}, {_MAX_ID_PARTITIONS})"
    )
    return f"coalesce({range_expr}, -1 - {hash_partition_expr([column], _HASHED_ID_PARTITIONS)})"


def hash_partition_expr(columns: Sequence[str], buckets: int) -> str:
    """Return a SQL expression for hash partitioning, suited to rows updated by key in no particular order."""
    return f"pmod(xxhash64({', '.join(columns)}), {buckets})"


class StoredTable:
    """A versioned table at ``path``, empty until the first commit.

    ``partition_expr`` is a low-cardinality integer SQL expression, such as a year.
    An update reads and rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: str = "0",
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._partition = expr(f"coalesce({partition_expr}, -1)").alias("part")
        self._format = file_format
        self._files = Files(spark, path)
        self._own_folders: set[str] = set()
        versions = (
            name.removesuffix(".json") for name in self._files.names(f"{path}/versions")
        )
        self._latest_seen = max(
            (int(name) for name in versions if name.isdigit()), default=0
        )

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self._version().number > 0

    def last_applied(self, source: str) -> int | None:
        """Return the number of the latest load applied from ``source``, if any."""
        return self._version().applied.get(source)

    def folders(self) -> list[str]:
        """Return the current version's data folders, for external readers."""
        return [f"{self._path}/{folder}" for folder in self._version().folders]

    def unused_folders(self) -> list[str]:
        """Return folders left by earlier versions and failed writes, which are safe to delete while no job runs."""
        all_folders = {
            folder
            for name in self._files.names(f"{self._path}/data")
            for folder in self._parts(f"data/{name}")
        }
        return [
            f"{self._path}/{folder}"
            for folder in sorted(all_folders - set(self._version().folders))
        ]

    def discard_replaced(self, keep_versions: int = 2) -> None:
        """Delete folders written by this instance that the last ``keep_versions`` versions do not reference.

        DataFrames read from an older version may then fail. Folders written by other runs are not deleted.
        """
        latest = self._version().number
        retained_versions = range(
            max(latest - max(keep_versions, 1), 0) + 1, latest + 1
        )
        for folder in self._own_folders.difference(
            *(self._read_version(number).folders for number in retained_versions)
        ):
            is_only_partition = self._parts(dirname(folder)) == [folder]
            self._files.remove(
                f"{self._path}/{dirname(folder) if is_only_partition else folder}"
            )
            self._own_folders.remove(folder)

    def last_written(self) -> set[str]:
        """Return the names of the partitions written by the latest commit."""
        version = self._version()
        return set(
            map(
                basename,
                set(version.folders)
                - set(self._read_version(version.number - 1).folders),
            )
        )

    def last_extended(self) -> set[str]:
        """Return the names of the partitions written by the latest commit that also contain older rows."""
        return self.last_written() & set(map(basename, self._older_folders()))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        return {
            f"part={row.part}"
            for row in df.select(self._partition).distinct().collect()
        }

    def read(self, partitions: set[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions, or of the whole table. Later commits do not affect it."""
        folders = self._version().folders
        return self._read(
            folders
            if partitions is None
            else _filter_partition_folders(folders, partitions)
        )

    def read_newest(self, partitions: set[str]) -> DataFrame:
        """Read the rows in ``partitions`` that were written by the latest commit."""
        return self._read(
            _filter_partition_folders(
                sorted(set(self._version().folders) - set(self._older_folders())),
                partitions,
            )
        )

    def read_older(self, partitions: set[str]) -> DataFrame:
        """Read the rows in ``partitions`` that the latest commit left untouched."""
        return self._read(_filter_partition_folders(self._older_folders(), partitions))

    def gather(self, df: DataFrame, partitions: set[str]) -> DataFrame:
        """Rebalance shuffled rows that span many partitions, or every task would write a file to each partition."""
        return (
            self._by_partition(df) if len(partitions) > MAX_PARTITIONS_PER_TASK else df
        )

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        """Append rows, unless the load has already been applied."""
        if not self._has_applied(load):
            self._compact()
            self._commit(self._version(), [], self._write(df), load)

    def replace(self, df: DataFrame, check: Callable[[DataFrame], None]) -> None:
        """Overwrite the table. ``check`` validates the written rows and can abort the commit by raising."""
        version = self._version()
        written_folders = self._write(df)
        check(self._read(written_folders))
        self._commit(version, version.folders, written_folders)

    def rewrite(
        self, affected_rows: DataFrame, transform: Transform, load: Load | None = None
    ) -> None:
        """Overwrite the partitions that ``affected_rows`` belong to by applying ``transform`` to their contents."""
        if not self._has_applied(load):
            self._compact()
            version = self._version()
            affected_folders = (
                _filter_partition_folders(
                    version.folders, self.partitions_of(affected_rows)
                )
                if version.folders
                else []
            )
            self._commit(
                version,
                affected_folders,
                self._write(transform(self._read(affected_folders))),
                load,
            )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], load: Load | None = None
    ) -> None:
        """Insert rows, replacing existing rows with the same keys. Key comparison is null-safe."""
        self._merge(
            df,
            lambda existing: join_null_safe(
                existing, df, keys, "left_anti"
            ).unionByName(df),
            load,
        )

    def accumulate(
        self,
        totals: DataFrame,
        keys: Sequence[str],
        measures: Sequence[Measure],
        load: Load,
        keep: str = "true",
    ) -> None:
        """Merge a load's totals into the stored totals, retaining merged rows that match the SQL predicate ``keep``."""
        self._merge(
            totals,
            lambda existing: combine(
                existing.unionByName(totals), keys, measures
            ).filter(keep),
            load,
        )

    def _merge(self, df: DataFrame, transform: Transform, load: Load | None) -> None:
        if not self._has_applied(load):
            # Cache if the table exists, as df is then used twice: to find the affected partitions and to write.
            with cached(df) if self.exists() else nullcontext():
                self.rewrite(
                    df, lambda existing: self._by_partition(transform(existing)), load
                )

    def _compact(self) -> None:
        version = self._version()
        folder_counts = Counter(map(basename, version.folders))
        folders_to_compact = [
            folder
            for folder in version.folders
            if folder_counts[basename(folder)] >= MAX_FOLDERS_PER_PARTITION
        ]
        if folders_to_compact:
            self._commit(
                version,
                folders_to_compact,
                self._write(self._by_partition(self._read(folders_to_compact))),
            )

    def _has_applied(self, load: Load | None) -> bool:
        last_number = self.last_applied(load.source) if load else None
        return last_number is not None and load.number <= last_number

    def _by_partition(self, df: DataFrame) -> DataFrame:
        # Unlike repartitioning, rebalancing splits a skewed partition across tasks.
        return df.select("*", self._partition).hint("rebalance", "part").drop("part")

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            # limit(0) tells the optimizer that the DataFrame is empty, so it can eliminate joins with it.
            return self._spark.createDataFrame([], self._schema).limit(0)
        paths = [f"{self._path}/{folder}" for folder in folders]
        return self._spark.read.schema(self._schema).format(self._format).load(paths)

    def _write(self, df: DataFrame) -> list[str]:
        folder = f"data/{uuid.uuid4().hex}"
        typed = df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        writer = (
            typed.select("*", self._partition)
            .write.format(self._format)
            .partitionBy("part")
        )
        writer.option("ignoreNullFields", False).save(f"{self._path}/{folder}")
        written_folders = self._parts(folder)
        self._own_folders.update(written_folders)
        return written_folders

    def _parts(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._files.names(f"{self._path}/{folder}")
            if name.startswith("part=")
        ]

    def _older_folders(self) -> list[str]:
        version = self._version()
        return sorted(
            set(version.folders) & set(self._read_version(version.number - 1).folders)
        )

    def _version(self) -> _Version:
        while self._files.exists(self._version_file(self._latest_seen + 1)):
            self._latest_seen += 1
        return self._read_version(self._latest_seen)

    def _read_version(self, number: int) -> _Version:
        if number < 1:
            return _Version(0, [], {})
        return _Version(**json.loads(self._files.read_text(self._version_file(number))))

    def _version_file(self, number: int) -> str:
        return f"{self._path}/versions/{number:012d}.json"

    def _commit(
        self,
        base: _Version,
        removed_folders: list[str],
        added_folders: list[str],
        load: Load | None = None,
    ) -> None:
        applied_loads = (
            {**base.applied, load.source: load.number} if load else base.applied
        )
        version = _Version(
            base.number + 1,
            sorted(set(base.folders) - set(removed_folders)) + added_folders,
            applied_loads,
        )
        temp_path = f"{self._path}/versions/{uuid.uuid4().hex}.draft"
        self._files.write_text(temp_path, json.dumps(version._asdict()))
        self._files.rename(temp_path, self._version_file(version.number))


def _filter_partition_folders(folders: list[str], partitions: set[str]) -> list[str]:
    return [folder for folder in folders if basename(folder) in partitions]
