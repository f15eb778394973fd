"""A Parquet table with atomic overwrites, appends and partition rewrites."""

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barledger.operators.joins import null_safe_anti_join
from barledger.operators.keep_last import keep_last
from barledger.storage.scratch import get_parquet_codec, stage
from barledger.storage.versions import Version, VersionLog

MAX_FOLDERS_PER_PARTITION = 16


class Table:
    """A versioned folder of Parquet files.

    `partition_by` maps each partition column to the SQL expression that derives it. Partition
    values must be non-null and path-safe. `sort_by` orders the rows within a partition's files.
    If `counted` is set, incremental writes record the row count in the version metadata.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Mapping[str, str] | None = None,
        sort_by: Sequence[str] = (),
        counted: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = dict(partition_by or {})
        self.versions = VersionLog(spark, path, list(self.partition_by))
        self._layout = [*self.partition_by, *sort_by]
        self._counted = counted

    @property
    def version(self) -> int:
        return self.versions.current.number

    @property
    def notes(self) -> dict:
        return self.versions.current.notes

    def exists(self) -> bool:
        return self.version > 0

    def require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.path}")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to partitions from `partitions_of`."""
        self.require()
        return self._rows_of(self.versions.current, partitions)

    def read_version(
        self, number: int, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a pinned version, or one that the running job has itself superseded."""
        return self._rows_of(self.versions.numbered(number), partitions)

    def row_count(self) -> int:
        """Return the row count, using the version metadata if available to avoid a scan."""
        recorded_count = self.notes.get("row_count")
        return self.read().count() if recorded_count is None else recorded_count

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partition names for `df`. An unpartitioned table has one, named ''."""
        partition_exprs = (
            f"{expr} AS {name}" for name, expr in self.partition_by.items()
        )
        segments_sql = ", ".join(
            f"concat('{name}=', {name})" for name in self.partition_by
        )
        partitions_df = df.selectExpr("true", *partition_exprs).distinct()
        partitions_df = partitions_df.selectExpr(
            f"concat_ws('/', array({segments_sql}))"
        )
        return {name for (name,) in partitions_df.collect()}

    def replace(self, df: DataFrame, **notes) -> None:
        self._publish(self._laid_out(df), kept=[], **notes)

    def append(self, df: DataFrame) -> None:
        """Append rows without a shuffle. Empty input is a no-op if the table exists.

        A partition is compacted into one folder once it reaches `MAX_FOLDERS_PER_PARTITION`,
        so the folder list grows with the number of partitions rather than appends.
        `df` is evaluated twice, so stage it if it is expensive to compute.
        """
        if self.exists() and df.isEmpty():
            return
        self.append_unseen(df)

    def append_unseen(self, df: DataFrame) -> None:
        """Append without first checking for empty input, so `df` is evaluated only once.

        Use this for expensive input that is unlikely to be empty. If it is empty, an existing
        partitioned table gets no new version.
        """
        output_df = self._with_partition_columns(df)
        new_folders = self._write(output_df)
        if self.exists() and not new_folders:
            return
        self._commit(new_folders, self.versions.current.folders, output_df.schema)
        folder_counts = Counter(
            map(_partition_from_folder, self.versions.current.folders)
        )
        to_compact = {
            name
            for name, count in folder_counts.items()
            if count >= MAX_FOLDERS_PER_PARTITION
        }
        self._rewrite(to_compact, lambda existing_df: existing_df)

    def append_new(
        self, df: DataFrame, key: Sequence[str], made_from: DataFrame | None = None
    ) -> None:
        """Append only rows whose key is not in the table, making the load idempotent."""
        self.append(stage(self.lacking(df, key, made_from)) if self.exists() else df)

    def lacking(
        self, df: DataFrame, key: Sequence[str], made_from: DataFrame | None = None
    ) -> DataFrame:
        """Return rows whose key is not in the table, scanning only the relevant partitions.

        The key must determine the partition. If `df` is expensive and its source yields the
        same partitions, pass that source as `made_from` to derive them from it instead.
        """
        if not self.exists():
            return df
        partitions = self.partitions_of(df if made_from is None else made_from)
        return null_safe_anti_join(df, self.read(partitions), key)

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        **notes,
    ) -> set[str]:
        """Apply `transform` to the partitions that `affected_df` maps to and return their names.

        Other partitions keep their files. A partition that ends up empty is dropped.
        """
        partitions = self.partitions_of(affected_df)
        self._rewrite(partitions, transform, **notes)
        return partitions

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> set[str]:
        """Rewrite the affected partitions as `combine(existing_df, df)` and return their names.

        A missing table is created from `df`. `df` is evaluated twice, so stage it if expensive.
        """
        if self.exists():
            return self.rewrite(df, lambda existing_df: combine(existing_df, df))
        self.replace(df)
        return set(map(_partition_from_folder, self.versions.current.folders))

    def upsert(
        self, df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
    ) -> set[str]:
        """Upsert rows with unique keys, keeping the last by `order_by`. Ties go to the new row.

        The key must determine the partition and sort columns. Each key has at most two rows, so
        there is no key skew, and one range shuffle serves both the merge and the file layout.
        """
        if not self.exists():
            return self.merge(df, lambda _, new_df: new_df)
        partitions = self.partitions_of(df)
        with self.upserting(df, key, order_by, partitions):
            return partitions

    @contextmanager
    def upserting(
        self,
        df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str],
        partitions: set[str],
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Write an upsert immediately, but commit it only if the `with` block succeeds.

        `partitions` must be the partitions of `df`. Yields their rows before and after the upsert.
        """
        existing_df = self.read(partitions)
        if not partitions:
            yield existing_df, existing_df
            return
        # Existing rows reuse the partition values from their paths, which are costly to recompute.
        merged_df = self.overlaid(
            existing_df, self._with_partition_columns(df), key, order_by
        )
        data_columns = [
            name for name in merged_df.columns if name not in self.partition_by
        ]
        merged_df = self._laid_out(merged_df.select(*data_columns, *self.partition_by))
        new_folders = self._write(merged_df)
        pending_version = Version(
            folders=new_folders, notes={"schema": merged_df.schema.jsonValue()}
        )
        yield existing_df, self._rows_of(pending_version, None)
        self._commit(new_folders, self._folders_outside(partitions), merged_df.schema)

    def overlaid(
        self,
        existing_df: DataFrame,
        new_df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the upsert result, partitioned so that writing it needs no further shuffle."""
        union_df = existing_df.unionByName(
            new_df.selectExpr("*", "true AS is_new"), allowMissingColumns=True
        )
        return keep_last(*self.in_ranges(union_df, key), (*order_by, "is_new")).drop(
            "is_new"
        )

    def in_ranges(
        self, df: DataFrame, key: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Range-partition `df` for writing, and extend `key` so grouping needs no further shuffle.

        The key must determine the partition and sort columns. `df` is evaluated twice.
        """
        if self.partition_by:
            df = self._with_partition_columns(df).repartitionByRange(*self._layout)
        return df, list(dict.fromkeys([*self._layout, *key]))

    def _rows_of(
        self, version: Version, partitions: Collection[str] | None
    ) -> DataFrame:
        schema = StructType.fromJson(version.notes["schema"])
        paths = [
            f"{self.versions.data_path}/{folder}"
            for folder in version.folders
            if partitions is None or _partition_from_folder(folder) in partitions
        ]
        reader = self.spark.read.schema(schema).option(
            "basePath", self.versions.data_path
        )
        return reader.parquet(*paths).selectExpr(*schema.names)

    def _rewrite(
        self, partitions: set[str], transform: Callable[[DataFrame], DataFrame], **notes
    ) -> None:
        if partitions:
            transformed_df = transform(self.read(partitions).drop(*self.partition_by))
            self._publish(
                self._laid_out(transformed_df),
                self._folders_outside(partitions),
                **notes,
            )

    def _folders_outside(self, partitions: set[str]) -> list[str]:
        folders = self.versions.current.folders
        return [
            folder
            for folder in folders
            if _partition_from_folder(folder) not in partitions
        ]

    def _publish(self, df: DataFrame, kept: list[str], **notes) -> None:
        self._commit(self._write(df), kept, df.schema, **notes)

    def _write(self, df: DataFrame) -> list[str]:
        folder = self.versions.new_folder()
        writer = df.write.partitionBy(*self.partition_by)
        writer.parquet(
            f"{self.versions.data_path}/{folder}",
            compression=get_parquet_codec(self.spark),
        )
        return self.versions.folders_in(folder)

    def _commit(
        self, new_folders: list[str], kept: list[str], schema: StructType, **notes
    ) -> None:
        folders = kept + new_folders
        row_count = self._rows_in(set(folders)) if self._counted and kept else None
        self.versions.publish(
            folders, schema=schema.jsonValue(), row_count=row_count, **notes
        )

    def _rows_in(self, folders: set[str]) -> int:
        """Count rows in `folders`. If a count is recorded, scan only added and removed folders."""
        current = self.versions.current
        recorded_count = self.notes.get("row_count")
        counted_folders, total = (
            (set(), 0)
            if recorded_count is None
            else (set(current.folders), recorded_count)
        )
        for sign, changed in (
            (1, folders - counted_folders),
            (-1, counted_folders - folders),
        ):
            if changed:
                total += (
                    sign
                    * self._rows_of(
                        replace(current, folders=list(changed)), None
                    ).count()
                )
        return total

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Sort globally so a small partition gets one file and a large one spans many tasks."""
        return (
            self._with_partition_columns(df).orderBy(*self._layout)
            if self._layout
            else df
        )

    def _with_partition_columns(self, df: DataFrame) -> DataFrame:
        missing = [name for name in self.partition_by if name not in df.columns]
        return df.selectExpr(
            "*", *(f"{self.partition_by[name]} AS {name}" for name in missing)
        )


def _partition_from_folder(folder: str) -> str:
    return folder.partition("/")[2]
