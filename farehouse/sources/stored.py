"""Plain Parquet tables that any tool can read by path:

    stg_trips/part_month=2024-01/part-....parquet
    stg_trips/part_month=2024-02/part-....parquet
    stg_trips/_common_metadata

`_common_metadata` is the conventional Parquet file for a dataset's schema. Writes go through `outputs`, so a failed
job never loses or duplicates rows, and adding or replacing a month partition never touches the others.
"""

from __future__ import annotations

import io
import json
from collections.abc import Collection
from datetime import datetime
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.functions.clock import year_month
from farehouse.scratch import create_scratch_folder
from farehouse.sources.landing import without_wildcards
from farehouse.sources.literals import create_dataframe
from farehouse.sources.outputs import (
    THIS_RUN,
    OutputFolder,
    WriteStage,
    with_concurrent_writers,
)

MONTH_PARTITION = "part_month"
SCHEMA_FILE = "_common_metadata"

# Metadata keys in SCHEMA_FILE for the Spark schema and for this library's notes (custom table properties).
SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
NOTES_KEY = b"farehouse.notes"

# Hexadecimal IDs make up most of a trip's bytes; Zstandard halves them, while Snappy cannot compress them at all.
# Each open file buffers one row group in memory.
MONTHLY_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 32 << 20,
}


class StoredTable:
    """A Parquet table at `path`, optionally partitioned by the month of the `by_month_of` column.

    Months are formatted as `YYYY-MM`. Each write returns the written rows, read back from storage, and can commit
    `notes` (custom table properties) with them. Rows are first rebalanced by month to produce few, evenly sized files;
    pass `clustered=True` to skip the shuffle if each task's rows already span only a month or two. A DataFrame can no
    longer be read once its partitions have been replaced.
    """

    def __init__(
        self, spark: SparkSession, path: str, by_month_of: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._by_month_of = by_month_of
        self._folder = OutputFolder(spark, path)

    def exists(self) -> bool:
        return self.schema() is not None

    def schema(self) -> StructType | None:
        """Return the table schema, or None before the first write.

        For a table written by another tool, the schema is inferred from the latest month partition.
        """
        if schema_json := self._metadata().get(SCHEMA_KEY):
            return StructType.fromJson(json.loads(schema_json))
        months = self.months()
        return (
            self.spark.read.parquet(
                f"{self.path}/{_format_month_partition(months[-1])}"
            ).schema
            if months
            else None
        )

    def notes(self) -> dict[str, Any]:
        """Return the latest value of each custom table property."""
        return json.loads(self._metadata().get(NOTES_KEY, "{}"))

    def month_versions(self) -> dict[str, str]:
        """Return a version per month that changes whenever its rows may have, even if the table is recreated."""
        versions = self.notes().get("month_versions", {})
        return {month: versions.get(month, "") for month in self.months()}

    def months(self, since: datetime | None = None) -> list[str]:
        """List the months that have rows in ascending order, optionally starting from the month of `since`."""
        self._folder.settle()
        return [
            month
            for month in self._months_in(self.path)
            if not since or month >= f"{since:%Y-%m}"
        ]

    def data_files(self, month: str) -> dict[str, int]:
        """Map the name of each Parquet file in a month partition to its size in bytes."""
        sizes = self._folder.files.sizes(
            f"{self.path}/{_format_month_partition(month)}"
        )
        return {name: size for name, size in sizes.items() if _is_data_file(name)}

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given months without listing files in other partitions."""
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        return self._scan(
            [month for month in self.months() if months is None or month in months],
            schema,
        )

    def read_files(self, month: str, file_names: Collection[str]) -> DataFrame:
        """Read specific files from a month partition, using the names returned by `data_files`."""
        paths = (
            without_wildcards(f"{self.path}/{_format_month_partition(month)}/{name}")
            for name in file_names
        )
        return self.spark.read.schema(self.schema()).parquet(*paths)

    def read_or_empty(
        self, schema: StructType, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it does not exist yet."""
        return (
            self.read(months)
            if self.exists()
            else create_dataframe(self.spark, [], schema)
        )

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by month for a `clustered` write. A large month is still spread over many tasks."""
        if self._by_month_of is None:
            return df
        return self._dated(df).hint("rebalance", MONTH_PARTITION).drop(MONTH_PARTITION)

    def rows_and_files(self, df: DataFrame) -> tuple[int, int]:
        """Return the row count of `df` and the number of files a `clustered` write would produce."""
        partition_cols = [year_month(self._by_month_of)] if self._by_month_of else []
        rows_per_file_df = (
            df.withColumn("_task", spark_partition_id())
            .groupBy("_task", *partition_cols)
            .count()
        )
        return tuple(
            rows_per_file_df.selectExpr("coalesce(sum(count), 0)", "count(*)").first()
        )

    def replace(
        self, df: DataFrame, clustered: bool = False, **notes: Any
    ) -> DataFrame:
        """Overwrite the table's data and schema with `df`."""
        return self._write(
            df, self._folder.entries(_is_data_file), {}, clustered, notes
        )

    def append(self, df: DataFrame, clustered: bool = False, **notes: Any) -> DataFrame:
        """Append `df`, creating the table if it does not exist."""
        return self.replace_months(df, (), clustered, **notes)

    def replace_months(
        self,
        df: DataFrame,
        months: Collection[str],
        clustered: bool = False,
        **notes: Any,
    ) -> DataFrame:
        """Overwrite the given month partitions with `df`.

        `df` must contain every existing column with the same type. Extra columns are added to the table schema and
        read as null for existing rows.
        """
        input_types = {field.name: field.dataType for field in df.schema}
        if mismatched_cols := [
            field.name
            for field in self.schema() or ()
            if input_types.get(field.name) != field.dataType
        ]:
            raise ValueError(
                f"Rows for {self.path} lack or retype its columns {', '.join(mismatched_cols)}"
            )
        partitions = set(map(_format_month_partition, months))
        retained_versions = {
            month: version
            for month, version in self.month_versions().items()
            if month not in months
        }
        return self._write(
            df,
            self._folder.entries(_is_data_file, lambda name: name in partitions),
            retained_versions,
            clustered,
            notes,
        )

    def _write(
        self,
        df: DataFrame,
        replaced: dict[str, bool],
        retained_versions: dict[str, str],
        clustered: bool,
        notes: dict[str, Any],
    ) -> DataFrame:
        old_notes = self.notes()
        if self._folder.files.exists(f"{self.path}/{SCHEMA_FILE}"):
            replaced = replaced | {SCHEMA_FILE: old_notes.get("run") == THIS_RUN}
        with self._folder.replacing(replaced) as stage:
            self._write_rows(df, stage, clustered)
            new_versions = dict.fromkeys(self._months_in(stage.folder), stage.write_id)
            self._write_schema(
                df.schema,
                stage,
                old_notes
                | {"run": THIS_RUN, "month_versions": retained_versions | new_versions}
                | notes,
            )
        return self._scan(new_versions, df.schema, stage.write_id)

    def _write_rows(self, df: DataFrame, stage: WriteStage, clustered: bool) -> None:
        if self._by_month_of is None:
            stage.writer(df).parquet(stage.folder)
            return
        with_month_df = self._dated(df)
        clustered_df = with_concurrent_writers(
            with_month_df
            if clustered
            else with_month_df.hint("rebalance", MONTH_PARTITION)
        )
        stage.writer(clustered_df).options(**MONTHLY_WRITE_OPTIONS).partitionBy(
            MONTH_PARTITION
        ).parquet(stage.folder)

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn(MONTH_PARTITION, year_month(self._by_month_of))

    def _write_schema(
        self, schema: StructType, stage: WriteStage, notes: dict[str, Any]
    ) -> None:
        # Every operation reads this file, and storing Arrow's own copy of the schema and notes would triple its size.
        with pq.ParquetWriter(
            buffer := io.BytesIO(), to_arrow_schema(schema), store_schema=False
        ) as writer:
            writer.add_key_value_metadata(
                {SCHEMA_KEY: schema.json(), NOTES_KEY: json.dumps(notes)}
            )
        self._folder.files.write_bytes(
            f"{stage.folder}/{SCHEMA_FILE}", buffer.getvalue()
        )

    def _scan(
        self, months: Collection[str], schema: StructType, write_id: str = ""
    ) -> DataFrame:
        folders = (
            [f"{self.path}/{_format_month_partition(month)}" for month in months]
            if self._by_month_of
            else [self.path]
        )
        if not folders:
            return create_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *folders, pathGlobFilter=f"*{write_id}*.parquet"
        )

    def _months_in(self, folder: str) -> list[str]:
        prefix = _format_month_partition("")
        return [
            name.removeprefix(prefix)
            for name in self._folder.files.children(folder)
            if name.startswith(prefix)
        ]

    def _metadata(self) -> dict[bytes, bytes]:
        self._folder.settle()
        path = f"{self.path}/{SCHEMA_FILE}"
        fs = self._folder.files
        return (
            (pq.read_metadata(io.BytesIO(fs.read_bytes(path))).metadata or {})
            if fs.exists(path)
            else {}
        )


def create_scratch_table(
    spark: SparkSession, by_month_of: str | None = None
) -> StoredTable:
    """Return a new, unwritten table in the shared scratch folder, which lasts until the application ends."""
    return StoredTable(spark, create_scratch_folder(spark), by_month_of)


def count_rows_per_month(df: DataFrame, timestamp_col: str) -> dict[str, int]:
    """Count rows per month, in ascending month order. The keys are the partitions that writing `df` would touch."""
    return dict(sorted(df.groupBy(year_month(timestamp_col)).count().collect()))


def _format_month_partition(month: str) -> str:
    return f"{MONTH_PARTITION}={month}"


def _is_data_file(name: str) -> bool:
    return name.endswith(".parquet") and not name.startswith(("_", "."))
