"""Readers for the landing folder, where trip files arrive at any depth, with varying schemas and among other files.

A trip file is a single Parquet file or, if too large for that, a directory of `part-*` files with the
same name. Its name is its percent-decoded path relative to the landing folder.
Every reader here adds that name to each row as `filename`.
"""

from __future__ import annotations

import io
import posixpath
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from fnmatch import fnmatchcase
from functools import cached_property, reduce
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    replace,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StringType, StructType

from farehouse.functions.file_names import (
    TRIP_FILE_GLOB,
    TRIP_FILE_PREFIX,
    month_in_name,
)
from farehouse.operators.columns import widen_numeric_types
from farehouse.sources.filesystem import FileSystem
from farehouse.sources.literals import create_dataframe
from farehouse.sources.schemas import TRIP_FILE_SCHEMA, build_schema

NameFilter = Callable[[str], bool]

PART_PREFIX = "part-"
MATCH_ALL_PATTERN = "*"

# A file stream ignores files modified this long before the newest one; Spark's default is a week.
MAX_STREAM_FILE_AGE = "36500d"

# Schema of Spark's binaryFile data source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def make_glob_filter(pattern: str = TRIP_FILE_GLOB) -> NameFilter:
    """Return a filter that matches a file's base name against a case-sensitive glob pattern."""
    return lambda name: fnmatchcase(posixpath.basename(name), pattern)


def make_start_month_filter(start_month: str = "0000-00") -> NameFilter:
    """Return a filter that accepts file names whose month is `start_month` or later."""
    return lambda name: (month_in_name(name) or "") >= start_month


def escape_file_name(name: str) -> str:
    """Percent-encode characters that would allow path traversal, be lost in a path or hide the file from Spark."""
    escaped = re.sub(r"^/|(?<=/)/|/$", "%2F", quote(name))
    return re.sub(r"(?<![^/])[._]", lambda match: f"%{ord(match.group()):02X}", escaped)


class LandingFolder:
    """Batch and streaming readers for the files under `path` whose full base name matches `pattern`.

    The pattern supports the `*` and `?` wildcards. Non-matching files are never opened.
    """

    def __init__(
        self, spark: SparkSession, path: str, pattern: str = TRIP_FILE_GLOB
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.pattern = pattern
        self._files = FileSystem(spark, path)
        self._url = self._files.url(path) + "/"

    def find(self, name_filter: NameFilter) -> list[str]:
        """Return the sorted paths of the files whose names pass `name_filter`."""
        listing_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        names = {
            _strip_part_suffix(self._below(url)) for url in listing_df.inputFiles()
        }
        glob_filter = make_glob_filter(self.pattern)
        return sorted(
            f"{self.path}/{name}"
            for name in names
            if glob_filter(unquote(name)) and name_filter(unquote(name))
        )

    def locate(self, names: Iterable[str]) -> list[str]:
        """Return the paths of the named files that exist, without listing the folder."""
        candidates = set()
        for name in filter(make_glob_filter(self.pattern), names):
            is_path_safe = not re.search(r"(^|/)([._/]|$)|[%:]", name)
            candidates |= (
                {escape_file_name(name), name}
                if is_path_safe
                else {escape_file_name(name)}
            )
        return sorted(
            filter(self._files.exists, (f"{self.path}/{name}" for name in candidates))
        )

    def read(
        self, name_filter: NameFilter, schema: StructType = TRIP_FILE_SCHEMA
    ) -> DataFrame:
        """Read the files whose names pass `name_filter`. See `read_files`."""
        return self.read_files(self.find(name_filter), schema)

    def read_files(
        self, paths: Iterable[str], schema: StructType = TRIP_FILE_SCHEMA
    ) -> DataFrame:
        """Read files with differing schemas into one DataFrame with the declared columns.

        Columns are matched by name, missing columns are null, and numeric types are widened to fit every file.
        Spark cannot merge such schemas, so one footer is read per file and files with the same schema share a scan.
        """
        groups = self._by_layout(paths, schema).items()
        dfs = [
            self.spark.read.schema(file_schema).parquet(*map(without_wildcards, files))
            for file_schema, files in groups
        ]
        if not dfs:
            return create_dataframe(
                self.spark, [], build_schema(*schema, filename=StringType())
            )
        return self._united(dfs, schema)

    def stream_files(
        self, paths: Iterable[str], schema: StructType = TRIP_FILE_SCHEMA
    ) -> DataFrame:
        """Stream files with the same schema handling as `read_files`. Requires at least one path."""
        groups = self._by_layout(paths, schema).items()
        dfs = [
            self._stream_reader(file_schema).parquet(without_wildcards(path))
            for file_schema, files in groups
            for path in files
        ]
        return self._united(dfs, schema)

    def stream(
        self,
        schema: StructType = TRIP_FILE_SCHEMA,
        max_bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream each file's rows once, as it arrives. The types in `schema` must be wide enough for all files."""
        df = self._stream_reader(schema, max_bytes_per_batch).parquet(self.path)
        return df.where(self._is_trip_file).withColumn("filename", self._file_name)

    def arrivals(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Stream the path of each new file or part file. Use `read_arrivals` to load a micro-batch's files."""
        files_df = (
            self._stream_reader(BINARY_FILE_SCHEMA, max_bytes_per_batch)
            .format("binaryFile")
            .load(self.path)
        )
        return files_df.where(self._is_trip_file).select("_metadata.file_path")

    def read_arrivals(
        self, batch_df: DataFrame, schema: StructType = TRIP_FILE_SCHEMA
    ) -> DataFrame:
        return self.read_files(
            [f"{self.path}/{self._below(url)}" for (url,) in batch_df.collect()], schema
        )

    def _below(self, url: str) -> str:
        return unquote(urlsplit(url).path.removeprefix(urlsplit(self._url).path))

    def _stream_reader(
        self, schema: StructType | str, max_bytes_per_batch: int | None = None
    ) -> DataStreamReader:
        reader = self.spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge=MAX_STREAM_FILE_AGE
        )
        return (
            reader.option("maxBytesPerTrigger", max_bytes_per_batch)
            if max_bytes_per_batch
            else reader
        )

    def _united(self, dfs: list[DataFrame], schema: StructType) -> DataFrame:
        return widen_numeric_types(
            reduce(
                DataFrame.union,
                (df.withColumn("filename", self._file_name) for df in dfs),
            ),
            schema,
        )

    def _by_layout(
        self, paths: Iterable[str], schema: StructType
    ) -> dict[StructType, list[str]]:
        """Group paths by read schema: `schema` with each file's numeric types. Parts of a file share one schema."""
        parts_by_file = defaultdict(list)
        paths_by_schema = defaultdict(list)
        for path in paths:
            parts_by_file[_strip_part_suffix(path)].append(path)
        for parts in parts_by_file.values():
            types = self._number_types(parts[0])
            paths_by_schema[
                build_schema(
                    **{
                        field.name: types.get(field.name, field.dataType)
                        for field in schema
                    }
                )
            ] += parts
        return paths_by_schema

    def _number_types(self, path: str) -> dict[str, DataType]:
        """Read the numeric column types from a file's Parquet footer.

        A file without a footer yields no types, and fails only when a scan needs its rows.
        """
        file = self._files.first_file(path, PART_PREFIX)
        trailer = self._files.read_bytes(file, last=8) if file else b""
        if not trailer.endswith(b"PAR1"):
            return {}
        footer = self._files.read_bytes(
            file, last=8 + int.from_bytes(trailer[:4], "little")
        )
        return {
            field.name.lower(): from_arrow_type(field.type)
            for field in pq.read_schema(io.BytesIO(footer))
            if pa.types.is_signed_integer(field.type)
            or pa.types.is_floating(field.type)
        }

    @cached_property
    def _is_trip_file(self) -> Column:
        """A predicate on the file path only, which Spark pushes down to the file listing."""
        like_pattern = (
            re.sub(r"[\\%_]", r"\\\g<0>", self.pattern)
            .replace("*", "%")
            .replace("?", "_")
        )
        is_match = (
            substring_index(self._file_name, "/", -1).like(like_pattern)
            if self.pattern != MATCH_ALL_PATTERN
            else lit(True)
        )
        return col("_metadata.file_path").contains(TRIP_FILE_PREFIX) & is_match

    @cached_property
    def _file_name(self) -> Column:
        # This runs for every row, so slice by byte offset; a regular expression would triple the scan time.
        url = col("_metadata.file_path")
        base_name = col("_metadata.file_name")
        prefix_len = lit(len(self._url.encode()))
        suffix_len = when(
            base_name.startswith(PART_PREFIX), octet_length(base_name) + 1
        ).otherwise(0)
        name = (
            url.cast("binary")
            .substr(prefix_len + 1, octet_length(url) - prefix_len - suffix_len)
            .cast("string")
        )
        # Percent escapes in the name are double-encoded in the URL.
        escaped = replace(replace(name, lit("%25"), lit("%")), lit("+"), lit("%2B"))
        return coalesce(when(url.contains("%"), try_url_decode(escaped)), name)


def _strip_part_suffix(path: str) -> str:
    return re.sub(f"/{PART_PREFIX}[^/]*$", "", path)


def without_wildcards(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
