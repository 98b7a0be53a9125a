"""Update a folder of plain files by staging new files and swapping them in.

Overwriting in place loses rows if a job fails midway, and prevents reading the data being replaced. New files are
therefore written to a hidden staging folder and then renamed into place. A failed write changes nothing, and an
interrupted swap is completed the next time the folder is opened. Concurrent writers are not supported.

Replaced files are deleted only if the current run wrote them. All others remain in the hidden folder, invisible to
readers, until their owner removes it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from farehouse.session import with_session_settings
from farehouse.sources.filesystem import FileSystem

THIS_RUN = uuid.uuid4().hex[:12]
FILE_PREFIX = "part-farehouse-"
WORK_PREFIX = "_write-"
SWAP_FILE = "_swap.json"

# A task writes to this many partition folders concurrently. Beyond that, it falls back to sorting its remaining rows.
MAX_OPEN_FILES = 32


@dataclass(frozen=True)
class WriteStage:
    """The staging folder for one write, and the `write_id` embedded in its file names."""

    folder: str
    write_id: str

    def writer(self, df: DataFrame) -> DataFrameWriter:
        df_writer = df.write.option(
            "mapreduce.output.basename", FILE_PREFIX + self.write_id
        )
        return df_writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Configure `df` so that each task of a partitioned write sends its rows directly to the output files.

    By default a task buffers all its rows to sort them by partition, and a union of single-task inputs runs as one task.
    """
    settings = {
        "maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
        "unionOutputPartitioning": "false",
    }
    return with_session_settings(
        df, {f"spark.sql.{name}": value for name, value in settings.items()}
    )


def is_library_file(name: str) -> bool:
    return name.startswith(FILE_PREFIX)


class OutputFolder:
    """Manages the data files stored directly under `path` or in `column=value` partition folders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, path)

    def entries(
        self,
        is_data_file: Callable[[str], bool],
        name_filter: Callable[[str], bool] = bool,
    ) -> dict[str, bool]:
        """Map the relative path of each data entry to whether the current run wrote it.

        `name_filter` selects top-level names. A folder containing only data files is a single entry.
        """
        self.settle()
        entries = {}
        for name in filter(name_filter, self.files.children(self.path)):
            children = (
                self.files.children(f"{self.path}/{name}") if "=" in name else [name]
            )
            data_files = {
                child: child.startswith(FILE_PREFIX + THIS_RUN)
                for child in children
                if is_data_file(child)
            }
            if data_files and len(data_files) == len(children):
                entries[name] = all(data_files.values())
            else:
                entries |= {
                    f"{name}/{child}": from_this_run
                    for child, from_this_run in data_files.items()
                }
        return entries

    @contextmanager
    def replacing(self, entries: Mapping[str, bool]) -> Iterator[WriteStage]:
        """Yield a staging area and, on success, replace `entries` with its files. Other files are left in place."""
        write_id = f"{THIS_RUN}-{uuid.uuid4().hex[:8]}"
        try:
            yield WriteStage(f"{self._work(write_id)}/new", write_id)
        except Exception:
            self.files.delete(self._work(write_id))
            raise
        self.files.create_text(
            f"{self.path}/{SWAP_FILE}",
            json.dumps({"write_id": write_id, "replaced": entries}),
        )
        self._swap(write_id, entries)

    def settle(self) -> None:
        """Complete an interrupted swap, if there is one."""
        if self.files.exists(f"{self.path}/{SWAP_FILE}"):
            self._swap(**json.loads(self.files.read_bytes(f"{self.path}/{SWAP_FILE}")))

    def unused(self) -> list[str]:
        """List the hidden folders of replaced files and abandoned writes, safe to delete while no job is writing."""
        self.settle()
        return [
            f"{self.path}/{name}"
            for name in self.files.children(self.path)
            if name.startswith(WORK_PREFIX)
        ]

    def _swap(self, write_id: str, replaced: Mapping[str, bool]) -> None:
        work_dir = self._work(write_id)
        for name in replaced:
            if not self.files.exists(f"{work_dir}/old/{name}"):
                self.files.move(f"{self.path}/{name}", f"{work_dir}/old/{name}")
        self.files.merge(f"{work_dir}/new", self.path)
        self.files.move(f"{self.path}/{SWAP_FILE}", f"{work_dir}/{SWAP_FILE}")
        if write_id.startswith(THIS_RUN):
            deletable_paths = [
                f"{work_dir}/old/{name}"
                for name, from_this_run in replaced.items()
                if from_this_run
            ]
            for path in (
                [work_dir] if len(deletable_paths) == len(replaced) else deletable_paths
            ):
                self.files.delete(path)

    def _work(self, write_id: str) -> str:
        return f"{self.path}/{WORK_PREFIX}{write_id}"
