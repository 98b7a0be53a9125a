"""The physical plans of the jobs that a block of code runs, including those that write or checkpoint."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock
from unittest.mock import patch

from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame


class PlanRecorder:
    """The plans seen so far, by the session that ran them or whose sibling did."""

    def __init__(self) -> None:
        self._seen: list[tuple[SparkSession, str]] = []
        self._origins: dict[SparkSession, SparkSession] = {}
        self._lock = Lock()

    def add(self, rows: DataFrame) -> None:
        plan = rows._jdf.queryExecution().sparkPlan().toString()
        with self._lock:
            self._seen.append((rows.sparkSession, plan))

    def add_sibling(self, origin: SparkSession, sibling: SparkSession) -> SparkSession:
        with self._lock:
            self._origins[sibling] = origin
        return sibling

    def text(self, session: SparkSession | None = None) -> str:
        with self._lock:
            return "\n".join(
                plan
                for owner, plan in self._seen
                if session in (None, owner, self._origins.get(owner))
            )


@contextmanager
def recorded_plans() -> Iterator[PlanRecorder]:
    plans = PlanRecorder()

    def recording(action):
        def run(target, *arguments, **options):
            plans.add(target._df if isinstance(target, DataFrameWriter) else target)
            return action(target, *arguments, **options)

        return run

    def new_session(origin: SparkSession, make=SparkSession.newSession) -> SparkSession:
        return plans.add_sibling(origin, make(origin))

    actions = [
        (DataFrame, name) for name in ("checkpoint", "collect", "count", "toArrow")
    ]
    with ExitStack() as patches:
        patches.enter_context(patch.object(SparkSession, "newSession", new_session))
        for owner, name in [
            *actions,
            (DataFrameWriter, "parquet"),
            (DataFrameWriter, "csv"),
        ]:
            patches.enter_context(
                patch.object(owner, name, recording(getattr(owner, name)))
            )
        yield plans
