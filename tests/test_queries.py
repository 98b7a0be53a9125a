"""Run every catalog query on several datasets and compare the result with its SQL spec, if it has one."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from farehouse.catalog import QUERIES
from farehouse.operators.sizing import BROADCAST_ROWS_SETTING
from farehouse.session import clone_session
from farehouse.specs import has_spec, render_spec
from tests.awkward import write_edge_case_tables
from tests.builders import write_source_tables
from tests.comparing import assert_same_rows, run_sql
from tests.plans import PlanRecorder, recorded_plans

# Restrict broadcasting so that small tables exercise the same code paths as large ones.
MINIMAL_BROADCAST_CONF = {
    BROADCAST_ROWS_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class QueryOutcome(NamedTuple):
    columns: list[str]
    rows: list[tuple]
    plan: str
    expected: tuple[list[str], list[tuple]] | None


def run_query(
    spark: SparkSession,
    recorder: PlanRecorder,
    name: str,
    data_dir: str,
    settings: dict[str, str],
) -> QueryOutcome:
    session = clone_session(spark, settings)
    result_df = QUERIES[name](session, data_dir)
    rows = result_df.collect()
    expected = run_sql(render_spec(name), data_dir) if has_spec(name) else None
    return QueryOutcome(result_df.columns, rows, recorder.text(session), expected)


@pytest.fixture(scope="module")
def outcomes(
    spark, small_tables, tmp_path_factory, request
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since each uses only one core on tables this small."""
    scenarios = {
        "supplied": (small_tables, {}),
        "awkward": (write_edge_case_tables(tmp_path_factory.mktemp("awkward")), {}),
        "awkward_unbroadcast": (
            write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=2),
            MINIMAL_BROADCAST_CONF,
        ),
        "empty": (write_source_tables(tmp_path_factory.mktemp("empty")), {}),
    }
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    )
    pool = ThreadPoolExecutor(6)
    with recorded_plans() as recorder:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, spark, recorder, case["name"], *scenarios[case["tables"]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "tables", ["supplied", "awkward", "awkward_unbroadcast", "empty"]
)
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name, tables):
    outcome = outcomes[name, tables].result()
    assert outcome.rows or tables != "supplied"
    for forbidden_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert forbidden_operator not in outcome.plan
    if outcome.expected:
        assert outcome.columns == outcome.expected[0]
        assert_same_rows(outcome.rows, outcome.expected[1])
