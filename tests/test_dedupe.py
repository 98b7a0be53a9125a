from __future__ import annotations

import pytest

from farehouse.operators import dedupe
from farehouse.operators.sizing import BROADCAST_ROWS_SETTING
from farehouse.session import clone_session
from tests.comparing import values


def test_candidate_matches_are_pruned_when_keys_exceed_broadcast_limit(spark):
    session = clone_session(spark, {BROADCAST_ROWS_SETTING: "100"})
    candidate_ids = set(
        values(
            dedupe.find_candidate_matches(
                session.range(10_000), session.range(0, 10_000, 25), ["id"]
            ),
            "id",
        )
    )
    assert candidate_ids >= set(range(0, 10_000, 25))
    assert len(candidate_ids) < 800


@pytest.mark.parametrize("limit", ["0", "10", "1000"])
def test_duplicate_split_assigns_each_row_to_exactly_one_output(spark, limit):
    ids_df = clone_session(spark, {BROADCAST_ROWS_SETTING: limit}).range(1000)
    keyed_df = ids_df.selectExpr("id", "nullif(id % 950, 7) AS key")
    candidate_ids, unique_ids = (
        values(df, "id") for df in dedupe.split_candidate_duplicates(keyed_df, ["key"])
    )
    assert sorted(candidate_ids + unique_ids) == list(range(1000))
    assert set(candidate_ids) >= {*range(50), *range(950, 1000)}
