from __future__ import annotations

import pytest

from farehouse.session import (
    TASK_SIZE_SETTINGS,
    create_small_task_session,
    clone_session,
)
from tests.builders import at

SINGLE_SHUFFLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    ("asked", "kept"),
    [("1g", 2 << 20), ("1MB", 1 << 20), ("64k", 65536), ("500b", 500)],
)
def test_small_task_session_never_increases_configured_task_size(spark, asked, kept):
    session = create_small_task_session(
        clone_session(spark, dict.fromkeys(TASK_SIZE_SETTINGS, asked)), 2 << 20
    )
    assert {session.conf.get(name) for name in TASK_SIZE_SETTINGS} == {str(kept)}
