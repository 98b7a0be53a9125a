from __future__ import annotations

from itertools import count

import pytest

from farehouse.plans.loading import load_new_trips
from farehouse.sources.deliveries import FileBatch
from farehouse.sources.landing import LandingFolder
from farehouse.sources.schemas import TRIP_FILE_SCHEMA, build_schema
from farehouse.streaming.settled_days import SettledDaysStream
from tests.builders import at, raw, trip, write_parquet, zones
from tests.comparing import values


@pytest.fixture
def land(tmp_path):
    """Return a function that writes rows to the landing folder as a new file batch."""
    batch_ids = count()

    def write_batch(*rows, schema=TRIP_FILE_SCHEMA, arrival="2025-01-01"):
        batch_dir = tmp_path / "landing" / str(next(batch_ids))
        for filename in {row["filename"] for row in rows}:
            write_parquet(
                batch_dir / filename,
                [row for row in rows if row["filename"] == filename],
                schema,
            )
        return FileBatch(
            at(arrival),
            frozenset(f"{batch_dir.name}/{row['filename']}" for row in rows),
        )

    return write_batch


@pytest.fixture
def restarted(spark, tmp_path):
    """Return a factory that simulates a restart by creating a new job instance with only persisted state."""
    (tmp_path / "landing").mkdir()
    landing = LandingFolder(spark, f"{tmp_path}/landing")
    return lambda job_cls, *args, **kwargs: job_cls(
        landing, f"{tmp_path}/job", *args, **kwargs
    )


@pytest.mark.parametrize("job", [SettledDaysStream])
def test_jobs_that_depend_on_batch_boundaries_reject_max_bytes_per_batch(
    restarted, job
):
    with pytest.raises(TypeError, match="max_bytes_per_batch"):
        restarted(job, max_bytes_per_batch=1)


def test_day_is_published_after_watermark_passes(land, restarted):
    batches = [
        ["2024-01-10 23:59"],
        ["2024-01-10", "2024-02-11 23:59:59"],
        ["2024-02-12"],
        ["2024-01-10"],
    ]
    published_counts = []
    for pickup_times in batches:
        land(*map(trip, pickup_times))
        restarted(SettledDaysStream).catch_up()
        published_counts.append(
            values(restarted(SettledDaysStream).result(), "valid_rows")
        )
    assert published_counts == [[], [], [2], [2]]
