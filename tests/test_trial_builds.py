from __future__ import annotations

from farehouse.plans import trial_builds
from farehouse.scratch import materialized
from tests.builders import raw, trip, zone_lookup


def test_trips_are_materialized_for_comparison_with_16_byte_ids(
    spark, tmp_path, monkeypatch
):
    trips = [
        trip(),
        trip(),
        trip(vendorid=None, total_amount=None),
        trip("2024-02-10 08:00:00"),
    ]
    raw(spark, trips).write.parquet(f"{tmp_path}/trip_records.parquet")
    zone_lookup(spark).write.parquet(f"{tmp_path}/zone_lookup.parquet")
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(materialized_df := materialized(df))
        return materialized_df

    monkeypatch.setattr(trial_builds, "materialized", materialize_and_record)
    counts_by_model = {
        model: counts
        for model, *counts in trial_builds.incremental_build(
            spark, str(tmp_path)
        ).collect()
    }
    assert counts_by_model["stg_trips"] == counts_by_model["fct_trips"] == [2, 3, 2]
    assert [
        len(row.trip_id)
        for df in materialized_dfs
        if "trip_id" in df.columns
        for row in df.collect()
    ] == [16] * 4
