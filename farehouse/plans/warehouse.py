"""Build and validate the ten warehouse models in one run, from raw files to the star schema and tier history."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.file_names import TRIP_FILE_GLOB, file_month_text
from farehouse.models.demand import (
    CurrentMonth,
    get_current_demand,
    build_demand_summary,
    sort_for_report,
    monthly_demand,
)
from farehouse.models.dimensions import build_date_dimension, stage_zones
from farehouse.models.staging import LATEST_VALID_PICKUP, STAGED_COLUMNS
from farehouse.models.trips import enrich_trips, build_trip_facts
from farehouse.plans.derived import MonthlyDerivedTable
from farehouse.plans.loading import load_new_trips
from farehouse.plans.snapshots import take_monthly_snapshots, take_snapshot
from farehouse.quality.checks import CheckResult, run_checks, get_worst_status
from farehouse.quality.suite import warehouse_checks
from farehouse.session import map_concurrently, run_concurrently
from farehouse.sources import schemas
from farehouse.sources.csv_files import read_csv
from farehouse.sources.landing import LandingFolder, make_start_month_filter
from farehouse.sources.literals import create_dataframe
from farehouse.sources.stored import StoredTable

log = logging.getLogger(__name__)

# The publisher's filename for the zone lookup, stored alongside the trip files.
ZONE_FILE = "taxi_zone_lookup.csv"

# Models in build order, mapped to their upstream dependencies. Models in the same layer are built concurrently.
LAYERS: tuple[dict[str, tuple[str, ...]], ...] = (
    {"stg_trips": (), "stg_zones": (), "dim_dates": ()},
    {"int_trips_enriched": ("stg_trips", "stg_zones")},
    {
        "fct_trips": ("int_trips_enriched",),
        "int_zone_monthly_demand": ("int_trips_enriched",),
        "dim_zones": ("stg_zones",),
    },
    {"int_zone_current_demand": ("int_zone_monthly_demand",)},
    {
        "mart_zone_demand_summary": ("int_zone_monthly_demand", "dim_zones"),
        "zone_demand_tier_snapshot": ("int_zone_current_demand",),
    },
)
MODELS = tuple(model for layer in LAYERS for model in layer)
VIEWS = (
    "stg_zones",
    "int_trips_enriched",
    "int_zone_monthly_demand",
    "int_zone_current_demand",
)
TABLES = tuple(model for model in MODELS if model not in VIEWS)
TRIP_TABLES = ("stg_trips", "fct_trips")
DEMAND_CACHE = "monthly_demand_cache"
SETTINGS_TABLE = "settings"


@dataclass(frozen=True)
class BuildOptions:
    """Options for a warehouse build. Neither timestamp uses the system clock, so reruns are deterministic.

    stamp: Snapshot timestamp from which new tier versions are valid.
    latest_valid_pickup: Cutoff after which pickups are treated as corrupt.
    full_refresh: Reload all files instead of appending to the staging table. The tier history is preserved.
    gated: Validate each model before building downstream models, and skip them if it fails.
    models: Build only these models, reading their upstream dependencies as currently stored.
    current_month: How the tier history selects the current month from now on. Defaults to the previous
        setting, initially the busiest month.
    check_since: Limit trip-level checks to this timestamp's month and later. By default all trips are checked.
    """

    stamp: datetime
    latest_valid_pickup: datetime = LATEST_VALID_PICKUP
    full_refresh: bool = False
    gated: bool = False
    models: Collection[str] = MODELS
    current_month: CurrentMonth | None = None
    check_since: datetime | None = None


@dataclass
class Build:
    """Check results for each built model, and the names of skipped models."""

    warehouse: Warehouse
    verdicts: dict[str, list[CheckResult]] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    def status(self, model: str) -> str:
        """Return `skipped` if the model was skipped, otherwise its most severe check status."""
        return (
            "skipped"
            if model in self.skipped
            else get_worst_status(self.verdicts.get(model, []))
        )

    @property
    def failed(self) -> bool:
        """Whether any check ended in an error. Warnings do not count."""
        return any(self.status(model) == "error" for model in self.verdicts)


class Warehouse:
    """Tables stored under `folder`, plus views over those tables and the raw zone lookup."""

    def __init__(self, folder: str, zone_lookup: DataFrame) -> None:
        self.spark = zone_lookup.sparkSession
        self.folder = folder.rstrip("/")
        self._zones = stage_zones(zone_lookup)
        staging = self.table("stg_trips")
        self._facts = MonthlyDerivedTable(
            staging,
            lambda trips: build_trip_facts(_drop_audit_columns(trips)),
            self.table("fct_trips"),
        )
        # Materialize monthly demand; otherwise three models and their checks would each scan all trips.
        demand_cache = StoredTable(
            self.spark, f"{self.folder}/{DEMAND_CACHE}", by_month_of="month"
        )
        self._demand = MonthlyDerivedTable(staging, monthly_demand, demand_cache)

    def table(self, model: str) -> StoredTable:
        partition_column = "pickup_datetime" if model in TRIP_TABLES else None
        return StoredTable(self.spark, f"{self.folder}/{model}", partition_column)

    def current_month(self) -> CurrentMonth:
        """Return the current-month setting. It is persisted with the tables so all readers use the same value."""
        settings = self.table(SETTINGS_TABLE)
        return settings.read().first().current_month if settings.exists() else "busiest"

    def read(self, model: str, trips_since: datetime | None = None) -> DataFrame:
        """Read a table or view. `trips_since` limits trip-level models to that month and later."""
        table = self.table(model)
        match model:
            case "stg_trips" | "fct_trips":
                return table.read(table.months(trips_since))
            case "stg_zones":
                return self._zones
            case "int_trips_enriched":
                return enrich_trips(
                    _drop_audit_columns(self.read("stg_trips", trips_since)),
                    self._zones,
                )
            case "int_zone_monthly_demand":
                return self._demand.current()
            case "int_zone_current_demand":
                return get_current_demand(self._demand.current(), self.current_month())
            case "mart_zone_demand_summary":
                return sort_for_report(table.read())
        return table.read()

    def register(self, models: Iterable[str] = MODELS) -> None:
        """Register the current state of each model as a temporary view in this Spark session."""
        map_concurrently(
            self.spark,
            lambda model: self.read(model).createOrReplaceTempView(model),
            models,
        )

    def build(self, raw_df: DataFrame, options: BuildOptions) -> Build:
        """Update the models from raw trips and run their checks. Handles both initial and incremental builds."""
        if not options.gated:
            return Build(self, self._build_ungated(raw_df, options, LAYERS))
        check_models = partial(
            self.check,
            latest_valid_pickup=options.latest_valid_pickup,
            since=options.check_since,
        )
        build = Build(self)
        for layer in LAYERS:
            for model, parents in layer.items():
                if any(
                    build.status(parent) in ("error", "skipped") for parent in parents
                ):
                    build.skipped.append(model)
            runnable_models = [
                model
                for model in layer
                if model in options.models and model not in build.skipped
            ]
            build.verdicts |= check_models(
                self.update(raw_df, replace(options, models=runnable_models))
            )
        return build

    def update(self, raw_df: DataFrame, options: BuildOptions) -> list[str]:
        """Update the selected models without running checks, and return their names."""
        self._follow(options.current_month)
        for layer in LAYERS:
            selected_models = [model for model in layer if model in options.models]
            map_concurrently(
                self.spark,
                lambda model: self._update_model(model, raw_df, options),
                selected_models,
            )
        return [model for model in MODELS if model in options.models]

    def replay(
        self,
        raw_df: DataFrame,
        last_month: str | None = None,
        latest_valid_pickup: datetime = LATEST_VALID_PICKUP,
        current_month: CurrentMonth | None = None,
    ) -> DataFrame:
        """Extend the staging table and tier history as if a build ran after each file month through `last_month`.

        Returns the full tier history, whereas a bulk build records only one version per zone. A valid trip falls
        within its file's month, so months are independent and load in a single job. Each step resumes from stored
        state, so an interrupted call can be completed by rerunning it, and a regular build can continue from there.
        """
        self._follow(current_month)
        if last_month:
            raw_df = raw_df.filter(file_month_text("filename") <= last_month)
        load_new_trips(raw_df, self.table("stg_trips"), latest_valid_pickup)
        self._demand.refresh()
        history_table = self.table("zone_demand_tier_snapshot")
        return take_monthly_snapshots(
            self._demand.target, history_table, self.current_month()
        )

    def check(
        self,
        models: Collection[str] = MODELS,
        latest_valid_pickup: datetime = LATEST_VALID_PICKUP,
        since: datetime | None = None,
    ) -> dict[str, list[CheckResult]]:
        """Run all checks declared for the models without stopping on failures. Does not modify any data."""
        checks = warehouse_checks(latest_valid_pickup)
        read_model = partial(self.read, trips_since=since)
        results = map_concurrently(
            self.spark,
            lambda model: run_checks(model, checks.get(model, ()), read_model),
            models,
        )
        for result in chain.from_iterable(results):
            log.log(
                logging.WARNING if result.failures else logging.INFO,
                "%s %s(%s): %d failures, %s",
                *result,
            )
        return dict(zip(models, results, strict=True))

    def _build_ungated(
        self,
        raw_df: DataFrame,
        options: BuildOptions,
        layers: Sequence[Collection[str]],
    ) -> dict[str, list[CheckResult]]:
        """Run each layer's checks concurrently with downstream builds, most of which underutilize the cluster."""
        if not layers:
            return {}
        built_models = self.update(
            raw_df,
            replace(
                options,
                models=[model for model in layers[0] if model in options.models],
            ),
        )
        layer_results, downstream_results = run_concurrently(
            self.spark,
            partial(
                self.check,
                built_models,
                options.latest_valid_pickup,
                options.check_since,
            ),
            partial(self._build_ungated, raw_df, options, layers[1:]),
        )
        return layer_results | downstream_results

    def _follow(self, current_month: CurrentMonth | None) -> None:
        if current_month and current_month != self.current_month():
            self.table(SETTINGS_TABLE).replace(
                create_dataframe(self.spark, [(current_month,)], "current_month string")
            )

    def _update_model(
        self, model: str, raw_df: DataFrame, options: BuildOptions
    ) -> None:
        table = self.table(model)
        match model:
            case "stg_trips":
                load_new_trips(
                    raw_df, table, options.latest_valid_pickup, options.full_refresh
                )
            case "fct_trips":
                self._facts.refresh()
            case "int_zone_monthly_demand":
                self._demand.refresh()
            case "dim_zones":
                table.replace(self._zones)
            case "dim_dates":
                table.replace(build_date_dimension(self.spark))
            case "mart_zone_demand_summary":
                table.replace(
                    build_demand_summary(
                        self.read("int_zone_monthly_demand"), self.read("dim_zones")
                    )
                )
            case "zone_demand_tier_snapshot":
                take_snapshot(
                    self.read("int_zone_current_demand"), table, options.stamp
                )


def _drop_audit_columns(stored_trips: DataFrame) -> DataFrame:
    """Select the staged trip columns, dropping the audit columns."""
    return stored_trips.selectExpr(*STAGED_COLUMNS)


def open_warehouse(
    spark: SparkSession, raw_folder: str, warehouse_folder: str
) -> Warehouse:
    """Open a new or existing warehouse, using the zone lookup in `raw_folder`."""
    return Warehouse(
        warehouse_folder,
        read_csv(spark, f"{raw_folder}/{ZONE_FILE}", schemas.ZONE_LOOKUP_SCHEMA),
    )


def read_raw_trips(
    spark: SparkSession, raw_folder: str, file_pattern: str = TRIP_FILE_GLOB
) -> DataFrame:
    """Read all files that match the pattern and have a month in their name, regardless of schema."""
    return LandingFolder(spark, raw_folder, file_pattern).read(
        make_start_month_filter()
    )


def build_warehouse(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str,
    options: BuildOptions,
    file_pattern: str = TRIP_FILE_GLOB,
) -> Build:
    """Build or update the warehouse from the trip files and zone lookup in `raw_folder`.

    The built models are registered as temporary views in the Spark session.
    """
    warehouse = open_warehouse(spark, raw_folder, warehouse_folder)
    build = warehouse.build(read_raw_trips(spark, raw_folder, file_pattern), options)
    warehouse.register(build.verdicts)
    return build


def replay_warehouse(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str,
    last_month: str | None = None,
    file_pattern: str = TRIP_FILE_GLOB,
) -> DataFrame:
    """Initialize a warehouse by replaying the raw trip files through `last_month`, and return the tier history."""
    raw_df = read_raw_trips(spark, raw_folder, file_pattern)
    return open_warehouse(spark, raw_folder, warehouse_folder).replay(
        raw_df, last_month
    )
