"""Derived tables that are refreshed incrementally by month partition."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farehouse.operators.columns import SchemaChange
from farehouse.sources.stored import StoredTable


@dataclass(frozen=True)
class MonthlyDerivedTable:
    """A `target` table built by applying `derive` to `source`.

    Each output month must depend only on the same source month. The target records which version of each
    source month it was built from, so recomputing only the changed months is equivalent to a full
    rebuild, usually at the cost of a single month.
    """

    source: StoredTable
    derive: Callable[[DataFrame], DataFrame]
    target: StoredTable

    def refresh(self) -> None:
        """Replace the months changed or deleted in the source, or rebuild the whole table if the schema has changed."""
        versions = self.source.month_versions()
        stale_months = {*versions, *self.target.months()} - self._fresh_months()
        df = self.derive(self.source.read(stale_months))
        if self.target.exists() and SchemaChange.between(
            self.target.schema(), df.schema
        ):
            self.target.replace(
                self.derive(self.source.read()), clustered=True, made_from=versions
            )
        else:
            self.target.replace_months(
                df, stale_months, clustered=True, made_from=versions
            )

    def current(self) -> DataFrame:
        """Return the rows the target would contain after a refresh, without writing anything."""
        fresh_months = self._fresh_months()
        if not fresh_months:
            return self.derive(self.source.read())
        stale_months = set(self.source.months()) - fresh_months
        existing = self.target.read(fresh_months)
        return (
            existing.unionByName(self.derive(self.source.read(stale_months)))
            if stale_months
            else existing
        )

    def _fresh_months(self) -> set[str]:
        processed = self.target.notes().get("made_from", {})
        return {
            month
            for month, version in self.source.month_versions().items()
            if processed.get(month) == version
        }
