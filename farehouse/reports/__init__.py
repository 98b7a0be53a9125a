"""Reports for analysts. Each aggregates trips before joining name lookups and applying window functions."""
