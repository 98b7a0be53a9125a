"""Helpers for building large literals."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def collection_literal(values: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal from a single JSON string, since `lit` makes one JVM call per element."""
    return from_json(lit(json.dumps(values)), data_type)
