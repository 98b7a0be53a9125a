"""A permissive reader for hand-edited zone files that quarantines malformed lines instead of failing.

Spark's CSV reader silently repairs unclosed quotes and does not report why it rejects a record.
The file is therefore read as text, and each line's structure is validated separately from parsing with `from_csv`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, regexp_replace, when

from farehouse.sources.csv_files import QUOTE_OPTIONS

CSV_SCHEMA = "locationid string, borough string, zone string, service_zone string"

_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_QUOTED_TEXT_PATTERN}\z"
FOUR_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{3}}\z"
EMPTY_OR_HEADER_PATTERN = r'\A(?:\z|(?:LocationID|"LocationID")(?:,|\z))'
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


class ParsedZoneFile(NamedTuple):
    """Valid rows in the zone lookup schema, and rejected lines with `line_text` and `reason` columns."""

    zones: DataFrame
    rejected: DataFrame


def read_zone_file(spark: SparkSession, path: str) -> ParsedZoneFile:
    """Read a UTF-8 zone file with one record per line.

    Empty lines and headers are skipped anywhere in the file. Empty fields become null. Nothing is
    trimmed or deduplicated.
    """
    line = col("line_text")
    id_text = col("fields.locationid")
    location_id = when(id_text.rlike(INTEGER_PATTERN), id_text.try_cast("bigint"))
    reason = (
        when(line.rlike(UNCLOSED_QUOTE_PATTERN), "open_quote")
        .when(~line.rlike(FOUR_FIELDS_PATTERN), "field_count")
        .when(id_text.isNotNull() & location_id.isNull(), "location_id")
    )
    lines_df = (
        spark.read.text(path, lineSep="\n")
        .select(regexp_replace("value", r"\r\z", "").alias("line_text"))
        .filter(~line.rlike(EMPTY_OR_HEADER_PATTERN))
        .withColumn("fields", from_csv(line, CSV_SCHEMA, QUOTE_OPTIONS))
        .withColumn("reason", reason)
    )
    zones_df = lines_df.filter("reason IS NULL").select(
        location_id.alias("locationid"),
        "fields.borough",
        "fields.zone",
        "fields.service_zone",
    )
    return ParsedZoneFile(
        zones_df, lines_df.filter("reason IS NOT NULL").select("line_text", "reason")
    )
