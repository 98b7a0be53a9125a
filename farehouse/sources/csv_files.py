"""Read and write CSV files with headers so that values round-trip losslessly.

Spark's defaults trim whitespace, escape quotes with a backslash, truncate timestamps to milliseconds and
conflate empty strings with null. Here quotes are doubled, null is an empty field, and an empty string is `""`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Quotes are escaped only by doubling. The parser requires a second escape character and would consume NUL
# as that by default, so use a Unicode noncharacter, which should never appear in the data.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": "\ufdd0"}
CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# An empty unquoted field is always read as null, as is any field equal to `nullValue`.
# Setting `nullValue` to another noncharacter preserves `""` as an empty string.
NULL_SENTINEL = "\ufdd1"


def write_csv(writer: DataFrameWriter, folder: str) -> None:
    """Write a new folder of CSV files, each with its own header."""
    writer.options(**CSV_OPTIONS, timestampNTZFormat=TIME_FORMAT).csv(folder)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, pattern: str = "*"
) -> DataFrame:
    """Read a CSV file, or matching files in a folder, with an explicit schema. Malformed records fail the job."""
    options = {
        **CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": NULL_SENTINEL,
    }
    return (
        spark.read.schema(schema).options(**options).csv(path, pathGlobFilter=pattern)
    )
