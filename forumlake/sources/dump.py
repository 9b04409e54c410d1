"""Read and write CSV dumps, with one directory per table.

The format is RFC 4180 with a header, columns in schema order, and LF line endings.
An empty field is null, and a quoted empty field is the empty string.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from forumlake.sources.specs import TableSpec

CORRUPT_RECORD_COLUMN = "unreadable_line"

# Multiline CSV files are not splittable, so each file is read by a single task.
ROWS_PER_FILE = 500_000

# The default charToEscapeQuoteEscaping would drop a NUL character adjacent to a quote.
_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def write_dump(df: DataFrame, path: str) -> None:
    """Export a DataFrame losslessly as CSV to a new directory."""
    # Cast to string to preserve microseconds, which the writer's timestamp format would truncate.
    string_df = df.select([F.col(name).cast("string") for name in df.columns])
    string_df.write.options(maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS).csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_dump(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a dump with the declared schema, keeping malformed lines in ``CORRUPT_RECORD_COLUMN``.

    The read fails if the header does not match the schema.
    """
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=spec.schema.add(CORRUPT_RECORD_COLUMN, StringType()),
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        multiLine=any(column.data_type == StringType() for column in spec.columns),
        # The default nullValue is the empty string, which would read quoted empty strings as null.
        nullValue=uuid4().hex,
    )
