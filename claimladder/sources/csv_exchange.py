"""Write and read folders of CSV files with headers, in a format that round-trips losslessly.

Nulls are written as empty fields and empty strings as `""`. Quotes are escaped by doubling, and fields containing
line breaks are quoted.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimladder.sources import files

# Most readers cannot split multiline CSV files, so limit the size of each file.
RECORDS_PER_FILE = 2_000_000

# Empty marker file that tells the strict loader a folder uses the export dialect.
EXPORT_MARKER = "_EXPORT"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write rows as CSV to a new folder and add the export marker."""
    rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(folder)
    files.write_text_atomic(rows.sparkSession, f"{folder}/{EXPORT_MARKER}", "")


def read_exported_csv(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the output of `write_csv`, failing if a header or record does not match the schema."""
    # Spark reads `""` as null by default. A `nullValue` that never occurs in the data preserves empty strings.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.csv(
        files.literal(folder),
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
