"""Read and write datasets as folders of CSV with headers, for exchange with tools outside Spark."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ripplewatch.operators.deliveries import clean_readings
from ripplewatch.sources.storage import Folder

# Use RFC 4180 quoting and disable trimming so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_dataset(df: DataFrame, folder: Folder) -> None:
    """Write ``df`` as CSV, overwriting any previous export. Invalid readings become empty fields."""
    clean_readings(df).write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder.path)


def read_csv_dataset(folder: Folder, schema: StructType) -> DataFrame:
    """Read a CSV dataset, failing on any file whose header or values do not match ``schema``."""
    # Strings may contain line breaks. Without string columns the files stay splittable.
    has_string_columns = any(
        field.dataType.simpleString() == "string" for field in schema
    )
    reader = folder.spark.read.schema(schema).options(**_CSV_OPTIONS)
    df = reader.csv(
        folder.path, enforceSchema=False, mode="FAILFAST", multiLine=has_string_columns
    )
    return clean_readings(df)
