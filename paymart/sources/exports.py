"""CSV exports that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting, without trimming whitespace. Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV export at `path`. Row order is preserved when the part files are read in filename order."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing on any record that does not match `schema`."""
    # An empty field is always read as null. Override `nullValue` so that a quoted empty string is not read as null too.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue="\0", multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path)
