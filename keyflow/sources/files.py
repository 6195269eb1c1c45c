"""Text and CSV file tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled sensor CSV: three text columns, labels kept inside the values.
SENSOR_CSV_SCHEMA = "id STRING, timestamp STRING, temperature STRING"

# CSV options that keep fields exactly as written: no header, double quotes
# with doubled quotes inside, blanks kept, empty fields read as null, and
# records ending at a newline only.
RAW_CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "multiLine": "false",
    "enforceSchema": "true",
    "lineSep": "\n",
}


def read_text_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per line (``value STRING``); a bounded or streaming scan."""
    reader = spark.readStream if stream else spark.read
    lines = reader.option("lineSep", "\n").text(path)
    # A carriage return before the newline belongs to the line end; any other
    # is part of the line.
    ended = F.endswith("value", F.lit("\r"))
    return lines.select(F.when(ended, F.expr("left(value, length(value) - 1)")).otherwise(F.col("value")).alias("value"))


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: str = SENSOR_CSV_SCHEMA,
    stream: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Headerless CSV with a declared schema; extra fields are ignored.

    Every line is a row, blank ones too, so the lines are read as text and
    parsed one by one; Spark's CSV files skip blank lines.
    """
    reader = spark.readStream if stream else spark.read
    lines = reader.option("lineSep", "\n").text(path)
    parsed = F.from_csv(F.col("value"), schema, {**RAW_CSV_OPTIONS, **(options or {})})
    return lines.select(parsed.alias("row")).select("row.*")
