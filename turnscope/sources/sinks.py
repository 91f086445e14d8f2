"""Writers for job outputs.

Outputs are overwritten on every run, so rerunning a job after a stop leaves
the same content. Tables that later jobs read back are written as Parquet;
report tables are also exported as headered CSV.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


#: Rows in one CSV file at the utmost. Quoted text may hold line breaks, so a file is read back by one task.
CSV_FILE_ROWS = 250_000


def replace_days(df: DataFrame, path: str, day: str = "day") -> None:
    """Replace the days that ``df`` holds in a Parquet table partitioned by day; other days' files stay.

    Rows are brought together by day first, so that a day has one file, or a
    few where it is large, and not one from every task.
    """
    by_day = df.hint("rebalance", F.col(day))
    by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV, no index column; text with commas, quotes or newlines is quoted with ``"``.

    Nulls are written as empty fields and empty strings as ``""`` so the two
    stay apart on read-back. White space around text is kept. Doubles are written with their full shortest
    round-trip representation. A large table becomes many files of ``CSV_FILE_ROWS`` rows.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a ``write_csv`` export with the given DDL schema.

    An unquoted empty field reads as null and a quoted empty field as the
    empty string; the null marker is set to a character that never occurs
    so that it does not turn empty strings into nulls as well.
    """
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\u0000")
        .schema(schema)
        .csv(path)
    )


def write_json_record(df: DataFrame, path: str) -> None:
    """One-row record as a single JSON object, null fields kept."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def output_path(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)
