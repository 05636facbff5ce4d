"""Exports of a result for download: semicolon-separated text and workbooks.

Both are written by the executors straight to a shared output folder; nothing
passes through the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_engine.schemas import SHEET_DATA_ROWS
from registry_engine.sources import xlsx_writer

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def read_csv_export(spark, path: str) -> DataFrame:
    """Read an export written by :func:`export_csv` back, all columns as text."""
    return (spark.read.option("sep", ";").option("header", "true").option("quote", '"')
            .option("escape", '"').option("multiLine", "true").option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def export_csv(df: DataFrame, out_dir: str) -> DataFrame:
    """Write ``df`` as ``;``-separated UTF-8 text files with a header; return ``(rows, header)``.

    Nulls and empty strings are empty fields; fields holding ``;``, quotes or
    line breaks are quoted with quotes doubled; blanks are kept.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(out_dir)
    header = ";".join(df.columns)
    back = read_csv_export(df.sparkSession, out_dir)
    return back.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(header).alias("header"))


def export_xlsx(df: DataFrame, out_dir: str, sheet_name: str = "Empresas",
                max_rows: int = SHEET_DATA_ROWS) -> DataFrame:
    """Write ``df`` as workbooks of one text-only sheet each; return ``(workbook, rows)``.

    Each partition streams its rows into workbooks of at most ``max_rows``
    data rows under a header row.  The list of workbooks is written next to
    them, so the files are produced exactly once.
    """
    columns = list(df.columns)
    books = os.path.join(out_dir, "workbooks")

    def run(batches):
        return xlsx_writer.write_partition(batches, books, columns, sheet_name, max_rows)

    listing = os.path.join(out_dir, "_workbooks")
    df.mapInPandas(run, "workbook string, rows bigint").write.mode("overwrite").parquet(listing)
    return df.sparkSession.read.parquet(listing)
