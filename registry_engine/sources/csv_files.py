"""Extracted registry files read with Spark's own CSV reader.

For members already extracted to shared storage, Spark reads the text in
parallel file splits with no Python involved.  The dialect: no header, ``;``
between fields, double quotes with doubled quotes inside, Latin-1 text, blank
lines skipped.  One extra column beyond the layout catches surplus fields, so
over-long records can be dropped; missing trailing fields read as null; null
tokens are mapped in one projection.

With ``multiline=True`` (the default) quoted line breaks are kept but each
file is read by one task; files known to hold no quoted line breaks can be
read with ``multiline=False`` and are then split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registry_engine.schemas import LAYOUTS, NULL_TOKENS

SURPLUS = "_surplus"
# A null marker no registry field carries, so that an empty surplus field
# still reads as present (empty) and its record is dropped.
_NO_NULL = "\u0000\u0001no-null\u0001\u0000"


def read_layout_csv(spark: SparkSession, paths: str | list[str], table: str,
                    multiline: bool = True) -> DataFrame:
    """The kept records of extracted files of one layout, all columns text."""
    cols = LAYOUTS[table]
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in cols]
                          + [T.StructField(SURPLUS, T.StringType(), True)])
    raw = (spark.read.schema(schema)
           .option("sep", ";").option("header", "false").option("quote", '"')
           .option("escape", '"').option("encoding", "ISO-8859-1")
           .option("multiLine", "true" if multiline else "false")
           .option("mode", "PERMISSIVE").option("nullValue", _NO_NULL)
           .option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(paths))
    kept = raw.where(F.col(SURPLUS).isNull())
    return kept.select(*[F.when(~F.col(c).isin(list(NULL_TOKENS)), F.col(c)).alias(c)
                         for c in cols])
