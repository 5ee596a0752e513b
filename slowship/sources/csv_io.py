"""Headered CSV files: scans that match columns by name, and sinks that read back unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Quotes double inside quoted values, values keep their outer spaces and may hold line breaks.
#: A file with line breaks in values can't be split, so send large inputs as several files.
DIALECT = {"header": True, "quote": '"', "escape": '"', "multiLine": True,
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType,
             time_cols: Sequence[str] = ()) -> DataFrame:
    """Read a headered CSV; columns named in ``schema`` get its types, others stay text.

    Columns come in the file's order.  Text that doesn't fit its type gives null, and so does
    empty text.  ``time_cols`` given as text in the schema are parsed to timestamps
    when present.  A missing path is an error."""
    df = spark.read.options(**DIALECT).csv(path)
    types = {f.name: f.dataType for f in schema}
    text = {c: F.nullif(F.col(f"`{c}`"), F.lit("")) for c in df.columns}
    df = df.select(*[(x.try_cast(types[c]) if c in types else x).alias(c) for c, x in text.items()])
    for c in time_cols:
        if c in df.columns:
            df = df.withColumn(c, F.col(c).try_cast("timestamp_ntz"))
    return df


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV, replacing what is at ``path``."""
    df.write.mode("overwrite").options(**DIALECT).csv(path)
