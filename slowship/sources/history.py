"""Run histories and reports stored as tables.

Per-batch records are appended by batch id with dynamic partition
overwrite, so writing a batch's record again (a replay) replaces it instead
of adding a copy.  Reading a history that was never written gives an empty
table of the declared schema.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def history_append(df: DataFrame, path: str, key: str = "batch_id") -> None:
    """Append ``df`` to the history at ``path``, replacing records of the
    same ``key`` values already there."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(path))


def history_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a history with a declared schema; a missing history is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def json_history_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON-lines records with a declared schema; blank lines are
    skipped, an unreadable record is an error and a missing file is an empty table."""
    try:
        return (spark.read.schema(schema).option("mode", "FAILFAST").json(path)
                .dropna(how="all"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
