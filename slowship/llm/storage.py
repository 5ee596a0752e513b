"""Tables and files that a job writes for its own later steps.

Everything goes below the shared folder in ``spark.checkpoint.dir``, in a
folder of its own for each run.  Files written inside tasks use pyarrow's file
systems, so local, HDFS and object-store folders work alike.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from slowship.session import run_dir


def written(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` after a round trip through a Parquet table in the shared folder.

    Cuts the lineage, survives lost executors and gives Spark the real size for
    its choice of a join.
    """
    path = run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (a URI or an absolute local path), and the path on it."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme in ("s3a", "s3n"):
        path = f"s3:{rest}"
    elif colon and scheme == "file":
        path = "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(path)
