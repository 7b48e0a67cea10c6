"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clipmart.session import work_dir

_FOLDERS: dict[int, str] = {}  # of the tables that saved() wrote and discard() may take away, by the id of their plan


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once and read from a new folder that all executors share; a lost executor costs nothing
    that was written."""
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    _FOLDERS[id(table)] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete what saved() wrote for these tables, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(id(table)))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
