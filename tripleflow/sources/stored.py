"""Tables that jobs keep in storage: written whole, added to, or replaced version by version."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tripleflow.session import distinct_rows
from tripleflow.terms import TRIPLE_COLUMNS


def store(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> DataFrame:
    """Write a table as Parquet and return it read back from storage."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing is stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def insert_new(df: DataFrame, path: str, keys=TRIPLE_COLUMNS) -> DataFrame:
    """Append only rows whose key is not stored yet; an existing row is never rewritten.

    Reapplying the same input leaves the table unchanged.
    """
    fresh = distinct_rows(df.select(*keys))
    existing = read_stored(df.sparkSession, path)
    if existing is not None:
        fresh = fresh.join(existing.select(*keys), list(keys), "left_anti")
    fresh.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_version(df: DataFrame, path: str, version: int) -> str:
    """Store ``df`` beside the earlier versions of the table at ``path``; returns its folder.

    Readers keep the version before until this one is complete.
    """
    folder = f"{path}/version={version}"
    df.write.mode("overwrite").parquet(folder)
    return folder


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table that ``write_version`` keeps."""
    jvm = spark._jvm.org.apache.hadoop.fs
    files = jvm.Path(path).getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(jvm.Path(f"{path}/version=*/_SUCCESS"))
    newest = max(int(str(f.getPath().getParent().getName()).partition("=")[2]) for f in files)
    return spark.read.parquet(f"{path}/version={newest}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job wrote itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
