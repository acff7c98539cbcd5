"""Intermediate tables a job writes for itself in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from drivefit.session import work_folder


class Scratch:
    """A folder of this job's own under the session's work folder.

    Writing an intermediate result cuts its lineage, so a lost executor costs
    one task and not the whole job, and gives later steps exact sizes to plan
    with.  The folder is removed when the Spark session's JVM ends, because
    the DataFrames a job returns may still read from it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{work_folder(spark)}/scratch-{uuid4().hex}"
        self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(self._path(self.folder))
        self._tables = 0

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(name)

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` once and return it as a read of the written files."""
        self._tables += 1
        target = f"{self.folder}/{self._tables}"
        df.write.parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def remove(self) -> None:
        """Remove the folder, once nothing reads from it any more."""
        self._path(self.folder).getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(self._path(self.folder), True)
