"""Tables that a job writes on its way, in the folder shared by the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsieve.session import scratch_folder

# Removes a query's shuffle files as soon as the query ends. A written table
# never reads them again, so a long job holds one step's shuffles at a time.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Write ``df`` as Parquet to the new folder ``path`` and free its shuffle files."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class Workspace:
    """Parquet tables of one run of one job, under ``spark.checkpoint.dir``.

    Writing a table cuts its lineage: a lost executor costs the running step
    only. It also forgets how rows were partitioned, which lets Spark split a
    hot key in a later join. ``remove`` deletes a table that this object wrote;
    what a returned DataFrame still reads stays until the caller clears the
    folder.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_folder(spark, purpose)
        self._written: set[str] = set()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}"
        save(df, path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        if name in self._written:
            self._written.discard(name)
            delete_folder(self.spark, f"{self.root}/{name}")
