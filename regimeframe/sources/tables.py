"""Reading landed tables, the job workspace and bucketed upserts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from regimeframe.sources.schemas import SCHEMAS


class Tables:
    """Reader of the landed Parquet tables in one folder, each with its declared schema.

    NaN measures become null as they are read, so every later comparison treats a missing
    value the same way.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        if name == "observations":
            df = df.withColumn("value", F.nanvl(F.col("value"), F.lit(None).cast("double")))
        elif name == "market_bars":
            for c in ("open", "high", "low", "close"):
                df = df.withColumn(c, F.nanvl(F.col(c), F.lit(None).cast("double")))
        return df

    def read_raw(self, name: str) -> DataFrame:
        """The table as landed, NaN kept; for quarantine checks that must tell NaN from null."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, or the context's checkpoint folder.

    The library never picks a machine-local folder itself.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and checkpoints")
    return base.rstrip("/")


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder; runs never share files."""
    return f"{shared_folder(spark)}/regimeframe/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if the context has none yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame reused by several jobs, cutting its lineage.

    The data lands in the shared checkpoint folder, so a lost executor does not force the
    whole upstream plan to run again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bucket_of(col: str, buckets: int):
    """Bucket number of a key column, stable across runs."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table folder exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def upsert(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    keys: list[str],
    bucket_key: str,
    buckets: int = 64,
) -> None:
    """Insert or replace ``rows`` by ``keys`` in a Parquet table partitioned by key bucket.

    The table at ``path`` is one this job maintains: its first call creates it, later calls
    replace the files of the buckets they touch.

    Only buckets that receive rows are rewritten (dynamic partition overwrite); every other
    file stays untouched. When the table exists, the merged buckets are checkpointed to the
    session's ``spark.checkpoint.dir`` before the write, so the write never reads the files it
    replaces and a lost executor recomputes from the checkpoint.
    """
    ensure_checkpoint_dir(spark)
    exists = table_exists(spark, path)
    if exists and rows.isEmpty():
        return
    rows = rows.withColumn("bucket", bucket_of(bucket_key, buckets))
    if exists:
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
        current = spark.read.schema(rows.schema).parquet(path).filter(F.col("bucket").isin(touched))
        merged = current.join(rows.select(*keys), keys, "left_anti").unionByName(rows)
        merged = merged.checkpoint(eager=True)
    else:
        merged = rows
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def read_bucketed(spark: SparkSession, path: str, schema: StructType, buckets: list[int] | None = None) -> DataFrame:
    """A table written by :func:`upsert`, or only some of its buckets, without the bucket column.

    A table that does not exist yet, or has no rows, is empty.
    """
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(StructType([*schema.fields, StructField("bucket", IntegerType())])).parquet(path)
    return (table if buckets is None else table.filter(F.col("bucket").isin(buckets))).drop("bucket")
