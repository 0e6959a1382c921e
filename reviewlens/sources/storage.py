"""Sinks and storage layout for feature tables and models.

Roots are Hadoop URIs (``file://``, ``s3a://``, ``hdfs://``...); input and
output roots may differ.  Tables are written partitioned by label and
replace earlier output; models are saved with overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES_DIR = "data/dados_transformados"
MODELS_DIR = "output"


def join_uri(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def table_uri(root: str, table: str) -> str:
    return join_uri(root, TABLES_DIR, table)


def model_uri(root: str, classifier: str, table: str) -> str:
    return join_uri(root, MODELS_DIR, f"{classifier}_{table}")


def write_partitioned(df: DataFrame, uri: str, partition_col: str = "label") -> None:
    """Write ``df`` as Parquet partitioned by ``partition_col``, replacing earlier output."""
    df.write.mode("overwrite").partitionBy(partition_col).parquet(uri)


def read_partition(spark: SparkSession, uri: str, value: float, partition_col: str = "label") -> DataFrame:
    """Rows of one partition value; the filter prunes every other partition folder."""
    df = spark.read.parquet(uri)
    return df.where(F.col(partition_col) == F.lit(value)).withColumn(
        partition_col, F.col(partition_col).cast("double"))


def save_model(model, uri: str) -> None:
    model.write().overwrite().save(uri)


def version_path(root: str, n: int) -> str:
    return join_uri(root, f"version={n:09d}")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """The versions below ``root`` whose write has finished (Spark's ``_SUCCESS`` marker), in order."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(base, "version=*/_SUCCESS")) or []
    return sorted(int(status.getPath().getParent().getName().split("=", 1)[1]) for status in found)


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished version of a table that is published whole, again and again."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no finished version below {root}")
    return spark.read.parquet(version_path(root, versions[-1]))
