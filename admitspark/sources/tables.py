"""Reading the admissions tables from a folder of Parquet files, and storing results between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitspark.schemas import TABLES
from admitspark.session import scratch_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    A declared schema skips footer-driven inference and lets the scan read
    only the columns a plan uses.
    """
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def store_step(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared checkpoint folder and read it back.

    Later steps then share one result, which no lost executor can take away.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
