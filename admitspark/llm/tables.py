"""Intermediate tables that outlive the tasks that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from admitspark.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet to the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it, and the planner knows the table's size.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
