"""Shuffle sizing from the input size."""

from __future__ import annotations

from admitspark.session import scale_conf


def test_scale_conf_sizes_partitions_from_input():
    big = scale_conf(100 * 1024 ** 4)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (256 * 1024 ** 2))
    assert big["spark.sql.files.maxPartitionBytes"] == "256MB"
    assert scale_conf(10)["spark.sql.shuffle.partitions"] == "200"
