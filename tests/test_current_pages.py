"""The bucketed table of current pages: any batches in any order, retries, and which buckets a batch touches."""

from __future__ import annotations

import glob
import random
from collections import Counter

from admitspark.operators.pages import latest_pages
from admitspark.sources import current_pages
from admitspark.sources.tables import read_table


def rows(df) -> Counter:
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


def test_batches_in_any_order_and_retries_equal_one_run(spark, data_dir, tmp_dir):
    attempts = read_table(spark, f"{data_dir}/sf0.01", "fetched_pages")
    parts = attempts.randomSplit([1.0] * 4, seed=3)
    random.Random(3).shuffle(parts)
    for batch, part in enumerate(parts):
        current_pages.upsert_pages(tmp_dir, part, batch)
        if batch % 2:       # the same batch once more, as after a failure
            current_pages.upsert_pages(tmp_dir, part, batch)
    expected = latest_pages(attempts)
    assert rows(current_pages.read_current_pages(spark, tmp_dir)) == rows(expected)

    one = expected.orderBy("fetch_id").limit(1)
    asked = spark.createDataFrame(one.select("request_link", "form_body").collect(), "link string, form_body string")
    found = current_pages.pages_of_requests(tmp_dir, asked)
    assert rows(found) == rows(one)
    assert len({f.split("bucket=")[1].split("/")[0] for f in found.inputFiles()}) == 1
    current_pages.upsert_pages(tmp_dir, attempts.join(one.select("fetch_id"), "fetch_id", "left_semi"), 9)
    assert len(glob.glob(f"{tmp_dir}/pages/batch_id=9/bucket=*")) == 1


def test_a_table_without_batches_is_empty(spark, data_dir, tmp_dir):
    assert current_pages.read_current_pages(spark, tmp_dir).count() == 0
    current_pages.upsert_pages(tmp_dir, read_table(spark, f"{data_dir}/sf0.001", "fetched_pages").limit(0), 0)
    assert current_pages.read_current_pages(spark, tmp_dir).count() == 0
