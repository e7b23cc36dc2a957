"""The current page of every request, in a table of buckets that batches of attempts update.

A request's pages lie in the bucket that its identity hashes to, so a batch reads
and rewrites only the buckets it touches.  Each batch writes its buckets under
its own number, and then the list that says which number each bucket is at.  A
batch tried again starts from the lists before it, so it counts no attempt twice.
Replaced buckets stay until someone removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitspark.operators.pages import IDENTITY, merge_latest_pages
from admitspark.schemas import FETCHED_PAGES
from admitspark.streaming.common import BATCH_COLUMN, path_exists, write_batch

BUCKETS = 64
BUCKET = "bucket"
CURRENT_PAGES = T.StructType(
    [FETCHED_PAGES[c] for c in (*IDENTITY, "fetch_id", "method", "status", "html", "error", "fetched_at")]
    + [T.StructField("attempts", T.IntegerType()), T.StructField("ok", T.BooleanType())])


def _bucket(link: str, form: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(link, form), F.lit(buckets)).cast("int").alias(BUCKET)


def _buckets_of(rows: DataFrame, link: str, form: str, buckets: int) -> list[int]:
    return [r[0] for r in rows.select(_bucket(link, form, buckets)).distinct().collect()]


def _places(spark: SparkSession, table: str, before: int | None = None) -> dict[int, int]:
    """The batch that last wrote each bucket, of those before ``before``."""
    if not path_exists(spark, f"{table}/places"):
        return {}
    lists = spark.read.schema(f"{BUCKET} int, at long, {BATCH_COLUMN} long").parquet(f"{table}/places")
    if before is not None:
        lists = lists.where(F.col(BATCH_COLUMN) < before)
    newest = lists.agg(F.max(BATCH_COLUMN)).first()[0]
    return {} if newest is None else {r[BUCKET]: r["at"] for r in lists.where(F.col(BATCH_COLUMN) == newest).collect()}


def _read(spark: SparkSession, table: str, places: dict[int, int]) -> DataFrame:
    folders = [f"{table}/pages/{BATCH_COLUMN}={at}/{BUCKET}={bucket}" for bucket, at in sorted(places.items())]
    return spark.read.schema(CURRENT_PAGES).parquet(*folders) if folders else spark.createDataFrame([], CURRENT_PAGES)


def read_current_pages(spark: SparkSession, table: str) -> DataFrame:
    """The whole table, one row per request, as ``latest_pages`` gives it."""
    return _read(spark, table, _places(spark, table))


def pages_of_requests(table: str, requests: DataFrame, link: str = "link", form: str = "form_body", buckets: int = BUCKETS) -> DataFrame:
    """The current pages of some requests, read from their buckets alone."""
    spark = requests.sparkSession
    touched, places = _buckets_of(requests, link, form, buckets), _places(spark, table)
    pages = _read(spark, table, {b: places[b] for b in touched if b in places})
    wanted = requests.select(F.col(link).alias("_link"), F.col(form).alias("_form")).distinct()
    return pages.join(wanted, on=[pages["request_link"] == wanted["_link"], pages["form_body"].eqNullSafe(wanted["_form"])], how="left_semi")


def upsert_pages(table: str, attempts: DataFrame, batch_id: int, buckets: int = BUCKETS) -> None:
    """Merge a batch of attempts into the table; ``buckets`` must be the same for all batches."""
    spark = attempts.sparkSession
    places = _places(spark, table, before=batch_id)
    touched = _buckets_of(attempts, *IDENTITY, buckets)
    if touched:
        merged = merge_latest_pages(_read(spark, table, {b: places[b] for b in touched if b in places}), attempts)
        write_batch(merged.withColumn(BUCKET, _bucket(*IDENTITY, buckets)).repartition(BUCKET), f"{table}/pages", batch_id, (BUCKET,))
    now = places | dict.fromkeys(touched, batch_id)
    write_batch(spark.createDataFrame(list(now.items()), f"{BUCKET} int, at long").coalesce(1), f"{table}/places", batch_id)
