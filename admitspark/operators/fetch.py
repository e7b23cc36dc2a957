"""Fetching pages from the admissions site as a distributed job.

A site is a function from requests (link, form_body, attempt) to their answers,
so the real one and a recorded one are exchangeable.  On the real site each
request is fetched by a task of a ``mapInPandas`` stage.  All tasks together keep
to one request rate: time is divided into turns, each task has every n-th turn,
and a fetch starts only in its task's turn.  A fetch ends after ``timeout``
seconds, however slowly the answer arrives; a failure becomes an attempt with an
error instead of stopping the run.  Attempts are stored before anything reads
them, so extraction never triggers a second fetch.

The transport is a function ``(method, link, form_body, timeout) -> (status,
html)`` that raises on transport errors; the default speaks HTTP with the
standard library.
"""

from __future__ import annotations

import datetime as dt
import math
import queue
import threading
import time
import urllib.error
import urllib.request
from typing import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitspark.operators.pages import OK_STATUS, request_identities
from admitspark.schemas import FETCHED_PAGES
from admitspark.streaming.common import path_exists
from admitspark.tasks import ship_with_tasks

ship_with_tasks(__name__)

Transport = Callable[[str, str, "str | None", float], "tuple[int, str]"]
Site = Callable[[DataFrame], DataFrame]

ATTEMPTS = T.StructType([*FETCHED_PAGES.fields, T.StructField("attempt", T.IntegerType())])
PAGES_AT_ONCE = 32      # fetched pages a task holds before passing them on
CHUNK_BYTES = 1 << 16
_ANSWERS = [f for f in ATTEMPTS.fields if f.name != "fetch_id"]


def _read_before(resp, deadline: float) -> bytes:
    """The body of a response; TimeoutError if it is not complete by ``deadline``."""
    parts = []
    while chunk := resp.read1(CHUNK_BYTES):
        parts.append(chunk)
        if time.monotonic() > deadline:
            raise TimeoutError("the answer took too long")
    return b"".join(parts)


def http_transport(method: str, link: str, form_body: str | None,
                   timeout: float) -> tuple[int, str]:
    """GET, or POST of the URL-encoded form, with the standard library."""
    deadline = time.monotonic() + timeout
    data = form_body.encode("ascii") if method == "POST" and form_body is not None else None
    req = urllib.request.Request(link, data=data, method=method)
    if data is not None:
        req.add_header("Content-Type", "application/x-www-form-urlencoded")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            charset = resp.headers.get_content_charset() or "utf-8"
            return resp.status, _read_before(resp, deadline).decode(charset, errors="replace")
    except urllib.error.HTTPError as err:
        body = _read_before(err, deadline).decode("utf-8", errors="replace") if err.fp is not None else None
        return err.code, body


def within(seconds: float, call: Callable):
    """What ``call()`` returns, or TimeoutError after ``seconds``; an abandoned call ends by itself."""
    done: queue.Queue = queue.Queue(1)

    def run() -> None:
        try:
            done.put((call(), None))
        except Exception as exc:
            done.put((None, exc))

    threading.Thread(target=run, daemon=True).start()
    try:
        value, error = done.get(timeout=seconds)
    except queue.Empty:
        raise TimeoutError(f"no complete answer within {seconds:g} s") from None
    if error is not None:
        raise error
    return value


def turns(task: int, tasks: int, rate: float | None, clock=time) -> Iterator[None]:
    """Wait for this task's next turn each time; all tasks together have ``rate`` turns a second.

    Turns are fixed by the clock time, so tasks need no contact with each
    other and may start at any moment.
    """
    last = -math.inf
    while True:
        if rate:
            turn = max(math.ceil((clock.time() * rate - task) / tasks), last + 1)
            last = turn
            wait = (turn * tasks + task) / rate - clock.time()
            if wait > 0:
                clock.sleep(wait)
        yield


def _fetcher(transport: Transport, timeout: float, rate: float | None, tasks: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = turns(TaskContext.get().partitionId() % tasks, tasks, rate)
        columns = [f.name for f in _ANSWERS]
        out = []
        for batch in batches:
            for link, form, attempt in zip(batch["link"], batch["form_body"], batch["attempt"]):
                form = None if pd.isna(form) else form
                method = "POST" if form is not None else "GET"
                status, html, error = None, None, None
                next(turn)
                try:
                    status, html = within(timeout, lambda: transport(method, link, form, timeout))
                except Exception as exc:  # any transport failure is recorded, not raised
                    error = f"{type(exc).__name__}: {exc}"
                out.append((link, method, form, status, html, error, dt.datetime.now(dt.timezone.utc), attempt))
                if len(out) >= PAGES_AT_ONCE:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
        yield pd.DataFrame(out, columns=columns)
    return run


def _with_id(answers: DataFrame) -> DataFrame:
    """Answers in the stored layout, with an id hashed from the request and the attempt."""
    fetch_id = F.xxhash64("request_link", "form_body", "attempt", F.col("fetched_at").cast("string"))
    return answers.withColumn("fetch_id", fetch_id).select(*ATTEMPTS.names)


def live_site(transport: Transport = http_transport, timeout: float = 30.0, rate: float | None = None,
              tasks: int | None = None) -> Site:
    """The real site, asked by ``tasks`` tasks that together start at most ``rate`` fetches a second."""
    def answer(requests: DataFrame) -> DataFrame:
        n = tasks or requests.sparkSession.sparkContext.defaultParallelism
        return _with_id(requests.repartition(n, "link", "form_body")
                        .mapInPandas(_fetcher(transport, timeout, rate, n), T.StructType(_ANSWERS)))
    return answer


def recorded_site(responses: DataFrame, timeout: float = 30.0) -> Site:
    """A site that gives recorded answers: attempt k gets a request's k-th, or the last if there are fewer.

    An answer that took longer than ``timeout`` seconds, or none, has no status.
    """
    order = Window.partitionBy("request_link", "form_body")
    answers = responses.select(
        "request_link", "form_body", "response_id",
        F.row_number().over(order.orderBy("response_id")).alias("_k"), F.count(F.lit(1)).over(order).alias("_n"))

    def answer(requests: DataFrame) -> DataFrame:
        chosen = requests.join(answers, on=[
            requests["link"] == answers["request_link"], requests["form_body"].eqNullSafe(answers["form_body"]),
            F.least("attempt", "_n") == F.col("_k")], how="left").select("link", requests["form_body"], "attempt", "response_id")
        found = chosen.join(responses.select("response_id", "delay_ms", "status", "html", "error"), on="response_id", how="left")
        late = F.coalesce(F.col("delay_ms") > timeout * 1000, F.lit(False))
        missing = (F.when(F.col("response_id").isNull(), "no answer").when(late, f"no complete answer within {timeout:g} s")
                   .otherwise(F.coalesce("error", F.when(F.col("status").isNull(), "transport failed"))))
        return _with_id(found.select(
            F.col("link").alias("request_link"), F.when(F.col("form_body").isNull(), "GET").otherwise("POST").alias("method"),
            "form_body", F.when(~late, F.col("status")).alias("status"), F.when(~late, F.col("html")).alias("html"),
            missing.alias("error"), F.current_timestamp().alias("fetched_at"), "attempt"))
    return answer


def fetch_with_retries(spark: SparkSession, routed: DataFrame, store: str, site: Site | None = None,
                       max_attempts: int = 3) -> DataFrame:
    """Fetch every routed request until it succeeds or has had ``max_attempts``; return their attempts.

    Each distinct request counts once.  Attempts already under ``store`` count
    too.  Each round asks ``site`` (the real one by default) for the requests
    still without a 200, and appends the answers to ``store`` before the next
    round starts.
    """
    site = site or live_site()
    wanted = request_identities(routed).select("link", "form_body")
    for _ in range(max_attempts):
        done = _stored_progress(spark, store)
        pending = wanted.join(
            done, on=[wanted["link"] == done["request_link"],
                      wanted["form_body"].eqNullSafe(done["_form"])], how="left") \
            .where(F.coalesce(~F.col("_ok") & (F.col("_n") < max_attempts), F.lit(True))) \
            .select("link", wanted["form_body"], (F.coalesce("_n", F.lit(0)) + 1).cast("int").alias("attempt")).persist()
        try:
            if pending.isEmpty():
                break
            site(pending).write.mode("append").parquet(store)
        finally:
            pending.unpersist()
    stored = stored_attempts(spark, store)
    return stored.join(wanted, on=[stored["request_link"] == wanted["link"],
                                   stored["form_body"].eqNullSafe(wanted["form_body"])], how="left_semi")


def stored_attempts(spark: SparkSession, store: str) -> DataFrame:
    """The attempts under ``store``; none if nothing was fetched yet."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], ATTEMPTS)
    return spark.read.schema(ATTEMPTS).parquet(store)


def _stored_progress(spark: SparkSession, store: str) -> DataFrame:
    return stored_attempts(spark, store).groupBy("request_link", F.col("form_body").alias("_form")).agg(
        F.max(F.coalesce(F.col("status") == OK_STATUS, F.lit(False))).alias("_ok"),
        F.count(F.lit(1)).alias("_n"))
