"""Fetched pages: the current attempt per request, replay and re-fetch plans.

A request is identified by its link plus, for form POSTs, the form body
(all placed-list requests of a phase share one link).  Stored attempts are
replayed instead of contacting the remote site again: the response of a
request is its latest stored attempt (latest ``fetched_at``, ties to the
larger ``fetch_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitspark.schemas import FETCH_ROUTES, ROUTE_PLACED

OK_STATUS = 200
IDENTITY = ["request_link", "form_body"]


def request_form() -> F.Column:
    """URL-encoded form body of a placed-list request; NULL for GET requests."""
    def part(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))
    form = F.concat(F.lit("CodCurso="), part("cod_curso"), F.lit("&CodEstab="), part("cod_estab"),
                    F.lit("&CodR="), part("cod_r"), F.lit("&search="), part("search"))
    return F.when(F.col("route") == F.lit(ROUTE_PLACED), form)


# Ten to the 20th, and 2 to the 63rd: an attempt's order packs its time in
# microseconds above 20 decimal digits that hold its id shifted to be
# non-negative, so the pair fits one DECIMAL(38,0) exactly.
_ID_SPAN = "100000000000000000000"
_ID_SHIFT = "9223372036854775808"


def _dec(text: str) -> F.Column:
    return F.lit(text).cast("decimal(38,0)")


def attempt_order() -> F.Column:
    """One exact DECIMAL(38,0) that orders attempts by (fetched_at, fetch_id).

    A max over it runs as a hash aggregation, where a max over the struct
    of the two would need a sort of every attempt.
    """
    micros = F.unix_micros("fetched_at").cast("decimal(38,0)")
    return micros * _dec(_ID_SPAN) + (F.col("fetch_id").cast("decimal(38,0)") + _dec(_ID_SHIFT))


def order_fetch_id(order) -> F.Column:
    """The fetch_id packed into an ``attempt_order`` value."""
    order = F.col(order) if isinstance(order, str) else order
    return (F.pmod(order, _dec(_ID_SPAN)) - _dec(_ID_SHIFT)).cast("bigint")


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per request identity: its latest attempt and the attempt count.

    The winner is picked from the small columns only: a max over
    (fetched_at, fetch_id) per identity (``attempt_order``), which is
    associative and commutative, so merging attempts in any batches and order gives the same
    table.  The page itself is then joined back by ``fetch_id`` (unique per
    attempt), so page bodies never pass through the aggregation and move at
    most once; when the winners are small, adaptive execution broadcasts
    them and the bodies do not move at all.  NULL form bodies form one
    identity.
    """
    winners = (pages.select(*IDENTITY, attempt_order().alias("_order"))
               .groupBy(*IDENTITY)
               .agg(F.max("_order").alias("_w"), F.count(F.lit(1)).cast("int").alias("attempts"))
               .select(*IDENTITY, order_fetch_id("_w").alias("fetch_id"), "attempts"))
    bodies = pages.select("fetch_id", "method", "status", "html", "error", "fetched_at")
    return winners.join(bodies, on="fetch_id").select(
        *IDENTITY, "fetch_id", "method", "status", "html", "error", "fetched_at", "attempts",
        F.coalesce(F.col("status") == OK_STATUS, F.lit(False)).alias("ok"))


def _fetchable(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route").isin(*FETCH_ROUTES)).withColumn("form", request_form())


def fetch_pages(routed: DataFrame, pages: DataFrame) -> DataFrame:
    """The stored response of every routed message (NULLs when none).

    Messages join the latest attempt of their identity; the form compares
    NULL-safely, since GET requests have none.
    """
    msgs = _fetchable(routed)
    latest = latest_pages(pages).select(
        F.col("request_link").alias("_link"), F.col("form_body").alias("_form"),
        "fetch_id", "status", "html", "error")
    joined = msgs.join(latest, on=[msgs["link"] == latest["_link"],
                                   msgs["form"].eqNullSafe(latest["_form"])], how="left")
    return joined.select(
        "topic", "kafka_partition", "kafka_offset", "route", "fetch_id", "status", "html", "error",
        F.coalesce(F.col("status") == OK_STATUS, F.lit(False)).alias("ok"))


def request_identities(routed: DataFrame) -> DataFrame:
    """Distinct (link, form) of routed messages, with route and phase.

    Redelivered messages give one identity; route and phase come from its
    earliest message.
    """
    first = F.min(F.struct("kafka_partition", "kafka_offset", "route", "fase"))
    return (_fetchable(routed).groupBy("link", "form")
            .agg(first.alias("_m"))
            .select("link", F.col("form").alias("form_body"), "_m.route", "_m.fase"))


def _with_latest(identities: DataFrame, pages: DataFrame) -> DataFrame:
    latest = latest_pages(pages).select(
        F.col("request_link").alias("_link"), F.col("form_body").alias("_form"),
        "fetch_id", "status", "attempts")
    return identities.join(latest, on=[identities["link"] == latest["_link"],
                                       identities["form_body"].eqNullSafe(latest["_form"])],
                           how="left")


def refetch_requests(routed: DataFrame, pages: DataFrame) -> DataFrame:
    """Requests whose latest attempt is missing or not 200, with the reason."""
    joined = _with_latest(request_identities(routed), pages)
    reason = (F.when(F.col("fetch_id").isNull(), F.lit("never_fetched"))
              .when(F.col("status").isNull(), F.lit("transport_error"))
              .when(F.col("status") != OK_STATUS, F.lit("http_error")))
    return joined.select("link", "form_body", "route", "fase",
                         F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
                         reason.alias("reason")).where(F.col("reason").isNotNull())


def crawl_coverage(routed: DataFrame, pages: DataFrame) -> DataFrame:
    """Per route and phase: requests with a good page, a failed fetch or none."""
    joined = _with_latest(request_identities(routed), pages)
    fetched = F.col("fetch_id").isNotNull()
    good = fetched & (F.col("status") == OK_STATUS)
    return joined.groupBy("route", "fase").agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.count_if(F.coalesce(good, F.lit(False))).alias("com_pagina"),
        F.count_if(fetched & ~F.coalesce(good, F.lit(False))).alias("falhados"),
        F.count_if(~fetched).alias("sem_pedido"))


def retry_failed_fetches(routed: DataFrame, pages: DataFrame, max_rounds: int = 3) -> DataFrame:
    """Replay up to ``max_rounds`` fetch rounds per request.

    Round k consumes a request's k-th stored attempt (by fetched_at, then
    fetch_id) unless it already succeeded.  Only the first ``max_rounds``
    attempts of each request can matter; numbering them with a filtered
    ``row_number`` lets Spark cut each request's attempts to that many in
    every task before the shuffle.
    """
    ids = request_identities(routed).select("link", "form_body")
    order = Window.partitionBy("request_link", "form_body").orderBy("fetched_at", "fetch_id")
    first_attempts = (pages.select("request_link", "form_body", "fetched_at", "fetch_id", "status")
                      .withColumn("_k", F.row_number().over(order))
                      .where(F.col("_k") <= max_rounds)
                      .groupBy("request_link", "form_body")
                      .agg(F.sort_array(F.collect_list(F.struct("_k", "status"))).alias("_atts")))
    joined = ids.join(first_attempts, on=[ids["link"] == first_attempts["request_link"],
                                          ids["form_body"].eqNullSafe(first_attempts["form_body"])],
                      how="left")
    atts = F.coalesce(F.col("_atts"), F.array().cast("array<struct<_k:int,status:int>>"))
    first_ok = F.try_element_at(F.filter(atts, lambda a: a["status"] == OK_STATUS), F.lit(1))["_k"]
    rounds = F.coalesce(first_ok, F.size(atts))
    final = F.when(rounds > 0, F.try_element_at(atts, F.greatest(rounds, F.lit(1)))["status"])
    return joined.select(
        "link", ids["form_body"], rounds.cast("int").alias("rounds"),
        final.cast("int").alias("final_status"),
        F.coalesce(final == OK_STATUS, F.lit(False)).alias("succeeded"))


def merge_latest_pages(current: DataFrame, attempts: DataFrame) -> DataFrame:
    """Upsert new fetch attempts into a current-page table by request identity.

    ``current`` has the layout of ``latest_pages``; the result is what
    ``latest_pages`` would give over all attempts so far, whatever order
    and batches they arrived in, because the latest attempt is a max and
    the attempt count a sum.
    """
    cols = ["fetched_at", "fetch_id", "method", "status", "html", "error"]
    both = (current.select(*IDENTITY, F.struct(*cols).alias("_l"), "attempts")
            .unionByName(latest_pages(attempts).select(*IDENTITY, F.struct(*cols).alias("_l"),
                                                       "attempts")))
    merged = both.groupBy(*IDENTITY).agg(F.max("_l").alias("_l"),
                                         F.sum("attempts").cast("int").alias("attempts"))
    return merged.select(*IDENTITY, "_l.fetch_id", "_l.method", "_l.status", "_l.html",
                         "_l.error", "_l.fetched_at", "attempts",
                         F.coalesce(F.col("_l.status") == OK_STATUS, F.lit(False)).alias("ok"))
