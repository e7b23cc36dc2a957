"""Fair allocation of applicants to the seats of courses.

Every student holds a place on the best course that still takes them; a course
that more students hold than it has seats lowers its limit to the last rank
that fits, and those beyond it turn to their next choice.  When no course is
over-full the allocation is fair, and no fair one is better for any student.
Limits only fall, so the rounds end.

A course can have any number of applicants: ranks are found by a distributed
sort, and limits from counts of blocks of ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitspark.operators.listings import COURSE_CODES, STUDENT
from admitspark.sources.tables import store_step

COURSE_KEY = ["fase", *COURSE_CODES]
STUDENT_KEY = ["fase", *STUDENT]
RANKS_A_BLOCK = 4096


def more_seats(placed: DataFrame, share: int = 10) -> DataFrame:
    """``vagas`` per course with placements: their number and one more for each ``share`` of them, rounded up."""
    n = F.count(F.lit(1))
    return placed.groupBy(*COURSE_KEY).agg((n + F.ceil(n / share)).cast("long").alias("vagas"))


def best_applications(applied: DataFrame) -> DataFrame:
    """One application per student and course: that with the smallest option, then the highest grade."""
    first = F.min(F.struct("opcao", (-F.col("nota")).alias("_menos")))
    return applied.groupBy(*COURSE_KEY, *STUDENT).agg(first.alias("_a")).select(
        *COURSE_KEY, *STUDENT, "_a.opcao", (-F.col("_a._menos")).alias("nota"))


def rank_within(rows: DataFrame, keys: list[str], order: list[Column], name: str = "posicao") -> DataFrame:
    """Number the rows of each group from 1 in ``order``, without bringing a group into one task.

    Rows are sorted over all tasks, numbered within each task's share of a
    group, and moved on by the sizes of the shares before.
    """
    shared = store_step(rows.repartitionByRange(*keys, *order).withColumn("_share", F.spark_partition_id()), "ranked-shares")
    before = (shared.groupBy(*keys, "_share").count()
              .withColumn("_before", F.coalesce(F.sum("count").over(
                  Window.partitionBy(*keys).orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("count"))
    own = F.row_number().over(Window.partitionBy(*keys, "_share").orderBy(*order))
    return shared.withColumn(name, own).join(before, on=[*keys, "_share"]).withColumn(name, F.col(name) + F.col("_before")) \
        .drop("_share", "_before")


def _choices(ranked: DataFrame, limits: DataFrame) -> DataFrame:
    """Each student's best application among those within the limit of their course."""
    open_to = ranked.join(limits, on=COURSE_KEY).where(F.col("posicao") <= F.col("limite"))
    best = F.min(F.struct("opcao", *COURSE_CODES, "nota", "posicao"))
    return open_to.groupBy(*STUDENT_KEY).agg(best.alias("_a")).select(*STUDENT_KEY, "_a.*")


def _lower_limits(held: DataFrame, limits: DataFrame) -> DataFrame:
    """The new limit of each over-full course: the rank of the last student that its seats take."""
    block = F.floor(F.col("posicao") / RANKS_A_BLOCK)
    counts = held.groupBy(*COURSE_KEY, block.alias("_block")).count()
    upto = F.sum("count").over(Window.partitionBy(*COURSE_KEY).orderBy("_block"))
    total = F.sum("count").over(Window.partitionBy(*COURSE_KEY))
    last = (counts.withColumn("_upto", upto).withColumn("_total", total).join(limits, on=COURSE_KEY)
            .where((F.col("_total") > F.col("vagas")) & (F.col("_upto") >= F.col("vagas")) & (F.col("_upto") - F.col("count") < F.col("vagas")))
            .select(*COURSE_KEY, "_block", "vagas", (F.col("vagas") - F.col("_upto") + F.col("count")).alias("_seats")))
    place = F.row_number().over(Window.partitionBy(*COURSE_KEY).orderBy("posicao"))
    return (held.withColumn("_block", block).join(last, on=[*COURSE_KEY, "_block"]).withColumn("_place", place)
            .where(F.col("_place") == F.col("_seats")).select(*COURSE_KEY, "vagas", F.col("posicao").cast("long").alias("limite")))


def fair_allocation(applied: DataFrame, seats: DataFrame) -> DataFrame:
    """The fair allocation that is best for every student, with the application that won each seat.

    ``applied`` has one row per student and course in a phase, ``seats`` a row
    (``vagas``) per course; a course without one takes nobody.  Students prefer
    the smaller option, then smaller codes; courses the higher grade, then the
    smaller number and name.  A round moves only students who lost their place.
    """
    order = [F.desc("nota"), F.asc("identificacao"), F.asc("nome")]
    contested = applied.join(seats.select(*COURSE_KEY), on=COURSE_KEY, how="left_semi")
    ranked = store_step(rank_within(contested, COURSE_KEY, order), "ranked-applications")
    limits = store_step(seats.where("vagas > 0").withColumn("limite", F.lit(2 ** 62)), "limits")
    held = store_step(_choices(ranked, limits), "places")
    while True:
        lowered = store_step(_lower_limits(held, limits), "lowered-limits")
        if lowered.isEmpty():
            return held.select(*STUDENT_KEY, *COURSE_CODES, "opcao", "nota")
        limits = store_step(limits.join(lowered, on=COURSE_KEY, how="left_anti").unionByName(lowered), "limits")
        bounded = held.join(lowered.select(*COURSE_KEY, "limite"), on=COURSE_KEY, how="left")
        lost = F.coalesce(F.col("posicao") > F.col("limite"), F.lit(False))
        again = _choices(ranked.join(bounded.where(lost).select(*STUDENT_KEY), on=STUDENT_KEY, how="left_semi"), limits)
        held = store_step(bounded.where(~lost).drop("limite").unionByName(again), "places")
