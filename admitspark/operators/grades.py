"""Cut-off grades as numbers: per-phase changes, quantiles, course overview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitspark.functions import parse_grade, phase_label, phase_number


def cutoff_grades_numeric(cutoffs: DataFrame) -> DataFrame:
    """One row per cleaned cut-off row with its grade as a number.

    A grade with a decimal comma becomes a double; the 'not available'
    label, NULL or other text becomes NULL and ``disponivel`` false.
    """
    nota = parse_grade("nota_ultimo_colocado")
    return cutoffs.select(
        "seq", "codigo_instituicao", "codigo_curso", "fase",
        nota.alias("nota"), nota.isNotNull().alias("disponivel"))


def cutoff_grade_changes(grades: DataFrame) -> DataFrame:
    """Change of each course's cut-off grade from phase n to phase n + 1.

    The highest grade per course and phase is taken, so repeated rows do
    not matter; NULL codes form their own course.
    """
    per_phase = (grades.where(F.col("nota").isNotNull())
                 .withColumn("_n", phase_number("fase"))
                 .where(F.col("_n").isNotNull())
                 .groupBy("codigo_instituicao", "codigo_curso", "_n")
                 .agg(F.max("nota").alias("_nota")))
    nxt = per_phase.select(
        F.col("codigo_instituicao").alias("_inst"), F.col("codigo_curso").alias("_curso"),
        (F.col("_n") - 1).alias("_prev_n"), F.col("_nota").alias("nota_para"))
    joined = per_phase.join(nxt, on=[
        per_phase["codigo_instituicao"].eqNullSafe(nxt["_inst"]),
        per_phase["codigo_curso"].eqNullSafe(nxt["_curso"]),
        per_phase["_n"] == nxt["_prev_n"]])
    return joined.select(
        "codigo_instituicao", "codigo_curso",
        phase_label("_n").alias("fase_de"), phase_label(F.col("_n") + 1).alias("fase_para"),
        F.col("_nota").alias("nota_de"), "nota_para",
        (F.col("nota_para") - F.col("_nota")).alias("diferenca"))


def approx_cutoff_quantiles(grades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of available grades per phase.

    ``percentile_approx`` keeps a bounded sketch per group and returns
    actual values whose rank is within ``n / accuracy`` of the exact one.
    """
    q = F.percentile_approx("nota", [0.5, 0.9], accuracy)
    return (grades.where(F.col("nota").isNotNull()).groupBy("fase")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("fase", "n", F.col("_q")[0].alias("mediana"), F.col("_q")[1].alias("p90")))


def course_phase_overview(stats_by_phase: DataFrame, grades: DataFrame) -> DataFrame:
    """Demand, placements and the highest cut-off grade per course and phase."""
    keys = ["codigo_instituicao", "codigo_curso", "fase"]
    s = stats_by_phase.where(F.col("codigo_instituicao").isNotNull()
                             & F.col("codigo_curso").isNotNull() & F.col("fase").isNotNull())
    top = grades.groupBy(*keys).agg(F.max("nota").alias("nota_maxima"))
    return s.join(top, on=keys, how="left").select(
        "codigo_instituicao", "nome_instituicao", "codigo_curso", "nome_curso", "fase",
        "numero_candidatos", "numero_colocados", "nota_maxima")
