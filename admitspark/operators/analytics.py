"""Demand and placement analyses over the cleaned applicant and placed tables.

Every analysis aggregates before it joins: counts are combined map-side, so
the shuffle carries one partial row per course and partition instead of the
rows themselves, and a course holding a large share of the rows costs no more
than any other.  Placements meet applications reduced to one row per key and
rank with a copy count (weighted rows), keyed by course, name and phase;
counts over the result sum the weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitspark.functions import DIGEST, cast_option, format_code, pad_code, text_digest
from admitspark.operators.weights import WEIGHT, expand
from admitspark.schemas import COURSE, COURSE_PHASE, PLACEHOLDER_LABEL
from admitspark.sources.tables import store_step

MATCH_KEYS = COURSE + ["nome", "fase"]
ROWS_A_TASK = 1_000_000     # rows of the first-choice comparison that a task makes, about


def _count_int(name: str):
    return F.count(F.lit(1)).cast("int").alias(name)


def applicants_per_course(applicants: DataFrame, keys=tuple(COURSE)) -> DataFrame:
    """Applications (rows, not people) per course, as ``numero_candidatos``."""
    return applicants.groupBy(*keys).agg(_count_int("numero_candidatos"))


def placed_per_course(placed: DataFrame, keys=tuple(COURSE),
                      count_placeholders: bool = True) -> DataFrame:
    """Placed rows per course, as ``numero_colocados``.

    Placeholders count unless ``count_placeholders`` is false; a course with
    placeholders only then shows 0.
    """
    if count_placeholders:
        n = _count_int("numero_colocados")
    else:
        n = F.count_if(F.col("nome") != F.lit(PLACEHOLDER_LABEL)).cast("int") \
            .alias("numero_colocados")
    return placed.groupBy(*keys).agg(n)


def course_statistics(applicants: DataFrame, placed: DataFrame, by_phase: bool = False,
                      count_placeholders: bool = True) -> DataFrame:
    """Full outer join of per-course application and placement counts.

    A course seen on one side only has NULL for the other count.  NULL keys
    never match, so such a course gives one row per side; codes compare as
    exact text.
    """
    keys = COURSE_PHASE if by_phase else COURSE
    a = applicants_per_course(applicants, keys)
    p = placed_per_course(placed, keys, count_placeholders)
    return a.join(p, on=keys, how="full").select(*keys, "numero_candidatos", "numero_colocados")


def placement_option_weighted(placed: DataFrame, applicants: DataFrame) -> DataFrame:
    """Placements with the rank of their matching applications, as weighted rows.

    Inner join on course, name and phase with both institution codes padded;
    a digest stands for these texts, so applications move as a few bytes each.
    Applications add only their rank, so they are reduced to counts per key
    and rank: however many copies a key has, it brings at most one row per
    distinct rank to the join.  They are dealt out by the join's key before
    they are counted, so they, by far the larger side, are shuffled once and
    not a second time for the join.  Each result row is one placement with one
    rank, standing for its n matching applications (``weights.WEIGHT``).
    """
    key = text_digest(pad_code("codigo_instituicao"), *MATCH_KEYS[1:])
    p = placed.select(pad_code("codigo_instituicao").alias("codigo_instituicao"), *MATCH_KEYS[1:], *key)
    a = (applicants.dropna(subset=MATCH_KEYS).select(*key, cast_option("opcao").alias("opcao"))
         .repartition(*DIGEST).groupBy(*DIGEST, "opcao").agg(F.count(F.lit(1)).alias(WEIGHT)))
    return p.dropna(subset=MATCH_KEYS).join(a, on=DIGEST).select(*COURSE, "nome", "opcao", "fase", WEIGHT)


def placement_option(placed: DataFrame, applicants: DataFrame) -> DataFrame:
    """Each placement with the rank of its matching application.

    m placements and n applications under one key give m x n rows; nothing
    is de-duplicated.  Placeholders and unmatched placements give no row.
    """
    return expand(placement_option_weighted(placed, applicants))


def filter_by_option(df: DataFrame, first: bool, col: str = "opcao") -> DataFrame:
    """Rows ranked first (rank 1) or, with ``first`` false, ranked later.

    The rank is read as a number and truncated; a NULL or unreadable rank
    is in neither set.
    """
    rank = cast_option(col) if dict(df.dtypes)[col] == "string" else F.col(col)
    return df.where(rank == 1) if first else df.where(rank.isNotNull() & (rank != 1))


def first_choices(applicants: DataFrame) -> DataFrame:
    """Applications whose rank, read as a number and truncated, is 1."""
    return filter_by_option(applicants, first=True)


def _dealt(later: DataFrame, first: DataFrame, keys: list[str]) -> DataFrame:
    """Join weighted placements with counted first choices, dealing a common name's result over many tasks.

    Both tables are stored ones.  A key that makes more than ``ROWS_A_TASK``
    rows is split into blocks: its placements, or their copies, are dealt out,
    and its first choices, which are no more than there are courses, go to
    every block.
    """
    made = (later.groupBy(*keys).agg(F.sum(WEIGHT).alias("_n"))
            .join(first.groupBy(*keys).agg(F.sum("_f").alias("_each")), on=keys)
            .withColumn("_rows", F.col("_n") * F.col("_each")))
    tasks = 1 + (made.agg(F.sum("_rows")).first()[0] or 0) // ROWS_A_TASK
    hot = F.broadcast(made.where(F.col("_rows") > ROWS_A_TASK)
                      .select(*keys, "_each", F.ceil(F.col("_rows") / ROWS_A_TASK).alias("_blocks")))
    weight, parts, part, blocks = F.col(WEIGHT), F.col("_parts"), F.col("_part"), F.col("_blocks")
    placements = (later.join(hot, on=keys, how="left").na.fill(1, ["_blocks", "_each"])
                  .withColumn("_parts", F.least(weight, blocks, F.ceil(weight * F.col("_each") / ROWS_A_TASK)))
                  .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
                  .withColumn("_block", F.pmod(F.pmod(F.xxhash64(*later.columns), blocks) + part, blocks))
                  .withColumn(WEIGHT, F.floor(weight / parts) + (part < weight % parts).cast("long")))
    choices = (first.join(hot, on=keys, how="left").na.fill(1, ["_blocks"])
               .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).drop("_each", "_blocks"))
    return placements.repartition(tasks, *keys, "_block").join(choices.repartition(tasks, *keys, "_block"), on=[*keys, "_block"])


def first_choice_vs_placement(options: DataFrame, applicants: DataFrame,
                              same_institution: bool = True) -> DataFrame:
    """Pair each placement on a later option with the student's first choices.

    ``options`` are weighted placement options.  With ``same_institution``
    the pairing needs the same institution, so first choices elsewhere are
    not found; without it the first choice's institution is added to the
    output.  Equal placements, and equal first choices of names placed on a
    later option, are counted and stored before the join, so the pairs a key
    forms are bounded by its distinct courses, not by its rows.
    """
    keys = ["nome", "fase"] + ["codigo_instituicao"] * same_institution
    school = "codigo_instituicao" if same_institution else "instituicao_primeira_opcao"
    later = filter_by_option(options, first=False)
    later = store_step(later.groupBy(*[c for c in later.columns if c != WEIGHT]).agg(F.sum(WEIGHT).alias(WEIGHT)), "later-options")
    first = (first_choices(applicants).select(
        "nome", "fase", pad_code("codigo_instituicao").alias(school),
        F.col("codigo_curso").alias("curso_primeira_opcao"),
        F.col("nome_curso").alias("curso_primeira_opcao_nome"))
        .join(later.select(*keys).distinct(), on=keys, how="left_semi"))
    first = store_step(first.groupBy(*first.columns).agg(F.count(F.lit(1)).alias("_f")), "first-choices")
    cols = [
        "nome", "codigo_instituicao", "nome_instituicao",
        F.col("codigo_curso").alias("curso_colocado"),
        F.col("nome_curso").alias("curso_colocado_nome"),
        F.col("opcao").alias("opcao_colocado"),
    ]
    if not same_institution:
        cols.append(school)
    cols += ["curso_primeira_opcao", "curso_primeira_opcao_nome", "fase",
             (F.col(WEIGHT) * F.col("_f")).alias(WEIGHT)]
    return expand(_dealt(later, first, keys).select(*cols))


def institution_summary(applicants: DataFrame, placed: DataFrame) -> DataFrame:
    """Courses applied to, applications and real placements per institution."""
    a = applicants.where(F.col("codigo_instituicao").isNotNull()).groupBy("codigo_instituicao").agg(
        F.countDistinct("codigo_curso").alias("numero_cursos"),
        F.count(F.lit(1)).alias("numero_candidatos"))
    p = (placed.where(F.col("nome") != F.lit(PLACEHOLDER_LABEL))
         .select(pad_code("codigo_instituicao").alias("codigo_instituicao"))
         .where(F.col("codigo_instituicao").isNotNull())
         .groupBy("codigo_instituicao").agg(F.count(F.lit(1)).alias("numero_colocados")))
    return a.join(p, on="codigo_instituicao", how="full").select(
        "codigo_instituicao",
        F.coalesce("numero_cursos", F.lit(0)).cast("bigint").alias("numero_cursos"),
        F.coalesce("numero_candidatos", F.lit(0)).cast("bigint").alias("numero_candidatos"),
        F.coalesce("numero_colocados", F.lit(0)).cast("bigint").alias("numero_colocados"))


def option_distribution(options: DataFrame) -> DataFrame:
    """Placements per institution, phase and preference rank (weighted options)."""
    return options.groupBy("codigo_instituicao", "fase", "opcao").agg(
        F.sum(WEIGHT).cast("bigint").alias("n"))


def first_choice_placement_rate(options: DataFrame) -> DataFrame:
    """Share of each course's matched placements made on a first choice (weighted options)."""
    first = F.when(F.col("opcao") == 1, F.col(WEIGHT)).otherwise(F.lit(0))
    return options.groupBy(*COURSE).agg(
        F.sum(WEIGHT).cast("bigint").alias("colocados"),
        F.sum(first).cast("bigint").alias("primeira_opcao")).select(
        *COURSE, "colocados", "primeira_opcao",
        (F.col("primeira_opcao") / F.col("colocados")).cast("double").alias("taxa"))


def with_first_choices(statistics: DataFrame, options: DataFrame) -> DataFrame:
    """Course statistics with ``colocados_primeira_opcao``: placements on a first choice, 0 if none."""
    first = (filter_by_option(options, first=True).groupBy(*COURSE)
             .agg(_count_int("colocados_primeira_opcao")))
    return statistics.join(first, on=COURSE, how="left").select(
        *statistics.columns, F.coalesce("colocados_primeira_opcao", F.lit(0)).alias("colocados_primeira_opcao"))


def top_courses_by_first_choice(applicants: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` courses with most first-choice applications in each phase.

    Ties go to the smaller institution code, course code, institution name
    and course name, NULLs last.  The ranking runs over per-course counts,
    and Spark applies the limit per partition before the shuffle.
    """
    counts = (first_choices(applicants).where(F.col("fase").isNotNull())
              .groupBy("fase", *COURSE).agg(F.count(F.lit(1)).alias("candidatos")))
    order = Window.partitionBy("fase").orderBy(
        F.col("candidatos").desc(), F.col("codigo_instituicao").asc_nulls_last(),
        F.col("codigo_curso").asc_nulls_last(), F.col("nome_instituicao").asc_nulls_last(),
        F.col("nome_curso").asc_nulls_last())
    return (counts.withColumn("posicao", F.row_number().over(order))
            .where(F.col("posicao") <= k)
            .select("fase", F.col("posicao").cast("int"), *COURSE, "candidatos"))


def applications_per_student(applicants: DataFrame) -> DataFrame:
    """Applications, distinct courses and best rank per student name and phase."""
    return applicants.groupBy("nome", "fase").agg(
        F.count(F.lit(1)).alias("candidaturas"),
        F.countDistinct("codigo_instituicao", "codigo_curso").alias("cursos"),
        F.min(cast_option("opcao")).alias("melhor_opcao"))


def multi_phase_applicants(applicants: DataFrame) -> DataFrame:
    """Names that applied in two or more phases, with the sorted phases."""
    pairs = applicants.where(F.col("fase").isNotNull()).select("nome", "fase").distinct()
    return (pairs.groupBy("nome").agg(
        F.count(F.lit(1)).cast("int").alias("n_fases"),
        F.sort_array(F.collect_list("fase")).alias("fases"))
        .where(F.col("n_fases") >= 2))


def namesake_keys(applicants: DataFrame) -> DataFrame:
    """Application keys (course, name, phase) held by more than one row.

    Few keys are, so rows are counted by a hash of their key first, and only
    those whose hash repeats are grouped by the texts themselves; keys that
    share a hash by chance are told apart there.  Rows meet the repeated
    hashes without being sorted.
    """
    key = F.xxhash64(*MATCH_KEYS)
    repeated = store_step(applicants.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
                          .where(F.col("_n") > 1).select("_key"), "repeated-keys")
    candidates = applicants.join(repeated.hint("shuffle_hash"), on=key == F.col("_key"), how="left_semi")
    return (candidates.groupBy(*MATCH_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("opcao").alias("ranks"))
        .where(F.col("n") > 1))


def unmatched_placements(placed: DataFrame, applicants: DataFrame) -> DataFrame:
    """Real placements with no application under the same course, name and phase.

    Applications are reduced to their distinct keys before the anti-join,
    so repeated application keys never crowd one task; adaptive execution
    splits a skewed placement partition.
    """
    p = (placed.where(F.col("nome") != F.lit(PLACEHOLDER_LABEL))
         .select(pad_code("codigo_instituicao").alias("codigo_instituicao"), *MATCH_KEYS[1:]))
    a = applicants.select(pad_code("codigo_instituicao").alias("codigo_instituicao"),
                          *MATCH_KEYS[1:]).distinct()
    return p.join(a, on=MATCH_KEYS, how="left_anti").select(*COURSE, "nome", "fase")


def approx_distinct_students_per_course(applicants: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct names and exact applications per course.

    Uses mergeable HyperLogLog sketches, built per partition and merged
    after the shuffle, so no task ever holds a course's names.  Small
    courses stay in the sketch's exact list mode; large ones have a relative
    standard error near 1.04 / sqrt(2 ** lg_config_k).
    """
    return applicants.groupBy(*COURSE).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("nome", lg_config_k)).cast("double")
        .alias("alunos_aprox"),
        F.count(F.lit(1)).alias("candidaturas"))


def course_fill_rate(catalog: DataFrame, placed: DataFrame) -> DataFrame:
    """Real placements over all phases against each catalogue course's vacancies.

    Catalogue courses are keyed by the zero-filled institution code and the
    course code (repeated catalogue rows count once, keeping the largest
    vacancy figure); placements are cleaned rows without placeholders,
    institution code padded.  ``taxa_ocupacao`` is NULL when the vacancies
    are unknown or zero.
    """
    courses = (catalog.select(format_code("codigo_instit").alias("codigo_instituicao"),
                              "codigo_curso",
                              F.trim("vagas_iniciais").try_cast("int").alias("vagas"))
               .where(F.col("codigo_instituicao").isNotNull() & F.col("codigo_curso").isNotNull())
               .groupBy("codigo_instituicao", "codigo_curso").agg(F.max("vagas").alias("vagas")))
    real = (placed.where(F.col("nome") != F.lit(PLACEHOLDER_LABEL))
            .select(pad_code("codigo_instituicao").alias("codigo_instituicao"), "codigo_curso")
            .groupBy("codigo_instituicao", "codigo_curso")
            .agg(F.count(F.lit(1)).alias("colocados")))
    joined = courses.join(real, on=["codigo_instituicao", "codigo_curso"], how="left")
    colocados = F.coalesce("colocados", F.lit(0)).cast("bigint")
    return joined.select(
        "codigo_instituicao", "codigo_curso", "vagas", colocados.alias("colocados"),
        F.when(F.col("vagas") > 0, colocados / F.col("vagas")).alias("taxa_ocupacao"))


def phase_demand_summary(applicants: DataFrame, placed: DataFrame) -> DataFrame:
    """Per phase: applications, distinct applicant names, real placements and their share.

    A NULL phase is one group of its own on both sides.

    ``taxa_colocacao`` is real placements over distinct applicant names, the
    share of the phase's applicants who got a place (names are the only
    identity, so namesakes count once).
    """
    a = applicants.groupBy("fase").agg(
        F.count(F.lit(1)).alias("candidaturas"),
        F.countDistinct("nome").alias("candidatos"))
    p = (placed.where(F.col("nome") != F.lit(PLACEHOLDER_LABEL)).groupBy("fase")
         .agg(F.count(F.lit(1)).alias("colocados")).withColumnRenamed("fase", "_p_fase"))
    joined = a.join(p, on=a["fase"].eqNullSafe(p["_p_fase"]), how="full")
    candidatos = F.coalesce("candidatos", F.lit(0))
    colocados = F.coalesce("colocados", F.lit(0))
    return joined.select(
        F.coalesce("fase", "_p_fase").alias("fase"),
        F.coalesce("candidaturas", F.lit(0)).alias("candidaturas"),
        candidatos.alias("candidatos"), colocados.alias("colocados"),
        F.when(candidatos > 0, colocados / candidatos).alias("taxa_colocacao"))
