"""Cleaning of the scraped raw tables.

Scraped tables carry debris: header rows read as data ('Nome'), NULL names,
and a page-footer row ('webmaster').  Placement lists with a single row left
after removing headers are taken to be empty lists and get a placeholder
name.  Group sizes come from a partial aggregation joined back to the rows,
so a hot course never sends its rows to one task: the per-group counts are
small and adaptive execution broadcasts them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitspark.functions import pad_code
from admitspark.schemas import (
    COURSE, COURSE_PHASE, FOOTER_LABEL, GRADE_MARKER, GRADE_MARKER_LABEL, HEADER_LABEL,
    PLACEHOLDER_LABEL,
)

APPLICANT_COLUMNS = COURSE + ["nome", "opcao", "fase"]
PLACED_COLUMNS = COURSE + ["nome", "fase"]


def drop_null_keys(df: DataFrame, keys) -> DataFrame:
    """Drop rows lacking any of ``keys`` (for example catalogue rows without a code)."""
    return df.dropna(subset=list(keys))


def drop_header_rows(df: DataFrame, col: str = "nome", label: str = HEADER_LABEL) -> DataFrame:
    """Drop rows whose ``col`` is exactly ``label``, and rows where it is NULL."""
    return df.where(F.col(col) != F.lit(label))


def drop_footer_rows(df: DataFrame, col: str = "nome", label: str = FOOTER_LABEL) -> DataFrame:
    """Drop rows whose ``col`` is exactly the page-footer label."""
    return df.where(F.col(col) != F.lit(label))


def replace_sentinel(df: DataFrame, col: str = "nota_ultimo_colocado", old: str = GRADE_MARKER,
                     new: str = GRADE_MARKER_LABEL) -> DataFrame:
    """Replace a whole-cell marker; other values, NULL included, stay."""
    if col not in df.columns:
        return df
    c = F.col(col)
    return df.withColumn(col, F.when(c == F.lit(old), F.lit(new)).otherwise(c))


def attach_group_size(df: DataFrame, keys=tuple(COURSE_PHASE), name: str = "quantidade") -> DataFrame:
    """Add the number of rows sharing ``keys``; a row with a NULL key gets NULL.

    Counts come from a grouped aggregation (combined map-side, so skewed
    keys cost nothing extra) joined back on the keys.  NULL keys never match
    in an equi-join, which gives the NULL count.
    """
    keys = list(keys)
    renamed = [f"_key{i}" for i in range(len(keys))]
    sizes = df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]) \
        .agg(F.count(F.lit(1)).alias(name))
    cond = [F.col(k) == F.col(r) for k, r in zip(keys, renamed)]
    return df.join(sizes, on=cond, how="left").select(*df.columns, name)


def mark_empty_groups(df: DataFrame, keys=tuple(COURSE_PHASE), col: str = "nome",
                      only_footer: bool = False, keep_replaced: str | None = None) -> DataFrame:
    """Relabel the single row of a one-row group with the placeholder name.

    With ``only_footer`` only a lone page-footer row is relabelled and a lone
    real student keeps the name.  ``keep_replaced`` names a column that
    receives the name a relabelled row had.
    """
    sized = attach_group_size(df, keys, "_group_rows")
    lone = F.col("_group_rows") == 1
    if only_footer:
        lone = lone & (F.col(col) == F.lit(FOOTER_LABEL))
    if keep_replaced:
        sized = sized.withColumn(keep_replaced, F.when(lone, F.col(col)))
    return sized.withColumn(col, F.when(lone, F.lit(PLACEHOLDER_LABEL)).otherwise(F.col(col))) \
        .drop("_group_rows")


def clean_applicants(raw: DataFrame) -> DataFrame:
    """Applications without header and NULL-name rows, institution code padded."""
    return drop_header_rows(raw).select(
        pad_code("codigo_instituicao").alias("codigo_instituicao"),
        *APPLICANT_COLUMNS[1:])


def clean_placed_exports(rows: DataFrame, export: str) -> DataFrame:
    """Placement rows of several exports, each cleaned by itself as in ``clean_placed``.

    ``export`` names the column that tells the exports apart; it is left out,
    and columns beyond the placed ones are kept as they are.
    """
    marked = mark_empty_groups(drop_header_rows(rows), [*COURSE_PHASE, export])
    return drop_footer_rows(marked).select(*PLACED_COLUMNS, *[c for c in rows.columns if c not in (*PLACED_COLUMNS, export)])


def clean_placed(raw: DataFrame, only_footer: bool = False) -> DataFrame:
    """Placement lists cleaned in order: headers, one-row groups, footers.

    Codes are not padded.  A lone row is relabelled whatever its name unless
    ``only_footer`` is set, in which case only a lone footer is.
    """
    kept = drop_header_rows(raw).select(*PLACED_COLUMNS)
    return drop_footer_rows(mark_empty_groups(kept, only_footer=only_footer)).select(*PLACED_COLUMNS)


def clean_cutoffs(phased: DataFrame) -> DataFrame:
    """Cut-off rows with the grade marker replaced and the code padded."""
    out = replace_sentinel(phased)
    return out.withColumn("codigo_instituicao", pad_code("codigo_instituicao"))


def placeholder_courses(raw: DataFrame) -> DataFrame:
    """Course-phase lists relabelled as empty, with the name they replaced."""
    kept = drop_header_rows(raw).select(*PLACED_COLUMNS)
    marked = mark_empty_groups(kept, keep_replaced="replaced_name")
    return marked.where(F.col("replaced_name").isNotNull()).select(
        *COURSE_PHASE, "replaced_name",
        (F.col("replaced_name") != F.lit(FOOTER_LABEL)).alias("had_student"))


def junk_row_audit(applicants_raw: DataFrame, placed_raw: DataFrame) -> DataFrame:
    """Counts of the debris cleaning removes, as (dataset, reason, n).

    Footers are counted after one-row groups have been relabelled, so only
    footers that cleaning actually drops are reported.
    """
    nome = F.col("nome")
    a = applicants_raw.agg(
        F.count_if(nome == F.lit(HEADER_LABEL)).alias("header"),
        F.count_if(nome.isNull()).alias("null_name"))
    kept = drop_header_rows(placed_raw).select(*PLACED_COLUMNS)
    footers = mark_empty_groups(kept).agg(
        F.count_if(nome == F.lit(FOOTER_LABEL)).alias("footer"))
    p = placed_raw.agg(F.count_if(nome == F.lit(HEADER_LABEL)).alias("header"))
    rows = (a.select(F.lit("applicants").alias("dataset"),
                     F.expr("stack(2, 'header', header, 'null_name', null_name) as (reason, n)"))
            .unionByName(p.select(F.lit("placed").alias("dataset"), F.lit("header").alias("reason"),
                                  F.col("header").alias("n")))
            .unionByName(footers.select(F.lit("placed").alias("dataset"),
                                        F.lit("footer").alias("reason"), F.col("footer").alias("n"))))
    return rows.select("dataset", "reason", F.col("n").cast("bigint"))


def sentinel_profile(df: DataFrame, value: str = GRADE_MARKER) -> DataFrame:
    """Columns holding ``value`` in at least one cell, with the cell count.

    One pass: a conditional count per column, then an unpivot of the single
    result row.
    """
    counts = df.agg(*[F.count_if(F.col(c).cast("string") == F.lit(value)).alias(c)
                      for c in df.columns])
    long = counts.unpivot([], df.columns, "column", "n")
    return long.where(F.col("n") > 0).select("column", F.col("n").cast("bigint"))


def conform_columns(df: DataFrame, required, leading=None) -> DataFrame:
    """Select columns by trimmed, lower-cased name, known columns first.

    Each wanted name matches the first column whose header, trimmed and
    lower-cased, equals it; a missing required column raises.  Columns in
    ``leading`` (default: ``required``) come first under their canonical
    names, in that order, followed by every other column as it was; one that
    bears a canonical name too gets its position as a suffix.
    """
    leading = list(leading or required)
    found: dict[str, str] = {}
    for name in df.columns:
        key = name.strip().lower()
        for wanted in leading:
            if key == wanted.lower() and wanted not in found:
                found[wanted] = name
    missing = [c for c in required if c not in found]
    if missing:
        raise ValueError(f"missing required columns {missing}; found {df.columns}")
    used = set(found.values())
    return df.select(*[F.col(f"`{found[c]}`").alias(c) for c in leading if c in found],
                     *[F.col(f"`{c}`").alias(f"{c}_{i}" if c in found else c)
                       for i, c in enumerate(df.columns) if c not in used])
