"""A training corpus from raw documents: five stages, each working on what the one before kept.

``run(spark, folder)`` reads ``documents`` and the side tables (``labels``,
``benchmark``) from a folder and returns the mixture.  Every stage is stored in
the checkpoint folder, so a lost executor never sets the run back by more than
a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitspark.llm import bagminhash, decontamination, jobs, language, mixing, toxicity
from admitspark.llm.tables import stored
from admitspark.sources.tables import read_table


ROW = "_row_key"


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a key per row, since ``doc_id`` can be missing or repeated."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below one half."""
    model = jobs.fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score("text", model) < 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the model names with enough confidence."""
    return docs.where(language.identify_language("text", jobs.fit_language_model(docs))["accepted"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class: that with the smallest id, or any if none has an id."""
    rows = _with_row_key(docs)
    classes = bagminhash.near_duplicate_classes(rows, id_col=ROW)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    kept = classes.join(rows.select(ROW, "doc_id"), ROW).groupBy("class_id").agg(F.min_by(ROW, order).alias(ROW))
    return rows.join(kept.select(ROW), ROW, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text.

    Whether a document goes depends on its text alone, so documents are matched by their text's digest.
    """
    rows = docs.withColumn(ROW, F.md5(F.col("text").cast("binary")))
    found = decontamination.contamination(rows, read_table(spark, sf_dir, "benchmark"), id_col=ROW)
    return rows.join(found.where("contaminated").select(ROW).distinct(), ROW, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the mixture: as many words as are left, with sources evened out."""
    return mixing.mix_sources(docs, mixing.word_count("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
