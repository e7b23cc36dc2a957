"""The text-preparation operators applied to a folder of tables."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitspark.llm import (bagminhash, decontamination, divergence, language, mixing, ranking, records, tokenids, tokens, toxicity,
                            urls, warc)
from admitspark.session import scratch_path
from admitspark.sources.tables import read_table

# Hosts, with all their subdomains, and path starts whose pages are wanted or not.
URL_RULES = {"org/": urls.ALLOW, "example.org/es/": urls.BLOCK, "example.org/en/1": urls.BLOCK,
             "com/fr/": urls.ALLOW, "com/de/": urls.BLOCK}
PIECES_FILE = "piece_bpe_32k.model"
WORDS_FILE = "word_bpe_49k.json"
END_ID = 2


def _fold(id_col: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn from labelled documents outside the first of five folds."""
    return toxicity.fit_toxicity(*toxicity.sample_labelled(docs.where(_fold("doc_id", 5) != 0), labels))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and prediction of every document; one fold in five is held out of training."""
    docs = read_table(spark, root, "documents")
    model = fit_toxicity_model(docs, read_table(spark, root, "labels"))
    return (docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"),
                        toxicity.toxicity_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def fit_language_model(docs: DataFrame) -> language.LanguageModel:
    """Learn from documents outside the third of four folds."""
    return language.fit_language(*language.sample_languages(docs.where(_fold("doc_id", 4) != 2)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language, score and acceptance of every document; one fold in four is held out of training."""
    docs = read_table(spark, root, "documents")
    found = language.identify_language("text", fit_language_model(docs))
    return (docs.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), found.alias("_found"))
            .select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"),
                    F.col("_found.score").alias("score"), F.col("_found.accepted").alias("accepted")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return bagminhash.near_duplicate_classes(read_table(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn into a mixture of as many words as there are, with sources evened out."""
    docs = read_table(spark, root, "documents")
    return mixing.mix_sources(docs, mixing.word_count("text"))


def token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Word-piece count of every document; ``tokenizers`` is the vocabulary folder, by default that in TOKENIZER_DIR."""
    pieces = tokens.read_pieces(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECES_FILE))
    docs = read_table(spark, root, "documents")
    return (docs.select("doc_id", tokens.token_count("text", *pieces).alias("_n"))
            .select("doc_id", F.col("_n.tokens").alias("n_tokens"), F.col("_n.unknown").alias("n_unknown")))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to a web archive in the checkpoint folder, and list the records read back from it."""
    warc.register_warc(spark)
    folder = scratch_path(spark, "warc")
    warc.archive_rows(read_table(spark, root, "pages")).write.format("warc").mode("append").save(folder)
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return spark.read.format("warc").load(folder).select(
        number("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        "payload_digest", F.col("type").alias("record_type"), number("refers_to").alias("refers_to"), "target_uri")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep every page, from its URL alone."""
    return urls.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def token_records(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of every document to binary records in the checkpoint folder, and list what is read back.

    ``tokenizers`` is the vocabulary folder, by default that in TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORDS_FILE), encoding="utf-8") as file:
        vocabulary = file.read()
    width = tokenids.TokenEncoder(vocabulary, END_ID).width
    folder = scratch_path(spark, "token-records")
    records.write_records(read_table(spark, root, "documents").select("doc_id", "text"), folder, "doc_id",
                          tokenids.token_serializer(vocabulary, "text", END_ID), unit=width)
    checksums = lambda found: map(zlib.crc32, tokenids.read_ids(found, width))
    return (records.read_records(spark, folder, decode=checksums, decoded_type="long")
            .select("doc_id", "start", F.col("size").alias("n_tokens"), F.col("record").alias("ids_crc32")))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ in their words, over all documents."""
    return divergence.source_divergence(read_table(spark, root, "documents"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return ranking.rank_texts(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
