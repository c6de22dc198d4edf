"""The training-data operators applied to whole tables, each as ``job(spark, data_dir)``.

Jobs that encode text read a tokenizer file from ``tokenizer_dir``, by default
the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.llm import (bpe, lines, mixing, near_duplicates, quality_model, quality_rules, suffix_model, token_files,
                           toxicity, vector_codes, vector_search)
from chartflow.llm.common import read_table
from chartflow.session import scratch_path


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """The content of a tokenizer file; the driver reads it and sends it to the tasks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_file_contents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in token files written for the occasion."""
    return token_files.token_file_digest(read_table(spark, data_dir, "documents"),
                                         tokenizer_file("byte_bpe_50k.json", tokenizer_dir), scratch_path(spark, "token-files"))


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade, chance of the top grade and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model.train(docs, quality_model.graded_labels(read_table(spark, data_dir, "labels")))
    return quality_model.score(docs, model).drop("text")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdicts of two policies for every document."""
    ledger = quality_rules.ledger(read_table(spark, data_dir, "documents"))
    base = quality_rules.apply_policy(ledger, quality_rules.BASE)
    judged = quality_rules.apply_policy(base.withColumn("base_failed", ~F.col("kept")), quality_rules.STANDARD)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failures")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources takes from every document."""
    mix = mixing.mix(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return vector_search.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def encoded_and_decoded(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def scored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a suffix tree learnt from four fifths of them."""
    return suffix_model.score_texts(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that it or another document has already shown."""
    return lines.drop_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "lines_removed")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of sixteen hexadecimal digits for every vector, with the error it leaves."""
    return vector_codes.compress(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance to be toxic; a third of the documents never lend their labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
