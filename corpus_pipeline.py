"""From raw documents to token ids for training, in five stages.

Each stage is a function of ``(spark, docs, data_dir)`` and works on what the
stage before it kept. ``run`` writes every stage's result to shared storage and
reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.llm import bpe, lines, mixing, near_duplicates, quality_model
from chartflow.llm.common import read_table, saved
from chartflow.llm.jobs import tokenizer_file


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Columns that stages read or bring up to date.
KNOWN = ("doc_id", "text", "source", "n_chars")


def other_columns_aside(stage: Stage) -> Stage:
    """``stage`` with all other columns under names of their own meanwhile, so that they can't clash with its own."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        aside = {name: f"aside_{i}" for i, name in enumerate(docs.columns) if name not in KNOWN}
        done = stage(spark, docs.withColumnsRenamed(aside), data_dir)
        return done.withColumnsRenamed({other: name for name, other in aside.items()})

    return run


@other_columns_aside
def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the labelled ones among ``docs``."""
    model = quality_model.train(docs, quality_model.graded_labels(read_table(spark, data_dir, "labels")))
    return quality_model.score(docs, model).where("kept").select(*docs.columns)


@other_columns_aside
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one occurrence of each line; documents stay, with ``n_chars`` brought up to date."""
    shorter = lines.drop_repeated_lines(docs).drop("lines_removed")
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.select(*docs.columns)


@other_columns_aside
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHashes are at most four bits apart."""
    return near_duplicates.one_per_group(docs, near_duplicates.near_duplicate_groups(docs, shingle_words=4, max_bits=4))


@other_columns_aside
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.take(docs, mixing.mix(docs)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add every document's token ids."""
    return bpe.with_token_ids(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
