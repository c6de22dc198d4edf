"""Operators and pipeline stages on a table with repeated rows, shared and missing ids, and clashing columns (all made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chartflow.llm import lines

STORY = "The red fox ran over the old stone bridge and slept under a tall tree"
OTHER = "Nobody had seen the quiet harbour town so full of lanterns before that night"
CLASHING = ["kept", "lines_removed", "mixed_id", "mix_copies", "score", "fingerprint", "component_id", "text_id", "grade", "aside_0"]


def test_a_text_that_shares_its_id_keeps_its_own_lines(spark):
    rows = [(1, STORY), (2, f"{STORY}\nshort"), (2, f"{OTHER}\nshort"), (3, OTHER)]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(1, STORY), (2, f"{OTHER}\nshort"), (2, "short"), (3, "")]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, f"{STORY} number {i}. {OTHER}, {i * 7919} times over. " * 3, f"s{i % 3}") for i in range(1, 40)]
    rows += [rows[0], rows[0], (2, OTHER, "s1"), (None, STORY, None), (None, None, "s1"), (50, None, None), (51, "", "s2"),
             (52, " ".join(f"word{i % 5000}" for i in range(300_000)), "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.select("*", *[F.lit(f"my {c}").alias(c) for c in CLASHING], F.length("text").alias("n_chars"))
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(1, 40)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return docs, folder


@pytest.mark.parametrize("number", range(4))
def test_every_stage_keeps_the_columns_it_does_not_know(spark, table, number):
    docs, folder = table
    got = corpus_pipeline.STAGES[number][1](spark, docs, folder)
    assert got.columns == docs.columns
    rows = got.collect()
    assert rows and all(r[c] == f"my {c}" for r in rows for c in CLASHING)
    if number == 2:  # near duplicates: the repeated row stays once
        assert sum(r.doc_id == 1 for r in rows) <= 1
