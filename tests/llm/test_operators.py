"""Each operator against a plain version of itself, on small rows with nulls, empty texts and repeats."""

from __future__ import annotations

import gc
import io
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartflow.llm import (bpe, lines, mixing, near_duplicates, quality_model, quality_rules, suffix_model, token_counts,
                           token_files, vector_search)
from chartflow.llm.chunks import ChunkEncoder
from chartflow.llm.common import map_batches
from chartflow.llm.jobs import tokenizer_file
from chartflow.session import scratch_path

#: Made-up texts; the words mean nothing.
STORY = "The red fox ran over the old stone bridge and then slept under a tall tree until the morning came"
ROWS = [(1, STORY, "b"), (2, STORY, "b"), (3, STORY.replace("morning", "evening"), None), (4, None, "a"), (5, "", "a"),
        (6, "one\ttwo  three\n\n" * 40, "c"), (7, "Straße ΑΣ 12½ isn't 你好 <|endoftext|> x", "a"), (None, "no id here", "b"),
        (8, "in" * 3000, "c"), (2, STORY, "b")]
SCHEMA = "doc_id long, text string, source string, kept string, fingerprint string, n_tokens string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def word_bpe():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def byte_bpe():
    return tokenizer_file("byte_bpe_50k.json")


def test_token_counts_follow_edits(byte_bpe):
    encoder, text = ChunkEncoder(byte_bpe), STORY * 20
    tree, random = token_counts.TokenTree.of_text(text, encoder), np.random.default_rng(1)
    for _ in range(200):
        insert = str(random.choice(["", " ", "x", "\n\n", "two words ", "don't", "long " * 90]))
        before = len(text)
        text, tree, again = token_counts.edit(text, tree, int(random.integers(0, before + 1)), int(random.integers(0, 30)), insert, encoder)
        assert tree.n_tokens == len(encoder.encode(text)) // 4
        assert again <= len(insert) + 1500


def test_token_counts_of_odd_rows(docs, none, byte_bpe):
    edits = F.array(F.struct(F.lit(-5).alias("start"), F.lit(10**6).alias("length"), F.lit(None).cast("string").alias("insert")))
    rows = token_counts.count_tokens_through_edits(docs.withColumn("edits", edits), byte_bpe).collect()
    assert len(rows) == len(ROWS) and all(r.edited_tokens == 0 for r in rows)
    assert token_counts.count_tokens_through_edits(none.withColumn("edits", edits), byte_bpe).count() == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, none, byte_bpe):
    library = Tokenizer.from_str(byte_bpe)
    folder = scratch_path(spark, "test-tokens")
    files = token_files.write_token_files(docs, byte_bpe, folder, n_files=3)
    got = token_files.read_token_files(files, folder).orderBy("start").collect()
    texts = sorted(((i, t or "") for i, t, _ in ROWS), key=lambda row: (row[0] is None, row[0]))  # without an id: last
    ids = [[*library.encode(t, add_special_tokens=False).ids, 0] for _, t in texts]
    assert [(r.doc_id, r.n_tokens, r.ids_crc32) for r in got] == [
        (i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for (i, _), x in zip(texts, ids, strict=True)]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got[:-1]]).tolist()
    assert token_files.token_file_digest(none, byte_bpe, scratch_path(spark, "test-tokens")).count() == 0


def test_a_damaged_frame_is_noticed():
    sink = io.BytesIO()
    token_files.write_file(sink, [(3, b"abcd" * 50), (9, b""), (9, b"efgh")])
    file = token_files.TokenFile(io.BytesIO(sink.getvalue()))
    assert list(file.of_document(9)) == [b"", b"efgh"] and list(file.of_document(4)) == []
    file.entries = file.entries.copy()
    file.entries["checksum"][0] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        file.ids(0)


def test_the_classifier_tells_held_out_grades_apart(spark, none):
    words = {0: "awful", 1: "dull", 2: "fine"}
    rows = [(i, f"{STORY} {words[i % 3]} number{i}", i % 3) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    grades = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 400], "doc_id long, grade int")
    scored = {r.doc_id: r for r in quality_model.score(docs, quality_model.train(docs, grades)).collect()}
    assert np.mean([scored[i].kept == (g == 2) for i, _, g in rows if i >= 400]) > 0.95
    assert scored[401].expected_grade > scored[400].expected_grade > scored[402].expected_grade
    untrained = quality_model.train(none, grades.limit(0))
    assert quality_model.score(none, untrained).count() == 0


def test_rules_measure_like_plain_python(docs, none):
    got = quality_rules.ledger(docs).collect()
    for row, (_, text, _) in zip(sorted(got, key=lambda r: (r.n_words, r.word_chars)), sorted(
            ROWS, key=lambda r: (len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")), len(re.sub(r"[\x20\x09-\x0D]", "", r[1] or "")))), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(i, i + 3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    report = {r.rule: r for r in quality_rules.ablations(quality_rules.ledger(docs), quality_rules.BASE).collect()}
    assert report["too_few_words"].failed == 9 and report["repeated_passages"].failed_alone == 1
    assert quality_rules.ledger(none).count() == 0


def test_mixing_meets_its_targets(spark, docs, none):
    random = np.random.default_rng(0)
    rows = [(i, "w " * int(random.integers(1, 60)), "abc"[min(i % 5, 2)]) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got, again = (sorted(map(tuple, mixing.mix(t, group_rows=100, fan_in=4).collect())) for t in (table, table.repartition(7)))
    assert got == again
    for source in "abc":
        own = [r for r in got if r[1] == source]
        assert abs(sum(r[6] for r in own) - own[0][4]) <= 0.01 * own[0][4] + 60
    assert all(r[5] in (0, 1, 2) for r in got)
    assert mixing.mix(docs).count() == len(ROWS) and mixing.mix(none).count() == 0


def test_near_duplicates_equal_a_full_comparison(spark, docs, none):
    random = np.random.default_rng(5)
    centres = random.integers(0, 2**63, 40, dtype=np.uint64)
    prints = np.unique([c ^ np.uint64(sum(1 << int(b) for b in random.choice(64, random.integers(0, 6), replace=False)))
                        for c in centres for _ in range(20)])
    masks = near_duplicates.LISTED_VALUES
    a, b = near_duplicates.meet(prints, prints, np.full(len(prints), 2), 64, 4)
    all_a, all_b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    want = near_duplicates.local_components(len(prints), all_a, all_b)
    assert np.array_equal(near_duplicates.local_components(len(prints), a, b), want)
    near_duplicates.LISTED_VALUES = 100_000  # halves the bucket several times
    try:
        a, b = near_duplicates.meet(prints, prints, np.full(len(prints), 2), 64, 4)
    finally:
        near_duplicates.LISTED_VALUES = masks
    assert np.array_equal(near_duplicates.local_components(len(prints), a, b), want)

    got = Counter((r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect())
    assert got[2, 1] == 2 and got[1, 1] == 1 and got[5, 4] == 1
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    words = "a b c".split()
    assert near_duplicates.simhash("A b C", 4) == xxhash.xxh64_intdigest(" ".join(words), 42)


def test_neighbours_are_found_and_odd_vectors_left_out(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(i, rows[0][1]) for i in range(2000, 2030)]  # copies of a query
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] + [1.0] * 15), (5150, [None] + [1.0] * 15), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    assert [i for _, i in sorted(got[0])] == [2000, 2001, 2002, 2003, 2004]
    ids, every = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    asked = [q for q in got if 0 < q < 1500]
    found = [len({i for _, i in got[q]} & set(ids[np.argsort(-(unit @ unit[q]))[1:6]])) for q in asked]
    assert len(got) == 31 and np.mean(found) / 5 > 0.9
    assert vector_search.nearest_neighbours(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_streaming_bpe_equals_the_library(docs, none, word_bpe):
    library, own = Tokenizer.from_str(word_bpe), bpe.Bpe(word_bpe)
    for text in [*(t or "" for _, t, _ in ROWS), "ab" * 5000, "á Σ\x1c\x85'll"]:
        ids = library.encode(text, add_special_tokens=False).ids
        decoder = bpe.Decoder(own)
        assert np.frombuffer(b"".join(own.encode(text)), "<u4").tolist() == ids
        assert "".join(map(decoder.push, own.encode(text))) == library.decode(ids, skip_special_tokens=False)
    readable = bpe.Decoder(own, as_text=True)
    assert "".join(readable.push(b[i:i + 4]) for b in own.encode(STORY + " 你好") for i in range(0, len(b), 4)) == STORY.lower() + " 你好 "
    assert bpe.round_trip(docs, word_bpe).count() == len(ROWS) and bpe.with_token_ids(none, word_bpe).count() == 0


def test_context_improves_the_score_of_repeated_text(spark, docs, none):
    rows = [(i, f"{STORY} w{i}") for i in range(200)]
    scored = suffix_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held_out = [r for r in scored if r.held_out]
    assert held_out and all(r.score > r.base_score + 10 for r in held_out)
    assert {r.n_tokens for r in scored} == {len(STORY.split()) + 2}
    assert suffix_model.score_texts(docs).count() == len(ROWS) and suffix_model.score_texts(none).count() == 0


def plain_scores(texts: dict[int, str], least_gain: float) -> dict[int, float]:
    """Every text's score under a suffix tree that is grown in one place."""
    tokens = {i: [*text.lower().split(), None] for i, text in texts.items()}
    learnt = [t for i, t in tokens.items() if not suffix_model.is_held_out(i)]
    words = Counter(chain.from_iterable(learnt))
    follows = defaultdict(Counter)
    for text in learnt:
        for at, word in enumerate(text):
            for order in (1, 2):
                if order == 1 or at:
                    follows[tuple(([None, None, *text])[at + 2 - order:at + 2])][word] += 1

    def chance(context, word):
        if not context:
            return (words[word] + 0.5) / (words.total() + 0.5 * (len(words) + 1))
        given, seen = chance(context[1:], word), follows.get(context, {})
        if context not in nodes:
            return given
        return (seen[word] + len(seen) * given) / (seen.total() + len(seen))

    nodes = set()
    for context in sorted(follows, key=len):
        seen, gain = follows[context], 0.0
        for word, n in seen.items():
            given, others = chance(context[1:], word), len(seen) - (n == 1)
            gain += n * math.log(max((n - 1 + others * given) / max(seen.total() - 1 + others, 1), 1e-300) / given)
        if gain > least_gain and seen.total() > 1:
            nodes.add(context)
    return {i: sum(math.log10(chance(tuple(([None, None, *text])[at + 2 - min(2, at + 1):at + 2]), word)) for at, word in enumerate(text))
            for i, text in tokens.items()}


@pytest.mark.parametrize("frequent, common", [(40, 0.01), (65_533, 0.001), (0, 0.5)])
def test_scores_equal_those_of_a_plain_suffix_tree(spark, monkeypatch, frequent, common):
    random = np.random.default_rng(3)
    texts = {i: " ".join(f"w{random.zipf(1.3) % 4000}" for _ in range(random.integers(0, 60))) for i in range(300)}
    for i in range(0, 300, 5):  # what follows a particular rare word, and a very common one
        texts[i] += f" Rare{i // 20} leads on to its{i // 20} own end w1 always w1 always"
    monkeypatch.setattr(suffix_model, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(suffix_model, "COMMON_SHARE", common)
    monkeypatch.setattr(suffix_model, "BRANCH_TOKENS", 2000)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.score for r in suffix_model.score_texts(rows).collect()}
    assert got == pytest.approx(plain_scores(texts, 3.0), abs=1e-6)


def test_lines_stay_once(spark, docs, none):
    long = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))
    rows = [(1, f"{STORY}\nshort line\n{long}"), (2, f"Own words stand here for once\n{STORY.upper()}!\nshort line"),
            (3, long.replace("wordca", "other")), (4, None), (None, STORY)]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[2].text == "Own words stand here for once\nshort line"
    assert got[None].text == STORY and got[4].text is None
    assert lines.drop_repeated_lines(docs).count() == len(ROWS) and lines.drop_repeated_lines(none).count() == 0


def test_similar_lines_of_any_length_are_found(spark):
    random = np.random.default_rng(4)
    words = ["".join(map(chr, random.integers(97, 123, random.integers(2, 10)))) for _ in range(3000)]
    texts = []  # made-up lines, each with a copy in which words are replaced, left out or added
    for n in np.repeat(np.arange(5, 51), 8):
        line = random.choice(words, n).tolist()
        copy = list(line)
        for _ in range(random.integers(1, 2 + n // 8)):
            at = random.integers(0, len(copy))
            copy[at:at + 1] = random.choice(words, random.integers(0, 3)).tolist()
        texts += [" ".join(line), " ".join(copy)]
    similar = {i + 1 for i in range(0, len(texts), 2)
               if len(texts[i + 1].split()) >= 5 and lines.similar(texts[i], texts[i + 1], 0.8)}
    gone = lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id for r in gone.collect()}
    assert len(similar) > 150 and found <= similar and len(found) >= 0.97 * len(similar)


def test_a_thousand_similar_lines_are_one_group(spark):
    words = [f"{chr(97 + i)}{chr(122 - i)}word{i}" for i in range(24)]  # made-up lines, each with two words of its own
    rows = [(i, " ".join([*words[:i % 20], f"own{i}", *words[i % 20 + 1:23], f"last{i}"])) for i in range(1000)]
    gone = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in gone.collect()} == set(range(1, 1000))


def test_word_edits_never_undercut_the_edit_distance():
    random = np.random.default_rng(8)
    for _ in range(300):
        a, b = (" ".join(random.choice(["a", "bc", "the", "then", ""], random.integers(0, 9))) for _ in range(2))
        assert lines._word_edits(a, b) >= lines.edit_distance(a, b)


def test_edit_distances_side_by_side_equal_single_ones():
    random = np.random.default_rng(9)
    for _ in range(200):
        text, *others = ("".join(random.choice(list("abé 𝒳"), random.integers(0, 40))) for _ in range(6))
        assert lines.edit_distances(text, others) == [lines.edit_distance(text, x) for x in others]


def test_a_line_far_from_a_group_is_not_compared_with_all_its_members(monkeypatch):
    random, compared = np.random.default_rng(10), []
    words = [f"w{i:03d}" for i in range(60)]  # made-up lines: 40 with one word of their own, and 5 with the words in another order
    group = [" ".join([*words[:i], f"own{i}", *words[i + 1:]]) for i in range(40)]
    others = [" ".join(random.permutation(words)) for _ in range(5)]
    one, many = lines.edit_distance, getattr(lines, "edit_distances", None)
    monkeypatch.setattr(lines, "edit_distance", lambda a, b, *most: compared.append(1) or one(a, b, *most))
    monkeypatch.setattr(lines, "edit_distances", lambda a, them: compared.extend(them) or many(a, them), raising=False)
    links = lines.similar_links(group + others, np.zeros(45, np.uint64), 0.8)
    assert {k for link in links for k in link} == set(range(40)) and len(links) == 39
    assert len(compared) <= 5 + 5 * 4 // 2


def test_lines_that_differ_in_numbers_or_signs_stay(spark):
    rows = [(1, "12 34 56 78 90"), (2, "21 43 65 87 09"), (3, "a = b + c * d - e"), (4, "a < b / c | d % e"), (5, "12 34  56 78 90")]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.lines_removed} == {5}


def test_lines_without_blanks_take_part(spark):
    passages = ["春天来了花园里的树都开满了白色的花", "はるになるとにわのきにしろいはながさく", "ฤดูใบไม้ผลิมาถึงแล้วดอกไม้บานเต็มสวน"]
    rows = [(i, "\n".join([f"{i}", *passages, "你好"])) for i in range(2)]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].text == rows[0][1] and got[1].text == "1\n你好"


def test_pipeline_keeps_the_columns(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and stage(spark, docs.limit(0), folder).count() == 0


def test_contexts_are_scored_alike_in_slices_and_at_once(monkeypatch):
    random = np.random.default_rng(5)
    w1, w2, symbol = (random.zipf(1.4, 20_000).clip(1, 300).astype(np.uint16) for _ in range(3))
    learnt, chances = random.random(20_000) < 0.8, np.full(1 << 16, 1e-4)
    chances[:20] = 0.01  # common words
    whole = suffix_model.grow_and_score(w1, w2, symbol, learnt, chances, 3.0)
    sizes = []

    def noted(*given):
        sizes.append(len(given[0]))
        return grow_and_score(*given)

    grow_and_score = suffix_model.grow_and_score
    monkeypatch.setattr(suffix_model, "grow_and_score", noted)
    sliced = suffix_model.context_gains(w1, w2, symbol, learnt, chances, 3.0, at_once=500)
    assert np.array_equal(sliced, whole) and np.any(whole)
    assert len(sizes) > 10 and sum(sizes) == 20_000


def test_python_workers_let_go_of_what_earlier_stages_prepared(spark, docs, word_bpe):
    def encoders(batch):
        return pa.RecordBatch.from_pydict({"n": [sum(isinstance(x, bpe.Bpe) for x in gc.get_objects())]})

    assert bpe.with_token_ids(docs.repartition(8), word_bpe).count() == len(ROWS)
    left = map_batches(spark.range(0, 64, 1, 8), encoders, "n long").collect()
    assert len(left) == 8 and not any(r["n"] for r in left)
