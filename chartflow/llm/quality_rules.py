"""Quality rules kept as a ledger: measure once, decide as often as policies change.

``ledger`` evaluates every rule once per document and stores the measurements
with one bitmask of failures. A policy is a named, versioned set of rules, thus
a mask: applying one, or asking what a policy would do without one of its rules,
only needs bit operations on the stored ledger, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartflow.functions.arrays import let
from chartflow.llm.common import WORD_PATTERN


@dataclass(frozen=True)
class Rule:
    """``fails`` is a condition on the measurements; ``bit`` never changes its meaning."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule(4, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule(5, "shouting", "2 * n_exclamations > n_words"),
)


@dataclass(frozen=True)
class Policy:
    name: str
    version: int
    rules: tuple[str, ...]

    def mask(self, known: Iterable[Rule] = RULES) -> int:
        bits = {r.name: r.bit for r in known}
        return sum(1 << bits[name] for name in set(self.rules))


BASE = Policy("base", 1, ("too_few_words", "repeated_passages"))
STANDARD = Policy("standard", 1, tuple(r.name for r in RULES))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text holds more than once.

    Windows are sorted by their hash, so equal ones are neighbours; the
    positions of those with an equal neighbour then cover three words each.
    """
    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("i"))

    def shared(ordered: Column) -> Column:
        def has_twin(x: Column, at: Column) -> Column:
            return ((at > 0) & (F.get(ordered, at - 1)["h"] == x["h"])) | F.coalesce(
                F.get(ordered, at + 1)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(ordered, has_twin), lambda x: x["i"])

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(starts, first, lambda a, i: F.struct(
            (i + 3).alias("end"), (a["n"] + i + 3 - F.greatest(i, a["end"])).alias("n")), lambda a: a["n"])

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(
        covered(F.sort_array(let(F.sort_array(windows), shared))))


def measure(text: Column) -> Column:
    """All measurements of a text, as one struct; a null text measures as an empty one."""
    text = F.coalesce(text, F.lit(""))

    def of_parts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(parts["text"], F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count(parts["text"], F.lit("!")).cast("long").alias("n_exclamations"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    return let(F.struct(text.alias("text"), words.alias("words"), lines.alias("lines")), of_parts)


def ledger(docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """``doc_id``, the measurements, and ``failures``: bit ``b`` is set where rule ``b`` fails."""
    failures = " | ".join(f"IF({r.fails}, {1 << r.bit}L, 0L)" for r in rules)
    return (docs.select("doc_id", F.inline(F.array(measure(F.col("text")))))
            .withColumn("failures", F.expr(failures)))


def apply_policy(kept_ledger: DataFrame, policy: Policy, column: str = "kept") -> DataFrame:
    """The ledger with a boolean ``column``: true where no rule of the policy fails."""
    return kept_ledger.withColumn(column, F.col("failures").bitwiseAND(F.lit(policy.mask())) == 0)


def ablations(kept_ledger: DataFrame, policy: Policy, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Per rule of the policy: documents it fails, and those that only it rejects.

    Returns ``policy, version, rule, failed, failed_alone``. ``failed_alone`` is
    how many more documents the policy would keep without the rule. Documents
    are first counted by their failed bits, so only a few rows are shuffled.
    """
    bits = F.col("failures").bitwiseAND(F.lit(policy.mask()))
    counted = kept_ledger.groupBy(bits.alias("bits")).agg(F.count("*").alias("n"))
    masks = {r.name: 1 << r.bit for r in rules if r.name in policy.rules}
    each = F.explode(F.create_map(*[F.lit(x) for pair in masks.items() for x in pair])).alias("rule", "mask")
    hit = F.col("bits").bitwiseAND(F.col("mask")) != 0
    return (counted.select("bits", "n", each).groupBy("rule")
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("mask"), F.col("n"))), F.lit(0)).alias("failed_alone"))
            .select(F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"),
                    "rule", "failed", "failed_alone"))
