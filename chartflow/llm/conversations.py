"""Repairs the structure of conversations: system? (user assistant)+, or nothing at all.

The cheapest edits come from weighted interval parsing. The grammar's
non-terminals say between which two points of a conversation a span can stand
(start, after the system turn, after a user turn, after an assistant turn), so
every rule joins two neighbouring spans, and all ways of cutting a span in two
give the same cells. A cell holds the least (cost, audit) for its non-terminal,
closed under inserted turns. Spans are combined bottom-up, doubling in length.

Audits name the edits in order: K keep, R give another role, D delete, I insert.

Conversations of any length are split: turns are sorted over all tasks by
range, cut into blocks, and blocks are parsed on their own. What meets in one
task for a conversation is its blocks' cells, a few bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from chartflow.llm.common import saved, whole_groups

#: From a point, the role that may follow and the point it leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
LEGAL_PAIRS = {"su", "ua", "au"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK_TURNS = 4096
BLANKS = " \t\n\x0b\x0c\r"

#: (from, to) -> (cost, audit)
Cells = dict[tuple[int, int], tuple[int, str]]


def join(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken together."""
    out: Cells = {}
    for (start, middle), (cost, audit) in left.items():
        for (again, end), (more, rest) in right.items():
            if again == middle:
                found = (cost + more, audit + rest)
                if (start, end) not in out or found < out[start, end]:
                    out[start, end] = found
    return out


def _inserted() -> Cells:
    """The cells of a span without turns: nothing, or one or two inserted turns."""
    nothing = {(point, point): (0, "") for point in range(4)}
    once = nothing | {(start, end): (INSERT, "I") for (start, role), end in NEXT.items() if role != "s"}
    return join(once, once)


INSERTED = _inserted()


@lru_cache(maxsize=None)  # four roles and four faults
def _turn(initial: str, fault: str) -> Cells:
    cells: Cells = {(point, point): (DELETE, "D") for point in range(4)}
    if fault not in ("b", "d"):
        extra = TRUNCATED if fault == "t" else 0
        for (start, role), end in NEXT.items():
            if role == initial:
                cells[start, end] = (extra, "K")
            elif role != "s":
                cells[start, end] = (extra + REROLE, "R")
    return join(join(INSERTED, cells), INSERTED)


def parse(initials: str, faults: str) -> Cells:
    """The cells over all turns, given their roles' initials and their faults (``b``, ``d``, ``t`` or a blank)."""
    spans = [_turn(*turn) for turn in zip(initials, faults, strict=True)] or [INSERTED]
    while len(spans) > 1:
        pairs = [join(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[2 * len(pairs):]
    return spans[0]


_parse_short = lru_cache(maxsize=20_000)(parse)


def cheapest(cells: Cells) -> tuple[int, str]:
    """The cost and audit of the best whole conversation."""
    return min(cells[START, end] for end in ENDS if (START, end) in cells)


def follow(audit: str, initials: str, point: int) -> Iterator[tuple[str, int, str]]:
    """Each edit with the number of its turn and the resulting role's initial; ends with ``("", n, point)``."""
    turn = 0
    for edit in audit:
        role = ""
        if edit != "D":
            role = initials[turn] if edit == "K" else "a" if point == USER else "u"
            point = NEXT[point, role]
        yield edit, turn, role
        turn += edit != "I"
    yield "", turn, str(point)


def _distinct_turns(turns: DataFrame) -> DataFrame:
    """One row for equal turns (``copies``), with ``fault``: b(lank), d(uplicate), t(runcated) or none.

    ``fault`` is that of the first copy; the others are duplicates unless blank.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    same = (turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")))
    trimmed = F.rtrim("text", F.lit(BLANKS))
    own = F.when(trimmed == "", "b").when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "t").otherwise(" ")
    rows = saved(same.select("*", F.left("text", F.lit(32)).alias("head"), F.unhex(F.md5("text")).alias("digest"), own.alias("own")),
                 "turns")
    said = ["conv_id", "role", "digest"]
    first = (rows.groupBy(*said).agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("times"))
             .where("times > 1").drop("times"))
    later = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    return rows.join(first, said, "left").withColumn("fault", F.when((F.col("own") != "b") & later, "d").otherwise(F.col("own")))


def _blocks(rows: Iterable[dict], task: int) -> Iterator[dict]:
    """Sorted rows in blocks of one conversation each; ``place`` puts a conversation's blocks in order."""
    number, block = 0, None
    for row in rows:
        initial = row["role"][:1] if row["role"][:1] in ("s", "u", "a") else "?"
        fault, left = row["fault"], row["copies"]
        while left:
            if block is None or block["conv_id"] != row["conv_id"] or len(block["faults"]) >= BLOCK_TURNS:
                if block:
                    yield block
                block = {"conv_id": row["conv_id"], "place": task << 30 | number, "initials": "", "faults": "",
                         "turns": [], "roles": [], "digests": []}
                number += 1
            taken = min(left, BLOCK_TURNS - len(block["faults"]))
            block["initials"] += initial * taken
            block["faults"] += fault + ("b" if fault == "b" else "d") * (taken - 1)
            for name, value in (("turns", row["turn"]), ("roles", row["role"]), ("digests", row["digest"])):
                block[name] += [value] * taken
            left -= taken
            fault = "b" if fault == "b" else "d"
    if block:
        yield block


def _repair(blocks: list[dict]) -> Iterator[dict]:
    """The best audit of one conversation, cut into its blocks; the first row also carries the totals."""
    cells = [(_parse_short if len(b["faults"]) <= 16 else parse)(b["initials"], b["faults"]) for b in blocks]
    while len(cells) > 1:
        pairs = [join(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[2 * len(pairs):]
    cost, audit = cheapest(cells[0])
    initials = "".join(b["initials"] for b in blocks)
    faults = "".join(b["faults"] for b in blocks)
    totals = {"cost": cost, "audit": audit, "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
              "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))}
    at, point = 0, START
    for number, block in enumerate(blocks):
        end, left = at, len(block["faults"])
        while left:
            left -= audit[end] != "I"
            end += 1
        if number == len(blocks) - 1:
            end = len(audit)
        yield {"conv_id": block["conv_id"], "place": block["place"], "edits": audit[at:end], "point": point, **totals}
        *_, (_, _, last) = follow(audit[at:end], block["initials"], point)
        at, point, totals = end, int(last), dict.fromkeys(totals)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repairs of every conversation, and its repaired turns.

    ``turns`` has ``conv_id, turn, role, text``. A conversation's turns are taken
    by ``turn``, nulls first; equal numbers by role, then by the text's first 32
    characters, then by its MD5. A null role or text counts as one blank. Rows
    without a ``conv_id`` belong to no conversation and are left out.

    A turn is blank without any visible character, a duplicate if role and text
    were there before, and truncated if it ends in neither ``.``, ``!`` nor ``?``;
    its first fault counts. Blank and duplicate turns are deleted.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``
    for every conversation (ties in cost go to the audit that sorts first), and
    ``conv_id, place, turn, role, text, edit`` for every turn that remains or was
    inserted (with an empty text), in the order of ``place``.
    """
    rows = _distinct_turns(turns)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "turn", "role", "head", "digest"]
    narrow = rows.select(*order, F.col("turn").cast("long").alias("number"), "copies", "fault")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row | {"turn": row["number"]} for batch in batches for row in batch.to_pylist())
        yield from _batches(_blocks(rows, TaskContext.get().partitionId()), block_schema)

    id_arrow = _arrow_type(turns)
    block_schema = pa.schema([("conv_id", id_arrow), ("place", pa.int64()), ("initials", pa.string()), ("faults", pa.string()),
                              ("turns", pa.list_(pa.int64())), ("roles", pa.list_(pa.string())), ("digests", pa.list_(pa.binary()))])
    blocks = saved(narrow.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, f"conv_id {id_type}, place long, initials string, faults string, turns array<long>, roles array<string>, "
             "digests array<binary>"), "blocks")

    def parse_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((row for group in whole_groups(batches, ["conv_id"]) for row in _repair(group.to_pylist())), edit_schema)

    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    edit_schema = pa.schema([("conv_id", id_arrow), ("place", pa.int64()), ("edits", pa.string()), ("point", pa.int64()),
                             *[(c, pa.int64()) for c in counts], ("audit", pa.string())])
    edits = saved(blocks.select("conv_id", "place", "initials", "faults").repartition("conv_id").sortWithinPartitions("conv_id", "place")
                  .mapInArrow(parse_all, f"conv_id {id_type}, place long, edits string, point long, "
                              + ", ".join(f"{c} long" for c in counts) + ", audit string"), "edits")

    number = F.col("turn").cast("long")
    gaps = rows.groupBy("conv_id").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps"))
    summary = edits.where("audit IS NOT NULL").join(gaps, "conv_id").select("conv_id", "gaps", *counts[:4], "cost", "audit")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((row for batch in batches for block in batch.to_pylist() for row in _remaining(block)), turn_schema)

    turn_schema = pa.schema([("conv_id", id_arrow), ("place", pa.int64()), ("number", pa.int64()), ("was", pa.string()),
                             ("digest", pa.binary()), ("role", pa.string()), ("edit", pa.string())])
    left = (blocks.join(edits.select("conv_id", "place", "edits", "point"), ["conv_id", "place"])
            .mapInArrow(apply, f"conv_id {id_type}, place long, number long, was string, digest binary, role string, edit string"))
    texts = rows.select("conv_id", number.alias("number"), F.col("role").alias("was"), "digest", "text")
    kept = left.where("digest IS NOT NULL").alias("l").join(
        texts.alias("t"), (F.col("l.conv_id") == F.col("t.conv_id")) & (F.col("l.was") == F.col("t.was"))
        & (F.col("l.digest") == F.col("t.digest")) & F.col("l.number").eqNullSafe(F.col("t.number")))
    columns = ["l.conv_id", "l.place", F.col("l.number").alias("turn"), "l.role"]
    repaired = kept.select(*columns, "t.text", "l.edit").unionByName(
        left.where("digest IS NULL").alias("l").select(*columns, F.lit("").alias("text"), "l.edit"))
    return summary, repaired


def _remaining(block: dict) -> Iterator[dict]:
    """The turns of one block that its edits keep, change or insert."""
    names = {"u": "user", "a": "assistant"}
    for step, (edit, turn, role) in enumerate(follow(block["edits"], block["initials"], block["point"])):
        if edit and edit != "D":
            old = {"number": None, "was": None, "digest": None} if edit == "I" else {
                "number": block["turns"][turn], "was": block["roles"][turn], "digest": block["digests"][turn]}
            yield {"conv_id": block["conv_id"], "place": block["place"] * 4 * BLOCK_TURNS + step, **old,
                   "role": old["was"] if edit == "K" else names[role], "edit": edit}


def _arrow_type(turns: DataFrame) -> pa.DataType:
    return to_arrow_type(turns.schema["conv_id"].dataType)


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``repair``'s counts with ``repaired_sha256``, the digest of the repaired turns.

    The digest covers ``role:text`` of every turn, joined by line breaks. It reads
    a conversation's turns one after another, since SHA-256 has no other way.
    Every ``conv_id`` of ``conversations`` gets a row, also without any turn.
    """
    summary, repaired = repair(turns)
    id_type, id_arrow = turns.schema["conv_id"].dataType.simpleString(), _arrow_type(turns)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_digests(row for batch in batches for row in batch.to_pylist()),
                            pa.schema([("conv_id", id_arrow), ("repaired_sha256", pa.string())]))

    hashed = (repaired.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line")).repartition("conv_id")
              .sortWithinPartitions("conv_id", "place").drop("place").mapInArrow(digests, f"conv_id {id_type}, repaired_sha256 string"))
    report = summary.join(hashed, "conv_id", "left")
    if conversations is not None:
        report = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(report, "conv_id", "left")
    empty = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0)
    return report.fillna(empty).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})


def _digests(rows: Iterable[dict]) -> Iterator[dict]:
    conversation, digest = None, None
    for row in rows:
        if digest is not None and row["conv_id"] == conversation:
            digest.update(b"\n")
        else:
            if digest is not None:
                yield {"conv_id": conversation, "repaired_sha256": digest.hexdigest()}
            conversation, digest = row["conv_id"], hashlib.sha256()
        digest.update(row["line"].encode("utf-8", "replace"))
    if digest is not None:
        yield {"conv_id": conversation, "repaired_sha256": digest.hexdigest()}
