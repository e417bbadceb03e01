"""Find faults in chat conversations and repair each with the cheapest edits.

A sound conversation is an optional system message followed by pairs of a user
and an assistant message.  Rows are read by turn; those without a turn come
first, and rows with equal turns keep the order in which Spark reads them.  A
row has at most one fault, the first that applies:

* blank: the text has nothing but white space;
* duplicate: role and text equal those of an earlier row of the conversation;
* truncated: the text doesn't end with a full stop, exclamation or question mark.

Each row is kept (K, free), gets the role that fits (R, 1) or is deleted (D, 2);
a user or assistant message without text may be inserted anywhere (I, 5).  Blank
and duplicate rows must go, and a truncated row costs 5 more if it stays.  Of
equally cheap repairs the one whose letters come first in ASCII order is taken.

The repair needs one letter per row, not the texts.  Costs are worked out from
the end of a conversation to its start; only every n-th cost vector is kept, for
n about the square root of the rows, and the vectors between two of them are
worked out again while the edits are read off from start to end.

A null role or text counts as one space.  Rows without a conv_id form one
conversation.  An empty table gives no rows, and other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import settle

WHITE = " \t\n\x0b\f\r"
KEEP, RENAME, DELETE, INSERT = 0, 1, 2, 5
TRUNCATED_COST = 5

ROLES = "sua-"  # initials of the roles; "-" stands for any other
FAULTS = ("none", "blank", "duplicate", "truncated")
#: One letter for each role initial and fault, in the order of ROLES and then FAULTS.
CODES = "ABCDEFGHIJKLMNOP"
MEANING = {code: (ROLES[i // 4], FAULTS[i % 4]) for i, code in enumerate(CODES)}

#: What a repaired conversation may hold next, by the initial of its last message ("" at the start).
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
STATES = tuple(FOLLOWS)
ADDED = {"": "user", "s": "user", "u": "assistant", "a": "user"}
#: Cheapest way to end from each state: only the start and an assistant message may come last.
AT_END = (0, 2 * INSERT, INSERT, 0)


@functools.cache
def edits(code: str, state: str) -> tuple[tuple[str, int, str], ...]:
    """The edits that a row allows after ``state``: letter, cost and the state that follows."""
    role, fault = MEANING[code]
    found = [("D", DELETE, state)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        if role in FOLLOWS[state]:
            found.append(("K", KEEP + extra, role))
        found.append(("R", RENAME + extra, ADDED[state][0]))
    return tuple(found)


@functools.cache
def costs_before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cheapest cost from each state before a row, given those after it."""
    cost = dict(zip(STATES, after))
    held = {s: min(price + cost[then] for _, price, then in edits(code, s)) for s in STATES}
    for _ in range(2):  # at most two insertions in a row can pay
        held = {s: min(held[s], INSERT + held[ADDED[s][0]]) for s in STATES}
    return tuple(held.values())


@functools.cache
def vector_before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """``costs_before`` less its smallest value: only differences matter, and few vectors exist."""
    held = costs_before(code, after)
    return tuple(c - min(held) for c in held)


@functools.cache
def next_edit(code: str, state: str, after: tuple[int, ...]) -> tuple[str, int, str]:
    """The first letter in ASCII order that begins a cheapest repair, its cost and the state that follows."""
    here, then = dict(zip(STATES, costs_before(code, after))), dict(zip(STATES, after))
    tight = [e for e in edits(code, state) if e[1] + then[e[2]] == here[state]]
    added = ADDED[state][0]
    if INSERT + here[added] == here[state]:
        tight.append(("I", INSERT, added))
    return min(tight)


def plan_repair(codes: str) -> tuple[str, int]:
    """The edits of a conversation, given one code per row, and their cost."""
    step = math.isqrt(len(codes)) + 1
    checkpoints, vector = [AT_END], AT_END
    for at in range(len(codes) - 1, -1, -1):
        vector = vector_before(codes[at], vector)
        if at % step == 0:
            checkpoints.append(vector)
    checkpoints.pop()
    state, cost, letters = "", 0, []
    for first in range(0, len(codes), step):
        block, vectors = codes[first:first + step], [checkpoints.pop()]
        for code in block[:0:-1]:
            vectors.append(vector_before(code, vectors[-1]))
        for code in block:
            letter, after = "I", vectors.pop()
            while letter == "I":
                letter, price, state = next_edit(code, state, after)
                letters.append(letter)
                cost += price
    while state in ("s", "u"):
        letters.append("I")
        cost, state = cost + INSERT, ADDED[state][0]
    return "".join(letters), cost


def read_messages(rows: DataFrame) -> DataFrame:
    """The rows with their reading order, written once so that it can't change."""
    return settle(rows.select(
        "conv_id", F.col("turn").cast("long"), F.monotonically_increasing_id().alias("row"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")), "conversation-rows")


def row_codes(messages: DataFrame) -> DataFrame:
    """One string of codes per conversation: (conv_id, codes), and its missing turns (gaps).

    Rows are dealt out by ranges of conversation and turn, so that a very long
    conversation spreads over many tasks; only its letters come together.
    Equal messages are found by two 64-bit hashes.
    """
    ending = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    marks = messages.select(
        "conv_id", "turn", "row", F.array_position(F.lit([*ROLES]), F.substring("role", 1, 1)).cast("int").alias("role"),
        F.when(ending == "", FAULTS.index("blank")).when(~ending.isin(*".!?"), FAULTS.index("truncated")).otherwise(0).alias("fault"),
        F.xxhash64("role", "text").alias("k1"), F.xxhash64("text", F.lit(":"), "role").alias("k2"))
    order = ["conv_id", "turn", "row"]
    placed = settle(marks.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "conversation-order")
    first = placed.groupBy("conv_id", "k1", "k2").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != FAULTS.index("blank")) & F.col("first").isNull(), FAULTS.index("duplicate")).otherwise(F.col("fault"))
    role = F.when(F.col("role") == 0, F.lit(len(ROLES))).otherwise(F.col("role")) - 1
    coded = placed.join(first, "place", "left").withColumn("code", F.substring(F.lit(CODES), role * 4 + fault + 1, F.lit(1)))
    parts = coded.groupBy("conv_id", F.shiftright("place", 33).alias("part")).agg(
        F.expr("listagg(code, '') within group (order by place)").alias("codes"))
    whole = parts.groupBy("conv_id").agg(F.expr("listagg(codes, '') within group (order by part)").alias("codes"))
    turns = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return whole.join(turns, whole["conv_id"].eqNullSafe(turns["conv_id"])).select(whole["conv_id"], "codes", "gaps")


def plan_repairs(codes: DataFrame) -> DataFrame:
    """Per conversation: gaps, its faults by kind, role changes that no sound conversation has, cost and edits."""
    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, audits = [], []
            for held in batch.column("codes").to_pylist():
                number = {code: held.count(code) for code in CODES}
                roles = held.translate({ord(code): role for code, (role, _) in MEANING.items()})
                legal = sum(roles.count(pair) for pair in ("su", "ua", "au"))
                audit, cost = plan_repair(held)
                counts.append([*(sum(number[c] for c in CODES if MEANING[c][1] == fault) for fault in FAULTS[1:]),
                               len(held) - 1 - legal, cost])
                audits.append(audit)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("gaps"), *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(audits)],
                ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    conv = codes.schema["conv_id"].dataType.simpleString()
    return codes.select("conv_id", "gaps", "codes").mapInArrow(
        plan, f"conv_id {conv}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def apply_repairs(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role and text, in order within each partition.

    A conversation's edits travel ahead of its rows in the same sorted stream,
    so a task holds one Arrow batch at a time, however long a conversation is.
    """
    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, left, state, place = None, iter(""), "", 0
        out: list[tuple] = []

        def add(role: str, text: str) -> None:
            nonlocal state, place
            out.append((conv, place, role, text))
            state, place = role[0], place + 1

        def insert_until_row() -> str | None:
            for letter in left:
                if letter != "I":
                    return letter
                add(ADDED[state], "")
            return None

        def repaired() -> pa.RecordBatch:
            columns = [*zip(*out)] or [()] * len(names)
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

        for batch in batches:
            for conv_id, row, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "row", "role", "text"))):
                letter = insert_until_row()
                if row < 0:
                    conv, left, state, place = conv_id, iter(text), "", 0
                elif letter == "K":
                    add(role, text)
                elif letter == "R":
                    add(ADDED[state], text)
            kinds[0] = batch.schema.field("conv_id").type
            yield repaired()
        insert_until_row()
        if out:
            yield repaired()

    names, kinds = ["conv_id", "place", "role", "text"], [pa.null(), pa.int64(), pa.string(), pa.string()]
    heads = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(-1).cast("long").alias("row"),
                         F.lit("").alias("role"), F.col("audit").alias("text"))
    stream = heads.unionByName(messages).repartition("conv_id").sortWithinPartitions("conv_id", F.col("row") >= 0, "turn", "row")
    return stream.select("conv_id", "row", "role", "text").mapInArrow(
        repair, f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation, its ``role:text`` rows joined by newlines.

    A digest reads its rows one after another, so a conversation's rows pass
    through one task, as :func:`apply_repairs` leaves them.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, held = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    if held:
                        ids.append(conv)
                        digests.append(held.hexdigest())
                    conv, held = conv_id, hashlib.sha256()
                held.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(digests, pa.string())], names)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([conv], batch.schema.field(0).type), pa.array([held.hexdigest()])], names)

    names = ["conv_id", "repaired_sha256"]
    return repaired.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, edits and the digest of the repaired text for every conversation of ``rows`` (conv_id, turn, role, text).

    Ids in ``conversations`` that have no rows are reported too: without faults, edits and text.
    """
    messages = read_messages(rows)
    plans = settle(plan_repairs(row_codes(messages)), "conversation-plans")
    digests = conversation_digests(apply_repairs(messages, plans)).withColumnRenamed("conv_id", "digest_of")
    report = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_of")), "left").drop("digest_of")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("listed")).distinct()
        report = ids.join(report, F.col("listed").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("listed", "conv_id")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
