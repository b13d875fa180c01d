"""Repairing the turn structure of conversations with as few edits as possible.

A repaired conversation has an optional system turn and then user and assistant turns
in pairs. What its repair costs depends only on a short signature: for each row the
first letter of its role and its fault. Signatures are sorted by their ends, so that
equal ends lie next to each other and form one path of an automaton. Each node of it
stands for one such end and holds, for every state of the wanted structure, the least
cost from there on and the edit to begin with. All conversations share the nodes, and
copies of a conversation cost nothing.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelwise.llm.tables import keep

BLANKS = " \t\n\x0b\x0c\r"
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 3, 4, 3, 3

# States of the wanted structure: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the state after a turn with the role that the state asks for
ROLE = {USER: "user", ASSISTANT: "assistant"}
ALLOWED = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

Node = tuple[tuple[int, str], ...]  # for each state the least cost of what follows and the first edit


def _with_inserts(own: list[tuple[int, str]]) -> Node:
    """Let each state also begin with inserted turns; equal costs take the first letter in the alphabet."""
    best = list(own)
    for _ in range(2):
        best = [min(own[s], (INSERT_COST + best[NEXT[s]][0], "I")) for s in range(4)]
    return tuple(best)


#: After the last row, only an empty structure or one that ends with an assistant turn is complete.
END = _with_inserts([(0, ""), (1 << 60, ""), (1 << 60, ""), (0, "")])


def node(symbol: str, after: Node) -> Node:
    """The node for a row in front of the rows that ``after`` stands for.

    A symbol is the role's first letter, upper case if the text is cut off, or ``x``
    for a row that must go.
    """
    extra = TRUNCATED_COST if symbol.isupper() else 0
    own = []
    for state in range(4):
        edits = [(DELETE_COST + after[state][0], "D")]
        if symbol != "x":
            edits.append((REROLE_COST + extra + after[NEXT[state]][0], "R"))
            if (kept := ALLOWED.get((state, symbol.lower()))) is not None:
                edits.append((KEEP_COST + extra + after[kept][0], "K"))
        own.append(min(edits))
    return _with_inserts(own)


def edits_of(ends: str, path: list[Node]) -> str:
    """The cheapest edits of a conversation, given its reversed signature and the nodes along it."""
    state, at, edits = START, len(ends), []
    while edit := path[at][state][1]:
        edits.append(edit)
        if edit != "I":
            at -= 1
        if edit == "K":
            state = ALLOWED[state, ends[at].lower()]
        elif edit != "D":
            state = NEXT[state]
    return "".join(edits)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of signatures that come sorted by their ends; only the path to the last one is held."""
    ends, path, cost, edits = "", [END], 0, ""
    for batch in batches:
        costs, audits = [], []
        for own in batch.column("ends").to_pylist():
            if own != ends:
                shared = next((i for i, (a, b) in enumerate(zip(own, ends)) if a != b), min(len(own), len(ends)))
                del path[shared + 1:]
                for symbol in own[shared:]:
                    path.append(node(symbol, path[-1]))
                ends, cost, edits = own, path[-1][START][0], edits_of(own, path)
            costs.append(cost)
            audits.append(edits)
        columns = [c for c in batch.schema.names if c != "ends"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(costs, pa.int64()),
                                          pa.array(audits, pa.string())], names=[*columns, "cost", "audit"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the letters of neighbouring rows of a conversation; the pieces are numbered in order."""
    part, number = TaskContext.get().partitionId(), itertools.count()
    for batch in batches:
        keys, letters = batch.column("key").to_numpy(), "".join(batch.column("letter").to_pylist())
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conversation").take(pa.array(starts)), pa.array(np.full(len(starts), part, np.int64)),
             pa.array([next(number) for _ in starts], pa.int64()),
             pa.array([letters[a:b] for a, b in zip(starts, np.append(starts[1:], len(keys)))], pa.string())],
            names=["conversation", "part", "number", "letters"])


#: One letter for each role (system, user, assistant, other) and fault (none, blank, duplicate, truncated).
LETTERS = "ABCDEFGHIJKLMNOP"
ROLES, FAULTS, SYMBOLS = "ssssuuuuaaaaoooo", "-bdt-bdt-bdt-bdt", "sxxSuxxUaxxAoxxO"


def _texts(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The needed columns under fixed names; ``h1`` and ``h2`` tell roles and texts apart."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    return rows.select(F.col(conv_col).alias("conversation"), F.col(turn_col).alias("turn"), role.alias("role"),
                       text.alias("text"), F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, role).alias("h2"))


def plan_repairs(rows: DataFrame, known: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """For each conversation its faults, the least cost of a repair and the edits.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the rows
    with that fault (the first that applies), and ``illegal`` the neighbours whose roles may
    not follow each other. ``audit`` has a letter for each edit in order: K keeps a row, R
    gives it the role that fits, D deletes it and I inserts an empty turn. Of equally cheap
    edits, the first in the alphabet are taken. ``known`` may name further conversations in its
    column ``conv_col``; those without rows need no edits.

    Null texts and roles count as empty, other roles than the three fit nowhere, null turns come first and null conversation
    ids form one conversation. Rows of one turn are ordered by role and then by a hash of their
    text, so that repeated rows lie together. Texts of any length only leave two hashes and their last
    character. Other columns are ignored; an empty table gives an empty result. Several tasks
    read a long conversation in pieces; only its letters come together.
    """
    texts = _texts(rows, conv_col, turn_col, role_col, text_col)
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("h1"), F.col("h2")]
    tail = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    seen = F.row_number().over(Window.partitionBy("conversation", "h1", "h2").orderBy(F.col("turn").asc_nulls_first())) > 1
    slim = texts.withColumn("tail", tail).drop("text").withColumn("seen", seen)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(F.col("tail") == "", 1).when(F.col("seen"), 2).when(F.col("tail").isin(*".!?"), 0).otherwise(3)
    slim = slim.select("conversation", "turn", "role", "h1", "h2", "seen", F.xxhash64("conversation").alias("key"),
                       F.substring(F.lit(LETTERS), role * 4 + fault + 1, F.lit(1)).alias("letter"))
    sorted_rows = slim.repartitionByRange("conversation", *order, "seen").sortWithinPartitions("conversation", *order, "seen")
    pieces = sorted_rows.select("conversation", "key", "letter").mapInArrow(_pieces, StructType([
        slim.schema["conversation"], *(StructField(c, LongType()) for c in ("part", "number")), StructField("letters", StringType())]))
    letters = pieces.groupBy("conversation").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("part", "number", "letters"))), lambda p: p["letters"]), "").alias("letters"))

    turns = texts.select("conversation", "turn")
    if known is not None:
        turns = turns.unionByName(known.select(F.col(conv_col).alias("conversation"), F.lit(None).cast(
            texts.schema["turn"].dataType).alias("turn")))
    gaps = turns.groupBy("conversation").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    whole = gaps.join(letters.withColumnRenamed("conversation", "_c"), F.col("conversation").eqNullSafe(F.col("_c")), "left")
    whole = whole.withColumn("letters", F.coalesce("letters", F.lit("")))

    def read(meaning: str) -> Column:
        return F.translate("letters", LETTERS, meaning)

    def times(text: Column, part: str) -> Column:
        return F.regexp_count(text, F.lit(part)).cast("long")

    pairs = F.greatest(F.length("letters") - 1, F.lit(0)).cast("long")
    counted = whole.select(
        "conversation", "gaps", *(times(read(FAULTS), f[0]).alias(f) for f in ("blank", "duplicate", "truncated")),
        (pairs - times(read(ROLES), "su") - times(read(ROLES), "ua") - times(read(ROLES), "au")).alias("illegal"),
        F.reverse(read(SYMBOLS)).alias("ends"))
    counted = counted.repartitionByRange("ends", "conversation").sortWithinPartitions("ends", "conversation")
    planned = counted.mapInArrow(_plan, counted.drop("ends").withColumn("cost", F.lit(0).cast("long")).withColumn(
        "audit", F.lit("")).schema)
    return keep(planned.withColumnRenamed("conversation", conv_col), "repairs")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits on rows that follow their conversation's ``audit`` in order."""
    conversation, audit, at, state = None, "", 0, START
    for batch in batches:
        out: list[tuple] = []
        for own, edits, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conversation", "audit", "turn", "role", "text"))):
            if edits is not None:
                conversation, audit, at, state = own, edits, 0, START
            else:
                edit, at = audit[at], at + 1
                if edit == "K":
                    state = ALLOWED[state, role[0]]
                elif edit == "R":
                    state = NEXT[state]
                    role = ROLE[state]
                if edit != "D":
                    out.append((own, turn, edit, role, text))
            while audit[at:at + 1] == "I":
                state, at = NEXT[state], at + 1
                out.append((conversation, None, "I", ROLE[state], ""))
        columns = list(zip(*out)) or [()] * 5
        types = [batch.schema.field("conversation").type, batch.schema.field("turn").type, *[pa.string()] * 3]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["conversation", "turn", "edit", "role", "text"])


def repaired_rows(rows: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of all conversations after the edits that ``plan_repairs`` found for the same rows.

    Returns conversation, turn (null if inserted), ``edit``, role and text. The turns of a
    conversation follow each other in order within one partition. They stream through its task; a
    long conversation is never held as a whole. Odd values are treated as ``plan_repairs`` states.
    """
    texts = _texts(rows, conv_col, turn_col, role_col, text_col)
    none = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in texts.schema}
    first = plans.select(F.col(conv_col).alias("conversation"), *(none[c] for c in texts.columns[1:]), "audit")
    both = first.unionByName(texts.withColumn("audit", F.lit(None).cast("string")))
    order = ["conversation", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "h1", "h2"]
    schema = texts.select("conversation", "turn", F.lit("").alias("edit"), "role", "text").schema
    done = both.repartition("conversation").sortWithinPartitions(*order).mapInArrow(_apply, schema)
    return done.select(F.col("conversation").alias(conv_col), F.col("turn").alias(turn_col), "edit",
                       F.col("role").alias(role_col), F.col("text").alias(text_col))


def transcript_hashes(repaired: DataFrame, conv_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """SHA-256 of each conversation of ``repaired_rows`` as lines ``role:text``; those without turns are left out."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, state = None, None
        for batch in batches:
            out = []
            for conversation, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conversation != own:
                    if state is not None:
                        out.append((own, state.hexdigest()))
                    own, state = conversation, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], batch.column(0).type),
                                              pa.array([x[1] for x in out], pa.string())], names=[conv_col, "sha256"])
            kind = batch.column(0).type
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([own], kind), pa.array([state.hexdigest()])], names=[conv_col, "sha256"])

    return repaired.select(conv_col, role_col, text_col).mapInArrow(digest, StructType([
        repaired.schema[conv_col], StructField("sha256", StringType())]))


def repair_summaries(rows: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``plan_repairs`` with ``repaired_sha256``, the hash of each repaired conversation (that of an empty text if nothing is left)."""
    plans = plan_repairs(rows, known)
    hashes = transcript_hashes(repaired_rows(rows, plans)).withColumnRenamed("conv_id", "_c")
    return plans.join(hashes, F.col("conv_id").eqNullSafe(F.col("_c")), "left").select(
        *plans.columns, F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
