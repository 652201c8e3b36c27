"""Cheapest repair of the structure of conversations.

A sound conversation is empty, or has an optional system turn and then user
and assistant turns in alternation, the assistant last.  Blank and repeated
turns are deleted; other turns may be kept, given another role or deleted, and
empty turns may be inserted.  Each edit has a cost.

What a conversation needs next depends on one of four states: nothing so far,
or the role of the last turn.  Hirschberg's method finds the cheapest edits
without a table of all costs: a vector of four costs runs forward to the
middle and another runs backward to it; the state where their sum is least
splits the conversation, and both halves are solved alike.  Among equals the
edits first in alphabetical order win; the forward vector carries their order.

Long conversations are cut into blocks of turns that tasks work on side by
side.  A block is summed up by the cost from each state to each other; the same
method then picks the states between blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshare.session import shared_dir

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a turn is free
BLOCK_BITS = 16  # a block has at most 2 ** 16 turns
_SPACE = r"[\x20\x09-\x0D]"
_STATES = range(4)  # nothing yet, after system, after user, after assistant
_FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_SOUND = {"su", "ua", "au"}
_END = "$"

# A vector has the cost and the place among the others for each state, or None.
Vector = tuple[tuple[int, int] | None, ...]
Moves = list[tuple[int, int, int, object]]  # from, to, cost, order among equals


@lru_cache(maxsize=None)
def moves(turn: str) -> Moves:
    """What can be done at one turn, edits inserted before it included.

    ``turn`` is the role's initial (``s``, ``u``, ``a``, else ``o``), in upper
    case for a truncated text, ``x`` for a turn that must go, or ``$`` for the
    end."""
    best: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(start: int, end: int, cost: int, edits: str) -> None:
        best[start, end] = min(best.get((start, end), (cost, edits)), (cost, edits))

    for start in _STATES:
        state = start
        for inserted in range(3):
            cost, edits = INSERT * inserted, "I" * inserted
            if turn == _END:
                if state in (0, 3):
                    offer(start, 0, cost, edits)
            else:
                offer(start, state, cost + DELETE, edits + "D")
                extra = TRUNCATED if turn.isupper() else 0
                if turn != "x":
                    if (state, turn.lower()) in _FOLLOWS:
                        offer(start, _FOLLOWS[state, turn.lower()], cost + extra, edits + "K")
                    for role in "ua":
                        if (state, role) in _FOLLOWS:
                            offer(start, _FOLLOWS[state, role], cost + extra + RELABEL, edits + "R")
            state = 3 if state == 2 else 2
    return [(a, b, cost, edits) for (a, b), (cost, edits) in best.items()]


def _only(state: int) -> Vector:
    return tuple((0, 0) if s == state else None for s in _STATES)


def _forward(vector: Vector, steps: Moves) -> tuple[int, Vector]:
    """The vector after ``steps``, with its least cost taken out."""
    best: list[tuple | None] = [None] * 4
    for a, b, cost, order in steps:
        if vector[a]:
            way = (vector[a][0] + cost, vector[a][1], order)
            if best[b] is None or way < best[b]:
                best[b] = way
    low = min(way[0] for way in best if way)
    places = sorted(way[1:] for way in best if way)
    return low, tuple(way and (way[0] - low, places.index(way[1:])) for way in best)


def _backward(vector: Vector, steps: Moves) -> Vector:
    """Costs from before ``steps`` to the end, less the least of them."""
    best: list[int | None] = [None] * 4
    for a, b, cost, _ in steps:
        if vector[b] and (best[a] is None or vector[b][0] + cost < best[a]):
            best[a] = vector[b][0] + cost
    low = min(cost for cost in best if cost is not None)
    return tuple(None if cost is None else (cost - low, 0) for cost in best)


@lru_cache(maxsize=100_000)
def _turn_forward(vector: Vector, turn: str) -> tuple[int, Vector]:
    return _forward(vector, moves(turn))


@lru_cache(maxsize=100_000)
def _turn_backward(vector: Vector, turn: str) -> Vector:
    return _backward(vector, moves(turn))


def crossings(items: Sequence, start: int, end: int, forward: Callable = _turn_forward,
              backward: Callable = _turn_backward) -> list[int]:
    """The state after each of ``items`` on the cheapest way from ``start`` to
    ``end``; of equal ways, the one whose edits come first in order."""
    if len(items) < 2:
        return [end] * len(items)
    middle = len(items) // 2
    left, right = _only(start), _only(end)
    for item in items[:middle]:
        left = forward(left, item)[1]
    for item in reversed(items[middle:]):
        right = backward(right, item)
    meet = min((left[s][0] + right[s][0], left[s][1], s) for s in _STATES if left[s] and right[s])[2]
    return (crossings(items[:middle], start, meet, forward, backward)
            + crossings(items[middle:], meet, end, forward, backward))


def edits(turns: str, start: int, end: int) -> list[str]:
    """The edits at each turn on the cheapest way, inserts before it first."""
    states = [start, *crossings(turns, start, end)]
    ways = {turn: {(a, b): edit for a, b, _, edit in moves(turn)} for turn in set(turns)}
    return [ways[turn][way] for turn, way in zip(turns, zip(states, states[1:]))]


def _block_costs(turns: str) -> Moves:
    """Cost and order of the way from each state to each other over a block."""
    out = []
    for start in _STATES:
        total, vector = 0, _only(start)
        for turn in turns:
            low, vector = _turn_forward(vector, turn)
            total += low
        out += [(start, end, total + way[0], way[1]) for end, way in enumerate(vector) if way]
    return out


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = [[list(step) for step in _block_costs(turns)] for turns in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(costs, pa.list_(pa.list_(pa.int64())))],
            ["conversation", "block", "steps"])


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states at both ends of each block, and each conversation's cost."""
    def forward(vector: Vector, steps: Moves) -> tuple[int, Vector]:
        return _forward(vector, steps)

    for batch in batches:
        costs, ends = [], []
        for blocks in batch.column(1).to_pylist():
            items = [[tuple(step) for step in block["steps"]] for block in blocks] + [moves(_END)]
            total, vector = 0, _only(0)
            for item in items:
                low, vector = _forward(vector, item)
                total += low
            states = [0, *crossings(items, 0, 0, forward, _backward)]
            costs.append(total)
            ends.append([{"block": block["block"], "start": a, "end": b, "last": i == len(blocks) - 1}
                         for i, (block, a, b) in enumerate(zip(blocks, states, states[1:]))])
        kind = pa.list_(pa.struct([("block", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("last", pa.bool_())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(ends, kind)],
                                         ["conversation", "cost", "ends"])


def _edit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The audit of each block, and the turns it leaves: ``at`` is the place
    of the turn in the block, ``step`` orders inserts around it and ``role`` is
    null for a turn that keeps its own."""
    names = {2: "user", 3: "assistant"}
    kind = pa.list_(pa.struct([("at", pa.int64()), ("step", pa.int32()), ("role", pa.string()), ("empty", pa.bool_())]))
    closing = {a: edit for a, _, _, edit in moves(_END)}
    for batch in batches:
        audits, left = [], []
        for turns, start, end, last in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
            done = edits(turns, start, end)
            if last:
                done.append(closing[end])
            state, kept = start, []
            for at, edit in enumerate(done):
                for step, letter in enumerate(edit):
                    if letter == "D":
                        continue
                    if letter == "K":
                        state = _FOLLOWS[state, turns[at].lower()]
                    else:
                        state = 3 if state == 2 else 2
                    kept.append({"at": at, "step": step, "role": None if letter == "K" else names[state],
                                 "empty": letter == "I"})
            audits.append("".join(done))
            left.append(kept)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(audits, pa.string()),
                                          pa.array(left, kind)], ["conversation", "block", "audit", "kept"])


def _text_key(text: Column) -> Column:
    """Orders texts nearly as the texts themselves do, and tells them apart."""
    return F.struct(F.substring(text, 1, 32).alias("head"), F.sha2(text, 256).alias("digest"))


class Repair:
    """Repair of the conversations of ``turns``.

    Turns follow their number, null first; those of equal number follow role
    and text.  A turn's first fault counts: ``blank`` (no character but white
    space, or null), ``duplicate`` (role and text seen earlier in the
    conversation) or ``truncated`` (no full stop, exclamation or question mark
    at the end).  Rows without a conversation are left out.  An empty table
    gives no rows.  Other columns are ignored.
    """

    def __init__(self, turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text", block_bits: int = BLOCK_BITS):
        shared_dir(turns.sparkSession)
        text = F.coalesce(F.col(text_col), F.lit(""))
        self._texts = turns.select(
            F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
            F.coalesce(F.col(role_col), F.lit("")).alias("role"), text.alias("text"),
            _text_key(text).alias("key")).where("conversation is not null")
        closed = F.rtrim(F.translate("text", "\t\n\v\f\r", "     "))
        ordered = (self._texts.select(
            "conversation", "turn", "role", "key", (closed == "").alias("blank"),
            (~F.substring(closed, -1, 1).isin(".", "!", "?")).alias("truncated"))
            .repartitionByRange("conversation", "turn", "role", "key")
            .sortWithinPartitions("conversation", "turn", "role", "key").checkpoint())
        # Partitions are in order, so these numbers are too; those of one
        # conversation within a block have no gaps.
        placed = ordered.withColumn("place", F.monotonically_increasing_id())
        repeated = (placed.groupBy("conversation", "role", "key").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"))
        initial = F.substring("role", 1, 1)
        initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
        self._rows = (placed.join(repeated, ["conversation", "role", "key"], "left")
                      .withColumns({"fault": F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate")
                                    .when(F.col("truncated"), "truncated"), "initial": initial,
                                    "block": F.shiftright("place", block_bits)})
                      .select("conversation", "turn", "role", "key", "place", "block", "initial", "fault",
                              F.when(F.col("fault").isin("blank", "duplicate"), "x")
                              .when(F.col("fault") == "truncated", F.upper("initial"))
                              .otherwise(F.col("initial")).alias("code")).checkpoint())
        in_order = F.array_sort(F.collect_list(F.struct("place", "code", "initial")))
        letters = F.array_join(F.col("rows.code"), ""), F.array_join(F.col("rows.initial"), "")
        self._blocks = (self._rows.groupBy("conversation", "block").agg(in_order.alias("rows"), F.min("place").alias("first"))
                        .select("conversation", "block", letters[0].alias("turns"), "first", letters[1].alias("initials"))
                        .checkpoint())
        kind = self._blocks.schema["conversation"].dataType.simpleString()
        joined = (self._blocks.select("conversation", "block", "turns")
                  .mapInArrow(_sum_up, f"conversation {kind}, block bigint, steps array<array<bigint>>")
                  .groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("block", "steps"))).alias("blocks"))
                  .mapInArrow(_join_blocks, f"conversation {kind}, cost bigint,"
                              " ends array<struct<block: bigint, start: int, end: int, last: boolean>>").checkpoint())
        self._costs = joined.select("conversation", "cost")
        ends = joined.select("conversation", F.inline("ends"))
        self._edits = (self._blocks.join(ends, ["conversation", "block"])
                       .select("conversation", "block", "turns", "start", "end", "last")
                       .mapInArrow(_edit_blocks, f"conversation {kind}, block bigint, audit string,"
                                   " kept array<struct<at: bigint, step: int, role: string, empty: boolean>>").checkpoint())

    def report(self) -> DataFrame:
        """One row per conversation: ``conversation, gaps, blank, duplicate,
        truncated, illegal, cost, audit``.

        ``gaps`` counts turn numbers missing between the first and the last,
        ``illegal`` neighbours whose roles don't follow one another in a sound
        conversation, and ``audit`` has the initials of the edits in order:
        keep, relabel, delete, insert.
        """
        faults = self._rows.groupBy("conversation").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
            *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
        # A sound pair in a row of pairs: each initial with the one before it.
        inner = F.length("initials") - 1 - sum(
            F.regexp_count("initials", F.lit(f"{pair[0]}(?={pair[1]})")) for pair in sorted(_SOUND))
        sides = F.array_sort(F.collect_list(F.struct("block", F.substring("initials", 1, 1).alias("first"),
                                                     F.substring("initials", -1, 1).alias("last"))))
        pairs = F.zip_with(F.slice("sides.last", 1, F.size("sides") - 1), F.slice("sides.first", 2, F.size("sides")),
                           lambda last, first: F.concat(last, first))
        neighbours = (self._blocks.withColumn("inner", inner).groupBy("conversation")
                      .agg(F.sum("inner").alias("inner"), sides.alias("sides"))
                      .select("conversation", (F.col("inner") + F.size(F.filter(pairs, lambda p: ~p.isin(*_SOUND))))
                              .cast("long").alias("illegal")))
        audits = self._edits.groupBy("conversation").agg(
            F.array_join(F.array_sort(F.collect_list(F.struct("block", "audit")))["audit"], "").alias("audit"))
        return (faults.join(neighbours, "conversation").join(self._costs, "conversation").join(audits, "conversation")
                .select("conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    def turns(self) -> DataFrame:
        """The repaired turns: ``conversation, place, step, role, text``, in
        the order of ``place`` and ``step``."""
        kept = (self._edits.select("conversation", "block", F.inline("kept"))
                .join(self._blocks.select("conversation", "block", "first"), ["conversation", "block"])
                .select("conversation", (F.col("first") + F.col("at")).alias("place"), "step",
                        F.col("role").alias("new_role"), "empty"))
        inserted = kept.where("empty").select("conversation", "place", "step", F.col("new_role").alias("role"), F.lit("").alias("text"))
        names = ["conversation", "turn", "role", "key"]
        own = kept.where(~F.col("empty")).join(self._rows.select(*names, "place"), ["conversation", "place"])
        # Equal turns are in the table once; at most one of them is kept.
        texts = (self._texts.withColumn("number", F.coalesce("turn", F.lit(0))).withColumn("numbered", F.col("turn").isNotNull())
                 .groupBy("conversation", "number", "numbered", "role", "key").agg(F.first("text").alias("text")))
        own = own.withColumns({"number": F.coalesce("turn", F.lit(0)), "numbered": F.col("turn").isNotNull()})
        found = own.join(texts, ["conversation", "number", "numbered", "role", "key"])
        return found.select("conversation", "place", "step", F.coalesce("new_role", "role").alias("role"), "text").union(inserted)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state = None, None
    for batch in batches:
        names, digests = [], []
        for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if state is None or conversation != current:
                if state is not None:
                    names.append(current)
                    digests.append(state.hexdigest())
                current, state = conversation, hashlib.sha256(line.encode())
            else:
                state.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_arrays([pa.array(names, batch.schema.field(0).type), pa.array(digests, pa.string())],
                                         ["conversation", "sha256"])
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([state.hexdigest()])],
                                         ["conversation", "sha256"])


def digests(turns: DataFrame) -> DataFrame:
    """``conversation, sha256`` of the lines ``role:text`` of each conversation
    of :meth:`Repair.turns`, joined by newlines.  Texts stream through the
    digest, so a long conversation takes no memory."""
    kind = turns.schema["conversation"].dataType.simpleString()
    return (turns.repartition("conversation").sortWithinPartitions("conversation", "place", "step")
            .select("conversation", F.concat_ws(":", "role", "text").alias("line"))
            .mapInArrow(_digest, f"conversation {kind}, sha256 string"))
