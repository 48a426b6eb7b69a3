"""Conversations put back into order: an optional system turn, then user and assistant in turn.

Turns are dealt out by conversation and sorted, so a task sees one conversation after the
other.  It keeps, for each role the repaired conversation may end in, the cheapest list of
edits so far.  For every turn it notes in four bytes how each of them came about, and goes
back through these notes at the conversation's end.  Notes and texts of a long conversation
go to a file of the task, so memory holds one byte of edits for each of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

SPACES = " \t\n\x0b\x0c\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: What each edit costs; a truncated turn that stays costs 1 more.
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
#: Where a repaired conversation may stand: nothing yet, after a system, user or assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT_ROLE = ("user", "user", "assistant", "user")
AFTER = {"user": AFTER_USER, "assistant": AFTER_ASSISTANT}
#: Inserted turns that lead from each place to an allowed end.
TO_END = (0, 2, 1, 0)
#: A place that costs this much more than the cheapest is never on the best way.
HOPELESS = 7
#: Bytes of notes or texts of one conversation held in memory.
HELD_BYTES = 16_000_000
EDITS = "KRD"


def after_inserts(place: int, n: int) -> int:
    for _ in range(n):
        place = AFTER[NEXT_ROLE[place]]
    return place


@lru_cache(maxsize=None)
def take_turn(ways: tuple[tuple[int, int], ...], initial: str, fault: int) -> tuple[int, tuple[tuple[int, int], ...], bytes]:
    """One more turn: by how much all costs rose, the new ways and the notes on where they come from.

    ``ways`` has (place, cost) for the cheapest edits that lead to each place, in the
    alphabetical order of these edits.  No list of edits begins another one of as many
    turns, so what follows never changes that order.
    """
    stays = fault in (SOUND, TRUNCATED)
    best: dict[int, tuple] = {}
    for order, (place, cost) in enumerate(ways):
        for inserts in range(3):
            here = after_inserts(place, inserts)
            spent = cost + inserts * INSERT
            options = [("D", here, spent + DELETE)]
            if stays:
                spent += fault == TRUNCATED
                options.append(("R", AFTER[NEXT_ROLE[here]], spent + REROLE))
                if initial == NEXT_ROLE[here][0]:
                    options.append(("K", AFTER[NEXT_ROLE[here]], spent + KEEP))
                elif initial == "s" and here == START:
                    options.append(("K", AFTER_SYSTEM, spent + KEEP))
            for edit, there, total in options:
                way = (total, order, "I" * inserts + edit, place)
                best[there] = min(best.get(there, way), way)
    least = min(way[0] for way in best.values())
    kept = sorted((order, edits, there, cost, place) for there, (cost, order, edits, place) in best.items() if cost < least + HOPELESS)
    notes = bytearray(4)
    for _, edits, there, _, place in kept:
        notes[there] = place | (len(edits) - 1) << 2 | EDITS.index(edits[-1]) << 4
    return least, tuple((there, cost - least) for _, _, there, cost, _ in kept), bytes(notes)


class Repair:
    """The cheapest edits of one conversation, told turn by turn."""

    def __init__(self):
        self.ways, self.cost = ((START, 0),), 0
        self.notes, self.turns = (SpooledTemporaryFile(HELD_BYTES) for _ in range(2))
        self.faults, self.illegal, self.last_initial = [0] * 4, 0, None
        self.first_turn = self.last_turn = None
        self.n_numbers = 0

    def add(self, turn, role: bytes, text: bytes, fault: int) -> None:
        initial = role.decode()[:1]
        rise, self.ways, notes = take_turn(self.ways, initial, fault)
        self.cost += rise
        self.notes.write(notes)
        self.turns.write(b"%d %d\n%b%b" % (len(role), len(text), role, text))
        self.faults[fault] += 1
        if self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.last_initial = initial
        if turn is not None and turn != self.last_turn:
            self.first_turn, self.last_turn = turn if self.first_turn is None else self.first_turn, turn
            self.n_numbers += 1

    @property
    def gaps(self) -> int:
        """Turn numbers missing between the first and the last."""
        return 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.n_numbers

    def edits(self) -> tuple[int, str]:
        """The least cost, and the initials of the edits: the first in alphabetical order of those that cost it."""
        cost, _, place = min((cost + TO_END[place] * INSERT, order, place) for order, (place, cost) in enumerate(self.ways))
        backwards = bytearray(b"I" * TO_END[place])
        end = self.notes.seek(0, 2)
        while end:
            start = max(0, end - (1 << 20))
            self.notes.seek(start)
            block = self.notes.read(end - start)
            for at in range(len(block) - 4, -1, -4):
                note = block[at + place]
                place = note & 3
                backwards += b"KRD"[note >> 4 : (note >> 4) + 1] + b"I" * (note >> 2 & 3)
            end = start
        return self.cost + cost, backwards[::-1].decode()

    def repaired(self, edits: str) -> Iterator[tuple[str, bytes, bytes]]:
        """Edit, role and text of every turn that is left."""
        place, turns = START, self.turns
        turns.seek(0)
        for edit in edits:
            role, text = NEXT_ROLE[place].encode(), b""
            if edit != "I":
                sizes = turns.readline().split()
                own, text = turns.read(int(sizes[0])), turns.read(int(sizes[1]))
                if edit == "D":
                    continue
                role = own if edit == "K" else role
            place = AFTER_SYSTEM if edit == "K" and role[:1] == b"s" else AFTER[NEXT_ROLE[place]]
            yield edit, role, text


def faulty_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns by conversation and in order, with ``fault``: blank, told before, or without a full stop at its end."""
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
    ).repartition("conv")
    # Tasks hold whole conversations already, so looking for repeats sorts but does not shuffle.
    repeated = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(end == "", BLANK).when(F.col("repeated"), DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    found = rows.withColumn("repeated", repeated).select("conv", "turn", "role", "text", fault.alias("fault"))
    return found.sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "text")


def _each_conversation(turns: DataFrame, fields: str, rows_of: Callable[[Repair], Iterator[tuple]]) -> DataFrame:
    """Rows that ``rows_of`` makes of every conversation of sorted ``turns``."""
    out = StructType([StructField("conv", turns.schema["conv"].dataType), *StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, waiting, n_bytes = to_arrow_schema(out), [], 0
        repair, current = None, None

        def made() -> Iterator[tuple]:
            return ((current, *row) for row in rows_of(repair))

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)

        def rows() -> Iterator[tuple]:
            nonlocal repair, current
            for batch in batches:
                columns = [batch.column(i).to_pylist() for i in (0, 1)]
                texts = [batch.column(i).cast(pa.large_binary()).to_pylist() for i in (2, 3)]
                for conv, turn, role, text, fault in zip(*columns, *texts, batch.column(4).to_pylist()):
                    if repair is None or conv != current:
                        if repair is not None:
                            yield from made()
                        repair, current = Repair(), conv
                    repair.add(turn, role, text, fault)
            if repair is not None:
                yield from made()

        for row in rows():
            waiting.append(row)
            n_bytes += sum(len(v) for v in row if isinstance(v, (str, bytes)))
            if n_bytes > HELD_BYTES or len(waiting) == 10_000:
                yield packed()
                waiting, n_bytes = [], 0
        if waiting:
            yield packed()

    return turns.mapInArrow(run, out)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations: id, ``position`` from 0, ``edit`` (K kept, R role changed, I inserted), ``role`` and ``text``.

    Blank turns, and those whose role and text came before in the conversation, are
    deleted.  Other turns are kept, given another role or deleted, and empty ones inserted,
    at the least cost.  A null role or text is an empty one, turns without a number come
    first, and turns of one number stand in the order of role and text.  Turns without a
    conversation id are one conversation.  An empty table gives no rows; other columns are
    not read.
    """

    def left(repair: Repair) -> Iterator[tuple]:
        for i, (edit, role, text) in enumerate(repair.repaired(repair.edits()[1])):
            yield i, edit, role.decode(), text.decode()

    found = _each_conversation(faulty_turns(turns, conv_col, turn_col, role_col, text_col), "position long, edit string, role string, text string", left)
    return found.withColumnRenamed("conv", conv_col)


def conversation_report(
    turns: DataFrame,
    conversations: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Faults of every conversation and what its repair takes.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the
    turns by their first fault, ``illegal`` neighbours whose roles cannot follow each other.
    ``cost`` and ``audit`` are those of :func:`repair_conversations`, D standing for a
    deleted turn; ``repaired_sha256`` is the digest of its ``role:text`` lines.
    ``conversations`` has the ids to report on in ``conv_col``; one without turns has
    zeros and an empty audit.
    """

    def facts(repair: Repair) -> Iterator[tuple]:
        cost, audit = repair.edits()
        digest, between = hashlib.sha256(), b""
        for _, role, text in repair.repaired(audit):
            digest.update(between + role + b":" + text)
            between = b"\n"
        yield repair.gaps, *repair.faults[1:], repair.illegal, cost, audit, digest.hexdigest()

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    fields = ", ".join(f"{name} long" for name in counts) + ", audit string, repaired_sha256 string"
    found = _each_conversation(faulty_turns(turns, conv_col, turn_col, role_col, text_col), fields, facts)
    wanted = conversations.select(F.col(conv_col).alias("id")).distinct()
    return wanted.join(found, F.col("id").eqNullSafe(F.col("conv")), "left").select(
        F.col("id").alias(conv_col),
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
