"""Repair of conversations whose messages were lost, repeated, emptied or cut off.

A sound conversation is an optional system message followed by pairs of a user's and an
assistant's message. The cheapest edits that make one sound are a shortest path: its places
are how many messages have been handled and what came last, its steps are edits. Every path
has one whole number as its weight. The high digits hold its cost, and the low ones the
letters of its edits, the first letter highest and zeros behind the last. So the smallest
number belongs to the cheapest edits, and among equally cheap ones to those whose letters
come first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, LEAVE_CUT_OFF = 0, 1, 2, 5, 5  # costs; the last for each cut-off message that stays
LETTERS = "DIKR"  # edits by their digit from 1, in alphabetical order
DIGIT = 3  # bits
BLANK, CUT_OFF = 1, 2

# What came last: nothing, a system message, a user's or an assistant's. Where each role may follow, and what comes last then.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
MAY_FOLLOW = {
    "s": {NOTHING: SYSTEM},
    "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
NEXT_ROLE = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # for new and changed roles
ROLES = {"u": "user", "a": "assistant"}
BLOCK = 32  # messages whose letters are in one number, so that long conversations take time in proportion

Message = tuple[str, bool, bool]  # initial of the role, whether it must go, whether it is cut off


def steps(message: Message) -> list[list[tuple[str, int, int]]]:
    """The edits of a message after each of the four places: letter, cost and next place."""
    initial, must_go, cut_off = message
    found = [[("D", DELETE, last)] for last in range(4)]
    if not must_go:
        extra = LEAVE_CUT_OFF if cut_off else 0
        for last, after in MAY_FOLLOW.get(initial, {}).items():
            found[last].append(("K", KEEP + extra, after))
        for last in range(4):
            found[last].append(("R", REROLE + extra, MAY_FOLLOW[NEXT_ROLE[last]][last]))
    return found


def cheapest_edits(messages: list[Message]) -> tuple[int, str]:
    """The least cost of a sound conversation and the letters of the edits, in order.

    The search runs from the last message to the first. Two ways on from one place differ in
    a letter before they differ in where they lead, so between blocks the costs suffice.
    """
    room = DIGIT * 4 * (BLOCK + 1)  # at most three new messages before each
    digits = {letter: (i + 1) << (room - DIGIT) for i, letter in enumerate(LETTERS)}
    low = (1 << room) - 1
    endless = 1 << (room + 60)

    def step(letter: str, cost: int, rest: int) -> int:
        return (rest & ~low) + (cost << room) + digits[letter] + ((rest & low) >> DIGIT)

    def with_inserts(weights: list[int]) -> list[int]:
        for _ in range(3):
            weights = [min(w, step("I", INSERT, weights[MAY_FOLLOW[NEXT_ROLE[last]][last]])) for last, w in enumerate(weights)]
        return weights

    weights = with_inserts([0, endless, endless, 0])  # a conversation is empty or ends with an assistant's message
    tail, blocks = weights, []
    for end in range(len(messages), 0, -BLOCK):
        weights = [w & ~low for w in weights]
        for message in reversed(messages[max(0, end - BLOCK) : end]):
            weights = with_inserts([min(step(letter, cost, weights[after]) for letter, cost, after in ways) for ways in steps(message)])
        blocks.append(weights)
    cost = (blocks[-1] if blocks else tail)[NOTHING] >> room
    last, place, audit = NOTHING, 0, []
    for weights in [*reversed(blocks), tail]:
        letters = weights[last] & low
        while letters:
            letter = LETTERS[(letters >> (room - DIGIT)) - 1]
            letters = letters << DIGIT & low
            last = after_edit(letter, last, messages[place][0] if letter == "K" else None)
            place += letter != "I"
            audit.append(letter)
    return cost, "".join(audit)


def after_edit(letter: str, last: int, initial: str | None) -> int:
    """What comes last after an edit; ``initial`` is the role's, for a message that is kept."""
    if letter == "D":
        return last
    return MAY_FOLLOW[initial if letter == "K" else NEXT_ROLE[last]][last]


class Conversation:
    """One conversation: first every message is noted, in order, then the texts are passed through."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.messages, self.seen = conv_id, [], set()
        self.first_turn = self.last_turn = None
        self.turns = self.blank = self.duplicate = self.cut_off = self.illegal = self.cost = 0
        self.audit, self.edited, self.last = None, 0, NOTHING

    def note(self, turn: int | None, role: str, digest: bytes, flaw: int) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn, self.last_turn = turn if self.first_turn is None else self.first_turn, turn
            self.turns += 1
        repeated = (role, digest) in self.seen
        self.seen.add((role, digest))
        if flaw == BLANK:
            self.blank += 1
        elif repeated:
            self.duplicate += 1
        elif flaw == CUT_OFF:
            self.cut_off += 1
        if self.messages:
            self.illegal += self.messages[-1][0] + role[:1] not in ("su", "ua", "au")
        self.messages.append((role[:1], flaw == BLANK or repeated, flaw == CUT_OFF))

    def decide(self) -> None:
        self.cost, self.audit = cheapest_edits(self.messages)
        self.messages, self.seen = [m[0] for m in self.messages], set()

    def gaps(self) -> int:
        """Turns that are missing between the first and the last."""
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0

    def new_messages(self) -> Iterator[tuple[str, str, str]]:
        """The messages to be put in before the next one given: edit, role and text."""
        while self.edited < len(self.audit) and self.audit[self.edited] == "I":
            yield "I", ROLES[NEXT_ROLE[self.last]], ""
            self._edit("I", None)

    def edit(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """What becomes of the next message: edit, role and text, also of new ones before it."""
        yield from self.new_messages()
        letter = self.audit[self.edited]
        if letter != "D":
            yield letter, role if letter == "K" else ROLES[NEXT_ROLE[self.last]], text
        self._edit(letter, role[:1])

    def _edit(self, letter: str, initial: str | None) -> None:
        self.last = after_edit(letter, self.last, initial)
        self.edited += 1


def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, tuple[str, str, str] | None]]:
    """Every message of the repaired conversations, and nothing (None) at the end of each conversation."""
    now = None
    for batch in batches:
        for conv_id, texts, turn, role, digest, flaw, text in zip(*[column.to_pylist() for column in batch.columns]):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    yield from ((now, message) for message in now.new_messages())
                    yield now, None
                now = Conversation(conv_id)
            if not texts:
                now.note(turn, role, digest, flaw)
                continue
            if now.audit is None:
                now.decide()
            yield from ((now, message) for message in now.edit(role, text))
    if now is not None:
        yield from ((now, message) for message in now.new_messages())
        yield now, None


def _in_order(messages: DataFrame) -> DataFrame:
    """Conversations side by side: the facts on all messages of each, then their texts.

    So a task knows all edits before it reads the first text, and holds no texts.
    """
    last_mark = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    flaw = F.when(last_mark == "", BLANK).when(~last_mark.isin(*".!?"), CUT_OFF).otherwise(0)
    or_space: list[Column] = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *or_space)
    rows = rows.withColumns({"digest": F.unhex(F.md5(F.col("text").cast("binary"))), "flaw": flaw})
    both = F.explode(F.array(F.lit(False), F.lit(True))).alias("texts")
    rows = rows.select("conv_id", both, "turn", "role", "digest", "flaw", "text").withColumn("text", F.when(F.col("texts"), F.col("text")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "texts", "turn", "role", "digest")


def _as_table(rows: Iterator[tuple], schema: pa.Schema, at_once: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == at_once:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def repaired_messages(messages: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: conv_id, place (from 0), edit, role and text.

    ``messages`` has conv_id, turn, role and text; other columns are ignored. Each conversation
    is taken by turn, null turns first, and messages of one turn by role and a checksum of the
    text. Null roles and texts count as one space, and rows without conv_id form a conversation
    of their own. A blank message and one that repeats an earlier one go; a cut-off message,
    whose text doesn't end with a full stop, question or exclamation mark, may stay at a price.
    edit is K for a kept message, R for one with a new role and I for a new one.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            place = 0
            for conversation, message in repairs(batches):
                if message is not None:
                    yield conversation.conv_id, place, *message
                place = 0 if message is None else place + 1

        return _as_table(rows(), schema)

    return _in_order(messages).mapInArrow(run, "conv_id long, place long, edit string, role string, text string")


def repair_report(messages: DataFrame) -> DataFrame:
    """One row per conversation on its faults and its repair, which is that of ``repaired_messages``.

    gaps counts missing turns, blank, duplicate and truncated the messages by their first
    fault, and illegal the neighbours whose roles can't follow each other. cost and audit are
    those of the edits, with one letter each, D for a message that goes. repaired_sha256 is the
    checksum of all ``role:text``, joined by line feeds. An empty table gives no rows. A task
    holds some hundred bytes per message of one conversation, and none of its texts.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            digest, between = hashlib.sha256(), b""
            for c, message in repairs(batches):
                if message is not None:
                    digest.update(between + f"{message[1]}:{message[2]}".encode())
                    between = b"\n"
                    continue
                yield c.conv_id, c.gaps(), c.blank, c.duplicate, c.cut_off, c.illegal, c.cost, c.audit, digest.hexdigest()
                digest, between = hashlib.sha256(), b""

        return _as_table(rows(), schema)

    columns = ", ".join(f"{c} long" for c in ("conv_id", *counts))
    return _in_order(messages).mapInArrow(run, f"{columns}, audit string, repaired_sha256 string")
