"""Repair of damaged conversations at the least cost.

A conversation should be empty, or an optional system turn followed by pairs of
a user and an assistant turn. Turns are kept, given another role or deleted, and
missing ones inserted. The cheapest way is found by depth-first branch-and-bound
over the turns: bounds on the cost of the rest cut branches that can't beat the
incumbent, and a table of the least cost of each node cuts worse ways to it.

Texts are never gathered. They pass twice, sorted: once to find the edits, for
which one letter of each turn is held, and once to apply them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b, sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storymetrics.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# What stands last in the repaired conversation so far. It may end at START or after an ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

WHITE = " \t\n\x0b\f\r"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def wanted(state: int) -> str:
    """The role that an inserted turn, or one given another role, takes after ``state``."""
    return "a" if state == USER else "u"


def least_to_come(turns: str) -> tuple[list[int], list[int]]:
    """For each place, the least cost of the turns from there on if a user turn is due, and if an assistant turn is.

    System turns can't be kept here. Keeping one saves at most the cost of its
    deletion, so less that much the figures are lower bounds of the real cost.
    """
    user, assistant = [0], [INSERT_COST]
    for turn in reversed(turns):
        after_user, after_assistant = user[-1], assistant[-1]
        due_user, due_assistant = DELETE_COST + after_user, DELETE_COST + after_assistant
        if turn != "-":
            extra = TRUNCATED_COST if turn.isupper() else 0
            due_user = min(due_user, after_assistant + extra + (0 if turn in "uU" else REROLE_COST))
            due_assistant = min(due_assistant, after_user + extra + (0 if turn in "aA" else REROLE_COST))
        user.append(min(due_user, INSERT_COST + due_assistant))
        assistant.append(min(due_assistant, INSERT_COST + due_user))
    return user[::-1], assistant[::-1]


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost and its edits in order, of equally cheap ones the first in ASCII order.

    ``turns`` has one letter for each turn: u, a, s or x (another role), in upper
    case if its text is truncated, or - if it must be deleted. Edits are tried in
    ASCII order. So of two equally cheap ways to a node, or to the end, the first
    one found is the one wanted, and the search needs only compare costs.
    """
    end = len(turns)
    due_user, due_assistant = least_to_come(turns)
    # Without a system turn the first figure can be reached. It bounds the incumbent until there is one.
    cost_limit, audit = due_user[0] + 1, ""
    cheapest = [[cost_limit] * (end + 1) for _ in range(4)]
    path: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        place, state, cost, depth, edit = stack.pop()
        rest = due_assistant[place] if state == USER else due_user[place] - (DELETE_COST if state == START else 0)
        if cost + max(rest, 0) >= cost_limit or cost >= cheapest[state][place]:
            continue
        cheapest[state][place] = cost
        path[depth:] = [edit]
        if place == end and state in (START, ASSISTANT):
            cost_limit, audit = cost, "".join(path)
            continue
        due = AFTER[state, wanted(state)]
        depth += 1
        # Pushed in reverse, so that D is tried first, then I, K and R.
        if place < end and turns[place] != "-":
            extra = TRUNCATED_COST if turns[place].isupper() else 0
            stack.append((place + 1, due, cost + extra + REROLE_COST, depth, REROLE))
            if (state, turns[place].lower()) in AFTER:
                stack.append((place + 1, AFTER[state, turns[place].lower()], cost + extra, depth, KEEP))
        stack.append((place, due, cost + INSERT_COST, depth, INSERT))
        if place < end:
            stack.append((place + 1, state, cost + DELETE_COST, depth, DELETE))
    return cost_limit, audit


def assess(turns: Iterable[dict]) -> tuple:
    """The figures of ``COUNTS`` and the edits of one conversation, whose turns come in order."""
    letters, seen = [], set()
    blank = duplicate = truncated = illegal = distinct = 0
    first = last = before = None
    for t in turns:
        if t["turn"] is not None and t["turn"] != last:
            first, last, distinct = t["turn"] if first is None else first, t["turn"], distinct + 1
        initial, text = t["role"][:1], t["text"].rstrip(WHITE)
        illegal += before is not None and before + initial not in LEGAL_NEIGHBOURS
        before = initial
        content = blake2b(f"{len(t['role'])} {t['role']}{t['text']}".encode(), digest_size=16).digest()
        letter = initial if initial and initial in "uas" else "x"
        if not text:
            blank, letter = blank + 1, "-"
        elif content in seen:
            duplicate, letter = duplicate + 1, "-"
        elif text[-1] not in ".!?":
            truncated, letter = truncated + 1, letter.upper()
        seen.add(content)
        letters.append(letter)
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, blank, duplicate, truncated, illegal, *cheapest_edits("".join(letters))


def apply_edits(turns: Iterable[dict], audit: str) -> Iterator[tuple[str, str, str]]:
    """The edit, role and text of each turn of the repaired conversation."""
    turns, state = iter(turns), START
    for edit in audit:
        turn = {"text": ""} if edit == INSERT else next(turns)
        if edit != DELETE:
            role = turn["role"] if edit == KEEP else ROLES[wanted(state)]
            state = AFTER[state, role[0]]
            yield edit, role, turn["text"]


def each_row(batches: Iterable[pa.RecordBatch], rows: int = 200) -> Iterator[dict]:
    """The rows of Arrow batches, turned into Python values a few at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield from batch.slice(first, rows).to_pylist()


def in_batches(rows: Iterable[tuple], names: list[str], size: int = 200) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows whose first value is the identifier of a conversation."""
    for some in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some, strict=True)], names=names)


def plain_turns(turns: DataFrame) -> DataFrame:
    texts = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *texts)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that repair it with their cost.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A
    conversation's turns are taken by turn (missing ones first), then role and
    text. A missing role or text counts as one space, and all turns without
    conv_id as one conversation. The first fault of a turn counts: blank (nothing
    but white space), duplicate (role and text stood earlier) or truncated (its
    last character isn't ``.``, ``!`` or ``?``). gaps counts the numbers missing
    between the first and the last turn, illegal the neighbours other than system
    and user, user and assistant, assistant and user, all by their first letters.

    audit has one letter for each edit. To keep a turn (K) is free, another role
    (R) costs 1, a deletion (D) 2, an inserted turn without text (I) 5, and a
    truncated turn that stays 5 more. Blank and duplicate turns are always deleted.
    """
    kind = dict(turns.dtypes)["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv, *assess(own)) for conv, own in groupby(each_row(batches), itemgetter("conv_id")))
        return in_batches(found, ["conv_id", *COUNTS, "audit"])

    ordered = plain_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, f"conv_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, audit string")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """conv_id, edit, role and text of the repaired turns.

    ``audits`` comes from ``audit_conversations``. The turns of a conversation
    stand in order, one after the other in the same partition.
    """
    kind = dict(turns.dtypes)["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(each_row(batches), itemgetter("conv_id"))
        # The first row of each conversation carries its edits.
        repaired = ((conv, *turn) for conv, own in conversations for turn in apply_edits(own, next(own)["audit"]))
        return in_batches(repaired, ["conv_id", "edit", "role", "text"])

    edits = audits.select("conv_id", "audit").where("audit <> ''")
    rows = edits.unionByName(plain_turns(turns), allowMissingColumns=True).repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", F.col("audit").asc_nulls_last(), "turn", "role", "text")
    return ordered.mapInArrow(run, f"conv_id {kind}, edit string, role string, text string")


def text_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its ``role:text`` lines, in hexadecimal, for conversations with a turn left."""
    kind = dict(repaired.dtypes)["conv_id"]

    def digest(turns: Iterable[dict]) -> str:
        found, between = sha256(), ""
        for t in turns:
            found.update(f"{between}{t['role']}:{t['text']}".encode())
            between = "\n"
        return found.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((conv, digest(own)) for conv, own in groupby(each_row(batches), itemgetter("conv_id"))), ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of each of ``conversations`` (conv_id) and the digest of its repaired text.

    A conversation without turns needs no repair: its figures are 0, its audit
    is empty, and its digest that of an empty text.
    """
    audits = stored(audit_conversations(turns), "conversation-audits")
    digests = text_digests(repaired_turns(turns, audits)).withColumnRenamed("conv_id", "digest_of")
    found = audits.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_of")), "left").withColumnRenamed("conv_id", "audit_of")
    every = conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("audit_of")), "left")
    nothing = {"audit": "", "repaired_sha256": sha256().hexdigest()}
    return every.select("conv_id", *COUNTS, *nothing).fillna(0, COUNTS).fillna(nothing)
