"""Repair of conversations against a search through all edits."""

from __future__ import annotations

import itertools
import re
from hashlib import sha256

from storymetrics.llm.conversations import audit_conversations, cheapest_edits, repair_report, repaired_turns


def all_edits(turns: str, most: int = 2):
    """The best of every edit of every turn, with up to ``most`` insertions at each place."""
    fills = ["".join(p) for k in range(most + 1) for p in itertools.product("ua", repeat=k)]
    best = None
    for edits in itertools.product("KuaD", repeat=len(turns)):
        if any(t == "-" and e != "D" for t, e in zip(turns, edits, strict=True)):
            continue
        cost = sum({"K": 0, "D": 2}.get(e, 1) + (5 if t.isupper() and e != "D" else 0) for t, e in zip(turns, edits, strict=True))
        if best and cost > best[0]:
            continue
        left = [t.lower() if e == "K" else "" if e == "D" else e for t, e in zip(turns, edits, strict=True)]
        for added in itertools.product(fills, repeat=len(turns) + 1):
            roles = added[0] + "".join(a + b for a, b in zip(left, added[1:], strict=True))
            if re.fullmatch("(s?(ua)+)?", roles):
                letters = ["R" if e in "ua" else e for e in edits]
                audit = "I" * len(added[0]) + "".join(e + "I" * len(a) for e, a in zip(letters, added[1:], strict=True))
                found = cost + 5 * sum(map(len, added)), audit
                best = min(best or found, found)
    return best


def test_edits_are_the_cheapest_and_first():
    for n in range(4):
        for turns in itertools.product("uasxUS-", repeat=n):
            assert cheapest_edits("".join(turns)) == all_edits("".join(turns), most=1 if n == 3 else 2), turns


def test_long_conversations_take_time_in_proportion():
    assert cheapest_edits("s" + "ua" * 20_000) == (0, "K" * 40_001)
    cost, audit = cheapest_edits("suaus-xUa" * 4000)
    assert len(audit.replace("I", "")) == 36_000 and cost > 4000


# Made-up chat turns.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hello there?"),
    (1, 2, "assistant", "Hello!"),
    (2, None, "user", "First."),
    (2, 4, "user", "No end"),
    (2, 4, "user", "Fine.\t\n"),
    (2, 7, "assistant", "Good."),
    (2, 8, "assistant", "Good."),
    (3, 1, None, None),
    (3, 1, "", " x."),
    (None, 5, "user", "Whose is this?"),
    (None, 6, "tool", "Nobody's. " * 20_000),
]


def test_reports(spark):
    turns = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4, None)], "conv_id long")

    def sha(*lines):
        return sha256("\n".join(lines).encode()).hexdigest()

    got = {r[0]: tuple(r[1:]) for r in repair_report(turns, ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Hello there?", "assistant:Hello!")),
        # Of the two cheapest ways the deletion of the first turn comes first.
        2: (2, 0, 1, 1, 3, 6, "DKDKD", sha("user:Fine.\t\n", "assistant:Good.")),
        3: (0, 1, 0, 0, 1, 4, "DD", sha()),
        4: (0, 0, 0, 0, 0, 0, "", sha()),
        None: (0, 0, 0, 0, 1, 1, "KR", sha("user:Whose is this?", "assistant:" + "Nobody's. " * 20_000)),
    }
    repaired = repaired_turns(turns, audit_conversations(turns)).where("conv_id = 2").collect()
    assert [tuple(r) for r in repaired] == [(2, "K", "user", "Fine.\t\n"), (2, "K", "assistant", "Good.")]
    assert repair_report(turns.limit(0), ids.limit(0)).count() == 0
