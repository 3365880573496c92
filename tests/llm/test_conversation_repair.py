"""Conversation repair, held against trying every way to edit short conversations."""

import random
import re

from tessera.llm import conversation_repair
from tessera.llm.conversation_repair import cheapest_edits, repair_conversations

VALID = re.compile(r"(s?(ua)+)?")


def every_repair(roles, faults, most_inserts=3):
    """All ``(cost, audit)`` that give valid roles, with a few inserted turns at most."""
    def go(at, cost, audit, built, inserts):
        if at == len(roles) and VALID.fullmatch(built):
            yield cost, audit
        if inserts < most_inserts:
            for role in "ua":
                yield from go(at, cost + 3, audit + "I", built + role, inserts + 1)
        if at < len(roles):
            yield from go(at + 1, cost + 4, audit + "D", built, inserts)
            if faults[at] in " t":
                more = 3 * (faults[at] == "t")
                yield from go(at + 1, cost + more, audit + "K", built + roles[at], inserts)
                for role in "ua":
                    yield from go(at + 1, cost + more + 3, audit + "R", built + role, inserts)

    return go(0, 0, "", "", 0)


def test_edits_are_the_cheapest_and_lowest(monkeypatch):
    rng = random.Random(2)
    cases = [("".join(rng.choices("suua?", k=n)), "".join(rng.choices("   tbd", k=n))) for n in (0, 1, 1, 2, 2, 3, 3, 4) for _ in range(8)]
    wanted = [min(every_repair(*case)) for case in cases]
    assert [cheapest_edits(*case) for case in cases] == wanted
    monkeypatch.setattr(conversation_repair, "BLOCK", 1)
    assert [cheapest_edits(*case) for case in cases] == wanted


def test_blocks_change_nothing_in_long_conversations(monkeypatch):
    rng = random.Random(3)
    cases = [("".join(rng.choices("suaua?", k=n)), "".join(rng.choices("     tbd", k=n))) for n in (40, 60, 90) for _ in range(20)]
    whole = [cheapest_edits(*case) for case in cases]
    for block in (1, 7, 30):
        monkeypatch.setattr(conversation_repair, "BLOCK", block)
        assert [cheapest_edits(*case) for case in cases] == whole
    monkeypatch.setattr(conversation_repair, "BLOCK", 256)
    assert cheapest_edits("ua" * 50_000, " " * 100_000) == (0, "K" * 100_000)


def test_faults_and_repaired_turns(spark):
    # Made-up turns.
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 4, "user", " \n"), (1, 5, "user", "Well?"), (1, 6, "assistant", "So it en"),
        (2, None, "user", "Why?"), (2, 3, "user", "Why not?"), (2, 3, None, None),
        (3, None, "system", "Be brief."), (None, 7, "assistant", "Yes."),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, rows string").repartition(3)
    out = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert list(out[1])[1:8] == [2, 1, 1, 1, 2, 11, "KKDDKK"]
    assert [tuple(t) for t in out[1].turns] == [("user", "Hello there."), ("assistant", "Hi!"), ("user", "Well?"), ("assistant", "So it en")]
    assert list(out[2])[1:8] == [0, 1, 0, 0, 2, 7, "KDR"]
    assert [tuple(t) for t in out[2].turns] == [("user", "Why?"), ("assistant", "Why not?")]
    assert (out[3].cost, out[3].audit, out[3].turns, out[3].gaps) == (4, "D", [], 0)
    assert (out[None].cost, out[None].audit, [tuple(t) for t in out[None].turns]) == (3, "IK", [("user", ""), ("assistant", "Yes.")])
    assert repair_conversations(df.limit(0)).count() == 0
