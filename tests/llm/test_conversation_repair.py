"""Conversation repair against a search through all edits, on made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from logweave.llm import conversation_repair as cr

ROW = "conv_id long, turn long, role string, text string, audit string, place int"


def _faults(rows: list[tuple]) -> list[str]:
    seen, out = set(), []
    for role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "none" if last[0] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _cheapest(rows: list[tuple]) -> tuple[int, str, str]:
    """Cost, letters and text of the best repair: whole edit sequences in order of cost, then letters."""
    faults = _faults(rows)
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, letters, at, out = heapq.heappop(queue)
        shape = "".join(role[0] for role, _ in out)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", shape):
            return cost, letters, "\n".join(f"{role}:{text}" for role, text in out)
        if (at, shape[-1:]) in done or not re.fullmatch("s?(ua)*u?", shape):
            continue
        done.add((at, shape[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, letters + "I", at, (*out, (role, ""))))
        if at < len(rows):
            heapq.heappush(queue, (cost + 2, letters + "D", at + 1, out))
            if faults[at] in ("none", "truncated"):
                more = 5 * (faults[at] == "truncated")
                heapq.heappush(queue, (cost + more, letters + "K", at + 1, (*out, rows[at])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + more, letters + "R", at + 1, (*out, (role, rows[at][1]))))


def _expected(rows: list[tuple]) -> tuple:
    faults = _faults(rows)
    cost, letters, text = _cheapest(rows)
    initials = "".join(role[0] for role, _ in rows)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters,
            hashlib.sha256(text.encode()).hexdigest())


def test_repairs_match_a_search_through_all_edits(spark):
    rng = random.Random(6)
    texts = ["Yes.", "No!", "Why?\n", "cut off", "", " \t", "Well. ", "…"]
    chats = {i: [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]), rng.choice(texts) if rng.random() < .5 else f"Text {j}.")
                 for j in range(rng.randint(1, 9))] for i in range(400)}
    rows = [(i, turn, role, text, "clash", 0) for i, chat in chats.items() for turn, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    got = cr.repair_report(spark.createDataFrame(rows, ROW).repartition(3)).collect()
    assert len(got) == len(chats)
    for r in got:
        assert tuple(r)[2:] == _expected(chats[r.conv_id]), chats[r.conv_id]


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 3, "user", "A?"), (1, 3, "user", "A?"), (1, 7, "assistant", "B."),
            (None, 0, "user", "Hi."), (None, 1, "assistant", "Ho."), (2, None, "user", "Only."), (3, 0, "", "No role.")]
    frame = spark.createDataFrame([(*r, None, None) for r in rows], ROW)
    listed = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (4,)], "conv_id long")
    got = {r.conv_id: r for r in cr.repair_report(frame, listed).collect()}
    assert tuple(got[1])[1:7] == (3, 1, 1, 0, 2, 4) and got[1].audit == "DKDK"
    assert (got[None].audit, got[None].cost, got[None].gaps) == ("KK", 0, 0)
    assert got[None].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Ho.").hexdigest()
    assert (got[2].audit, got[2].cost, got[2].gaps) == ("D", 2, 0) and (got[3].audit, got[3].cost) == ("D", 2)
    assert tuple(got[4])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) and len(got) == 5
    assert cr.repair_report(frame.limit(0)).count() == 0


@pytest.mark.parametrize("pattern,letters", [("EI", "KK"), ("EE", "KR"), ("F", "D")])
def test_very_long_conversations(pattern, letters):
    n = 200_000
    assert cr.plan_repair(pattern * n)[0] == letters * n
