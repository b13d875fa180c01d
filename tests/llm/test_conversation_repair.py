"""Repaired conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

from panelwise.llm import conversation_repair

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def searched(rows):
    """Faults of one conversation, and its cheapest edits by trying all of them in order of cost."""
    turns = [t for t, _, _ in rows if t is not None]
    seen, faults = set(), []
    for _, role, text in rows:
        left = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not left else "d" if (role or "", text) in seen else "" if left[-1] in ".!?" else "t")
        seen.add((role or "", text))
    roles = [(r or "")[:1] for _, r, _ in rows]
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(heap)
        if at == len(rows) and state in ("", "a"):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in ("user", "assistant"):
            if after := FOLLOWS.get((state, role[0])):
                heapq.heappush(heap, (cost + 3, audit + "I", at, after, (*out, f"{role}:")))
                if at < len(rows) and faults[at] in ("", "t"):
                    heapq.heappush(heap, (cost + 3 + 3 * (faults[at] == "t"), audit + "R", at + 1, after, (*out, f"{role}:{rows[at][2]}")))
        if at < len(rows):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state, out))
            if faults[at] in ("", "t") and (after := FOLLOWS.get((state, roles[at]))):
                heapq.heappush(heap, (cost + 3 * (faults[at] == "t"), audit + "K", at + 1, after, (*out, f"{rows[at][1]}:{rows[at][2]}")))
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_repairs_match_a_search_over_all_edits(spark):
    """Made-up turns: every fault, unknown and null roles, gaps, null turns, repeated rows and one long conversation."""
    rng = random.Random(5)
    texts = ["Yes.", "No!  \n", "Why", "", None, " \t", "Is it?", "cut off,", "é", "…", "Ends."]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None, "", "User"]
    conversations = {i: [(t if rng.random() < 0.9 else t + 5, rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Line {t} of {i}.")
                         for t in range(rng.randint(1, 9))] for i in range(300)}
    conversations[None] = [(None, "user", "Who?"), (0, "assistant", "Me.")]
    conversations[301] = [(t, rng.choice(roles[:5]), f"Turn {t}{rng.choice(['.', ''])}") for t in range(2_000)]
    conversations[302] = [(1, "user", "Twice."), (1, "user", "Twice."), (2, "assistant", "Yes.")]
    for own in conversations.values():
        if len({t for t, _, _ in own}) < len(own) and own is not conversations[302]:
            own[:] = [(i, r, x) for i, (_, r, x) in enumerate(own)]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    rows = [(c, t, r, x, "clash") for c, own in conversations.items() for t, r, x in own]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    known = spark.createDataFrame([(1,), (999,), (999,)], "conv_id long")
    got = {r["conv_id"]: tuple(r[c] for c in COLUMNS) for r in conversation_repair.repair_summaries(table, known).collect()}
    want = {c: searched(own) for c, own in conversations.items()} | {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    assert got == want


def test_repaired_turns_alternate(spark):
    rows = spark.createDataFrame([(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 3, "user", "Bye")],
                                 "conv_id int, turn int, role string, text string")
    plans = conversation_repair.plan_repairs(rows)
    assert plans.first()["audit"] == "KIKD"
    assert [tuple(r) for r in conversation_repair.repaired_rows(rows, plans).collect()] == [
        (1, 0, "K", "system", "Be kind."), (1, None, "I", "user", ""), (1, 1, "K", "assistant", "Hello.")]


def test_empty_table_needs_no_repair(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_summaries(rows).collect() == []
