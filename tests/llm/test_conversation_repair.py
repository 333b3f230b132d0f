"""Conversation repair against a version that tries all edits. The turns are made up for the test."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from reviewlab.llm import conversation_repair as repair

SPACE = " \t\n\v\f\r"


def by_trial(turns):
    """Cheapest edits of (initial, fault) turns: all of them, with up to two insertions before each and at the end."""
    best = None
    choices = ["".join(x) for x in product(("", "I", "II"), "KRD")]
    for chosen in product(*[choices] * len(turns), ("", "I", "II")):
        roles, cost, rows = "", 0, iter(turns)
        for edit in "".join(chosen):
            if edit == "I":
                roles, cost = roles + "?", cost + 3
                continue
            initial, fault = next(rows)
            if edit == "D":
                cost += 4
                continue
            if fault in ("blank", "duplicate"):
                break
            roles += initial if edit == "K" else "?"
            cost += 3 * (edit == "R") + 3 * (fault == "truncated")
        else:
            shape = re.sub(r"\?", "[ua]", "".join(r if r in "sua?" else "x" for r in roles))
            legal = {"", *("ua" * n for n in range(1, 8)), *("s" + "ua" * n for n in range(1, 8))}
            if any(re.fullmatch(shape, x) for x in legal):
                choice = (cost, "".join(chosen))
                best = min(best, choice) if best else choice
    return best


def diagnosis(rows):
    """Everything about one conversation's (turn, role, text) rows, in plain Python."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", hashlib.md5((r[2] or "").encode()).digest()))
    seen, turns, counts = set(), [], dict.fromkeys(["blank", "duplicate", "truncated"], 0)
    for _, role, text in rows:
        role, text = role or "", text or ""
        end = text.rstrip(SPACE)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else ""
        seen.add((role, text))
        counts[fault] = counts.get(fault, 0) + 1
        turns.append((role[:1] or "x", fault))
    numbers = {r[0] for r in rows if r[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = by_trial(turns)
    out, rest = [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else [x or "" for x in next(rest)[1:]]
        if edit != "D":
            role = role if edit == "K" else "assistant" if out and out[-1][0] == "u" else "user"
            out.append(f"{role}:{text}")
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_edits_equal_trial_of_all():
    r = random.Random(2)
    names = ["", "blank", "duplicate", "truncated"]
    cases = [bytes(r.randrange(16) for _ in range(n)) for n in range(5) for _ in range(25)]
    for codes, found in zip(cases, repair.diagnose(cases)):
        assert found[-2:] == by_trial([("suax"[c // 4], names[c % 4]) for c in codes]), codes


def test_rules_do_not_change_the_edits():
    r = random.Random(3)
    cases = [bytes(r.choice([4, 8, 8, 4, 5, 7, 0]) for _ in range(r.choice([1, 9, 400]))) for _ in range(40)] + [bytes([4]) * 999, bytes([4, 8]) * 3000]
    rules, short = repair.re_pair([np.frombuffer(c, np.uint8) for c in cases], 16)
    assert len(rules) > 5 and sum(map(len, short)) < sum(map(len, cases)) / 3

    def spelt(symbol):
        return [symbol] if symbol < 16 else [x for part in rules[symbol - 16] for x in spelt(part)]

    assert [bytes(x for k in s.tolist() for x in spelt(k)) for s in short] == cases
    alone = [repair.cheapest_edits(map(repair.turn_matrix, (1 if c % 4 in (1, 2) else c for c in codes))) for codes in cases]
    assert [found[-2:] for found in repair.diagnose(cases)] == alone


def test_conversations_equal_plain_python(spark):
    r = random.Random(5)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", None], ["Yes.", "No!", "So", "", None, " \n", "End. \t", "é?\x0b", "Well…"]
    chats = {k: [(r.choice([None, *range(6)]), r.choice(roles), r.choice(texts)) for _ in range(r.randint(1, 5))] for k in [None, *range(60)]}
    rows = [(k, *turn, "x") for k, chat in chats.items() for turn in chat]
    r.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(4)
    ids = spark.createDataFrame([(1,), (1,), (99,)], "conv_id long")
    got = {x.id: tuple(x)[1:] for x in repair.repair_conversations(table, ids).collect()}
    assert got == {k: diagnosis(chat) for k, chat in chats.items()} | {99: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    assert repair.repair_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("batch", [3, 10_000])
def test_long_conversation_is_streamed(spark, batch):
    turns = [(7, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(5000)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        row = repair.repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (row.gaps, row.cost, row.audit) == (0, 0, "K" * 5000)
    assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{x[2]}:{x[3]}" for x in turns).encode()).hexdigest()
