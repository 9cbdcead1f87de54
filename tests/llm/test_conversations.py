"""Conversation repair against a search over all edits."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from equilens.llm.conversations import cheapest_edits, conversation_hashes, repair_plans, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def best_edits(symbols):
    """The cheapest edits, then the first by ASCII, from every way to repair a few turns."""
    best = []

    def follow(at, roles, cost, audit):
        if best and cost > best[0][0] or len(roles) > len(symbols) + 3:
            return
        if at == len(symbols) and SOUND.fullmatch(roles) and (not best or (cost, audit) < best[0]):
            best[:] = [(cost, audit)]
        if at < len(symbols):
            role, fault = "sua?"[symbols[at] // 4], symbols[at] % 4
            if fault < 2:
                follow(at + 1, roles + role, cost + fault, audit + "K")
                for new in "ua":
                    follow(at + 1, roles + new, cost + fault + 2, audit + "R")
            follow(at + 1, roles, cost + 3, audit + "D")
        if not audit.endswith("III"):
            for new in "ua":
                follow(at, roles + new, cost + 2, audit + "I")

    follow(0, "", 0, "")
    return best[0]


def test_edits_match_a_search():
    rng = random.Random(1)
    for _ in range(250):
        symbols = bytes(rng.choice([0, 4, 4, 8, 8, 5, 9, 12, 2, 7]) for _ in range(rng.randint(0, 5)))
        assert cheapest_edits(symbols) == best_edits(symbols), symbols


def test_long_runs_match_short_steps():
    # One turn at a time, without runs: each prefix of the edits must be as cheap as the whole allows.
    rng = random.Random(2)
    for _ in range(60):
        symbols = b"".join(bytes([rng.choice([0, 4, 8, 5, 9, 2])]) * rng.randint(1, 40) for _ in range(4))
        cost, audit = cheapest_edits(symbols)
        paid, state, at = 0, "", 0
        for edit in audit:
            if edit == "I":
                paid, state = paid + 2, "a" if state == "u" else "u"
                continue
            symbol, at = symbols[at], at + 1
            paid += {"K": 0, "R": 2, "D": 3}[edit] + (symbol % 4 if edit != "D" else 0)
            if edit == "K":
                assert "sua"[symbol // 4] in {"": "su", "s": "u", "u": "a", "a": "u"}[state]
                state = "sua"[symbol // 4]
            elif edit == "R":
                state = "a" if state == "u" else "u"
        assert (paid, at, state in ("", "a")) == (cost, len(symbols), True)
    assert cheapest_edits(bytes([4]) * 100_000)[0] == 100_000


def plainly(turns):
    """One conversation's repair, turn by turn."""
    turns = sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, symbols = set(), []
    for _, role, text in turns:
        role, text = role or "", text or ""
        words = text.rstrip(" \t\n\x0b\f\r")
        fault = 2 if not words else 3 if (role, text) in seen else int(words[-1] not in ".!?")
        seen.add((role, text))
        symbols.append(4 * {"s": 0, "u": 1, "a": 2}.get(role[:1], 3) + fault)
    cost, audit = cheapest_edits(bytes(symbols))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = ["sua?"[s // 4] for s in symbols]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    faults = [s % 4 for s in symbols]
    left, rest = [], iter(turns)
    for edit in audit:
        turn = ("", "", "") if edit == "I" else next(rest)
        if edit != "D":
            left.append(((turn[1] if edit == "K" else "assistant" if left and left[-1][0][0] == "u" else "user"), turn[2]))
    return (gaps, faults.count(2), faults.count(3), faults.count(1), illegal, cost, audit), left


def test_conversations(spark):
    # All turns are made up for the test, faults included.
    rng = random.Random(4)
    rows = []
    for c in [None, *range(60)]:
        for t in range(rng.randint(1, 9)):
            text = rng.choice(["Yes.", "No!", "Why?", "cut", " \n", "", None, f"own {t}. \t", "é."])
            turn = (c, rng.choice([t, t, t + 2, None]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), text)
            rows += [turn] * rng.choice([1, 1, 1, 2])
    rows += [(99, t, "user", "More?") for t in range(25_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("Audit", F.lit("clashes")).repartition(5)
    plans = repair_plans(turns)
    repaired = repaired_turns(turns, plans)
    want = {c: plainly([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert {p.conv_id: tuple(p)[1:] for p in plans.collect()} == {c: w[0] for c, w in want.items()}
    got = {}
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got == {c: w[1] for c, w in want.items() if w[1]}
    digest = lambda left: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
    assert {r.conv_id: r.sha256 for r in conversation_hashes(repaired).collect()} == {c: digest(left) for c, left in got.items()}


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = repair_plans(nothing)
    assert plans.count() == repaired_turns(nothing, plans).count() == conversation_hashes(repaired_turns(nothing, plans)).count() == 0
