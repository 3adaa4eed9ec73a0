import hashlib
import random
import re
from functools import cache

import pytest

from trailkit.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
TURNS = {"s": "system", "u": "user", "a": "assistant"}


def plain_repair(rows):
    """Faults and the cheapest edits of (turn, role, text) rows, by trying every edit of every turn."""
    seen, faults = set(), []
    for _, role, text in rows:
        signs = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not signs else "duplicate" if (role, text) in seen else "none" if signs[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(i, left, inserted):
        """Cost, initials and roles from turn ``i`` on, if the turns so far left the role initial ``left``."""
        follow = "a" if left == "u" else "u"
        options = []
        if inserted < 3:
            cost, audit, turns = best(i, follow, inserted + 1)
            options.append((cost + 3, "I" + audit, ((TURNS[follow], ""),) + turns))
        if i == len(rows):
            return min([*options, (0 if left in ("", "a") else 999, "", ())])
        _, role, text = rows[i]
        cost, audit, turns = best(i + 1, left, 0)
        options.append((cost + 4, "D" + audit, turns))
        if faults[i] in ("none", "truncated"):
            extra = 3 * (faults[i] == "truncated")
            cost, audit, turns = best(i + 1, follow, 0)
            options.append((cost + 3 + extra, "R" + audit, ((TURNS[follow], text),) + turns))
            if role[:1] == follow or (role[:1] == "s" and not left):
                cost, audit, turns = best(i + 1, role[:1], 0)
                options.append((cost + extra, "K" + audit, ((role, text),) + turns))
        return min(options)

    cost, audit, turns = best(0, "", 0)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in turns))
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest())


def made_up(rng):
    """Invented conversations of invented turns, with the faults of real ones."""
    rows = {}
    for conv in [None, *range(150)]:
        turns = []
        for t in range(rng.randint(1, 12)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""])
            turns.append((rng.choice([t, t, t, t + 3]) * 10 + len(turns), role, rng.choice(["", " \t", "Yes.", "No", f"Made up {t}! ", f"Cut sh {t}"])))
            if rng.random() < 0.1:
                turns.append(turns[-1])
        if rng.random() < 0.2:
            turns.append((None, "user", "No number."))
        rows[conv] = sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0))
    return rows


@pytest.mark.parametrize("split", [None, "4"])
def test_repairs_match_brute_force(spark, split):
    """Also with long conversations and common turns split among tasks."""
    rows = made_up(random.Random(5))
    flat = [(c, *r, "x") for c, turns in rows.items() for r in turns]
    random.Random(1).shuffle(flat)
    table = spark.createDataFrame(flat, SCHEMA)
    names = spark.createDataFrame([(c,) for c in [*rows, 900]], "conv_id long")
    if split:
        spark.conf.set("trailkit.sequence.rowsPerGroup", split)
    try:
        found = {r[0]: tuple(r[1:]) for r in conversations.repair(table, names).collect()}
    finally:
        spark.conf.unset("trailkit.sequence.rowsPerGroup")
    assert found == {c: plain_repair(turns) for c, turns in rows.items()} | {900: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_long_conversation_and_empty_table(spark):
    # an invented chat in which the assistant never answers
    rows = [(1, t, "user", f"Question {t}?", "x") for t in range(3000)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = conversations.repair(table, table).first()
    assert (found.illegal, found.cost, found.audit) == (2999, 4500, "KR" * 1500)
    repaired = conversations.apply_repairs(table, conversations.plan_repairs(table)).orderBy("place").collect()
    assert [r.role for r in repaired] == ["user", "assistant"] * 1500 and [r.text for r in repaired] == [r[3] for r in rows]
    assert conversations.repair(table.limit(0), table.limit(0)).count() == 0
