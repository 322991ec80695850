"""The cheapest repair of conversations against trying every edit."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from reportkit.llm.conversation_repair import repair_conversations

SPACE = " \t\n\x0b\x0c\r"
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _repair(rows):
    """Faults and the least (cost, audit) of one conversation, turn by turn."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        solid = text.rstrip(SPACE)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, last, inserted):
        """Cost, audit and lines from turn i on, when the repaired part ends with the role initial `last`."""
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def add(cost, letter, line, rest):
            options.append((cost + rest[0], letter + rest[1], line + rest[2]))

        if inserted < 2:
            for new in FOLLOWERS[last].replace("s", ""):
                add(5, "I", ({"u": "user:", "a": "assistant:"}[new],), best(i, new, inserted + 1))
        if i < len(rows):
            _, role, text = rows[i]
            add(2, "D", (), best(i + 1, last, 0))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                if role[:1] and role[0] in FOLLOWERS[last]:
                    add(more, "K", (f"{role}:{text}",), best(i + 1, role[0], 0))
                for new in FOLLOWERS[last].replace("s", ""):
                    add(1 + more, "R", ({"u": "user:", "a": "assistant:"}[new] + text,), best(i + 1, new, 0))
        return min(options, default=(10**9, "", ()))

    for i in range(len(rows), -1, -1):
        for last in FOLLOWERS:
            best(i, last, 0)
    cost, audit, lines = best(0, "", 0)
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, "\n".join(lines))


@pytest.fixture(scope="module")
def rows():
    """Made-up chat turns with every fault, conversations of one turn and of hundreds, and odd values."""
    rnd = random.Random(11)
    out = []
    for conv in range(300):
        for turn in range(rnd.choice((1, 2, 3, 5, 8, 13)) if conv else 400):
            role = rnd.choice(("user", "assistant")) if rnd.random() < 0.3 else ("system" if not turn and conv % 2 else ("user", "assistant")[(turn + conv) % 2])
            text = rnd.choice(("Yes.", "No!\n", "Why? ", "é", "cut off", "", " \t", f"Item {rnd.random()}.", f"Item {rnd.random()}."))
            out.append((conv, turn + (rnd.random() < 0.1) * 3, role, text))
    return [*out, *out[5:9], (900, None, None, None), (900, None, "tool", "x."), (900, 4, "", "y."), (None, 1, "user", "Hi."), (901, -(2**40), "system", "a."), (901, 2**40, "system", "b.")]


@pytest.mark.parametrize("batch", [10000, 7])
def test_cheapest_repair(spark, rows, batch):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("blank", F.lit("x")).withColumn("cost", F.lit("x"))
    by_id = defaultdict(list)
    for conv, *row in rows:
        by_id[conv].append(row)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(table.repartition(5)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found.keys() == by_id.keys()
    for conv, group in by_id.items():
        assert found[conv] == _repair(group), conv


def test_no_conversations(spark, rows):
    assert repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").where("false")).count() == 0
