"""Repair the structure of conversations with the cheapest edits.

A sound conversation starts with at most one system message and then alternates between user and
assistant, the assistant having the last word; an empty one is sound too. Turns can be kept (K), given
another role (R) or deleted (D), and empty ones inserted (I). Which edits are possible next depends only
on where the repaired part stands, so each turn is a step between four states, and the least
cost to the end is known for every state before every turn.

Of all cheapest repairs the one whose audit, the edits' letters in order, comes first in ASCII is
wanted. States are ranked by their least audits over one turn, then over two, four and so on: a rank over twice
as many turns follows from the ranks of a state and of the state its audit leads to. Ranks choose between
edits of equal cost, and pointers doubled alongside list the turns' states on the way. All conversations
of a batch are handled at once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: What the repaired part ends with.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may be inserted, or given a new role, in each state.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns that must be inserted at the end, by state.
CLOSING = ("", "II", "I", "")

INITIALS = ("s", "u", "a", "")
SOUND, TRUNCATED, USELESS = range(3)
_NEVER = 1 << 40


def _steps() -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Least cost and letters of getting from state to state with one turn, by the turn's initial and fault."""
    found = {}
    for kind, state, inserted in itertools.product(range(len(INITIALS) * 3), range(4), range(3)):
        initial, fault = INITIALS[kind // 3], kind % 3
        at = state
        for _ in range(inserted):
            at = NEXT[at]
        options = [(at, "D", DELETE_COST)]
        if fault != USELESS:
            stays = TRUNCATED_COST * (fault == TRUNCATED)
            options.append((NEXT[at], "R", ROLE_COST + stays))
            if initial == "s" and at == START:
                options.append((SYSTEM, "K", stays))
            if initial == {USER: "u", ASSISTANT: "a"}[NEXT[at]]:
                options.append((NEXT[at], "K", stays))
        for end, letter, cost in options:
            option = (cost + inserted * INSERT_COST, "I" * inserted + letter)
            found[kind, state, end] = min(found.get((kind, state, end), option), option)
    letters = sorted({letters for _, letters in found.values()})
    costs = np.full((len(INITIALS) * 3, 4, 4), _NEVER)
    labels = np.zeros(costs.shape, dtype=np.int64)
    for place, (cost, text) in found.items():
        costs[place], labels[place] = cost, letters.index(text)
    return costs, labels, letters


STEP_COST, STEP_LETTERS, LETTERS = _steps()


def cheapest_edits(kinds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Cost and edits of conversations given by the kinds of their turns; conversation i starts at turn first[i].

    Edits are places in LETTERS, one for each turn; those at the end follow from the state reached.
    """
    n, lengths = len(kinds), np.diff(first)
    # Turn i has the nodes 4i to 4i + 3; the last four are the end of every conversation.
    left = np.empty((n + 1, 4), dtype=np.int64)
    closing = np.array([len(x) * INSERT_COST for x in CLOSING])
    following = np.arange(1, n + 1)
    following[first[1:][lengths > 0] - 1] = n
    left[n] = closing
    by_length = np.argsort(-lengths, kind="stable")
    longest_first = lengths[by_length]
    for back in range(1, longest_first[0] + 1 if len(lengths) else 0):
        at = first[1:][by_length[: np.searchsorted(-longest_first, -back, side="right")]] - back
        left[at] = (STEP_COST[kinds[at]] + left[following[at]][:, None, :]).min(axis=2)
    cheapest = STEP_COST[kinds] + left[following][:, None, :] == left[:n][:, :, None]
    heads = following[:, None, None] * 4 + np.arange(4)
    letters = STEP_LETTERS[kinds]

    def least(rank: np.ndarray) -> np.ndarray:
        """Of each node's cheapest edits the place of the one with the least letters, then the least rank ahead."""
        return np.where(cheapest, letters * len(rank) + rank[heads], np.iinfo(np.int64).max).argmin(axis=2)

    end = np.arange(4 * n, 4 * n + 4)
    rank = np.concatenate([np.zeros(4 * n, np.int64), np.array([len(x) for x in CLOSING])])
    choice = least(rank)
    pointer = np.concatenate([np.take_along_axis(heads, choice[:, :, None], 2).reshape(-1), end])
    rank = np.concatenate([np.take_along_axis(letters, choice[:, :, None], 2).reshape(-1) + len(CLOSING), rank[4 * n :]])
    pointers = [pointer]
    while (pointer[: 4 * n] < 4 * n).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
        pointers.append(pointer)
    choice = least(rank)
    paths = []
    for start, length in zip(first, lengths):
        path = np.array([4 * start if length else 4 * n])
        for jump in pointers:
            if len(path) > length:
                break
            path = np.concatenate([path, jump[path]])
        paths.append(path[: length + 1])
    cost = np.array([left[path[0] // 4, START] for path in paths], dtype=np.int64)
    picked = np.take_along_axis(letters, choice[:, :, None], 2).reshape(-1)
    return cost, [(picked[path[:-1]], path[-1] - 4 * n) for path in paths]


def _repaired(edits: np.ndarray, end: int, roles: list[str], texts: list[str]) -> tuple[str, str]:
    """The audit, and the conversation after the edits as `role:text` lines."""
    state, lines, audit = START, [], []
    for edit, role, text in zip([*edits, None], [*roles, ""], [*texts, ""]):
        letters = CLOSING[end] if edit is None else LETTERS[edit]
        audit.append(letters)
        for letter in letters:
            if letter == "K" and role[0] == "s":
                state = SYSTEM
                lines.append(f"{role}:{text}")
            elif letter != "D":
                state = NEXT[state]
                lines.append(f"{role if letter == 'K' else ROLES[state]}:{'' if letter == 'I' else text}")
    return "".join(audit), "\n".join(lines)


def _flags(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many are true in each conversation."""
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[first[1:]] - sums[first[:-1]]


def _repair(table: pa.Table) -> pa.RecordBatch:
    """Repair the whole conversations of a table that is sorted by conversation and turn."""
    ids = table["conv_id"].to_pylist()
    first = np.array([i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]] + [len(ids)])
    roles, texts, turns = table["role"].to_pylist(), table["text"].to_pylist(), table["turn"].to_pylist()
    blank, cut = (table[c].to_numpy() for c in ("blank", "truncated"))
    duplicate, gaps = np.zeros(len(ids), dtype=bool), []
    for start, stop in zip(first, first[1:]):
        seen = set()
        for i in range(start, stop):
            duplicate[i] = (roles[i], texts[i]) in seen
            seen.add((roles[i], texts[i]))
        known = {t for t in turns[start:stop] if t is not None}
        gaps.append(max(known) - min(known) + 1 - len(known) if known else 0)
    duplicate &= ~blank
    cut = cut & ~blank & ~duplicate
    initials = np.array([INITIALS.index(r[:1]) if r[:1] in INITIALS else len(INITIALS) - 1 for r in roles])
    follows = np.ones(len(ids), dtype=bool)
    follows[first[:-1]] = False
    pairs = np.concatenate(([0], initials[:-1] * len(INITIALS) + initials[1:]))
    sound = [INITIALS.index(a) * len(INITIALS) + INITIALS.index(b) for a, b in ("su", "ua", "au")]
    illegal = follows & ~np.isin(pairs, sound)
    cost, edits = cheapest_edits(initials * 3 + np.where(blank | duplicate, USELESS, np.where(cut, TRUNCATED, SOUND)), first)
    done = [_repaired(*e, roles[a:b], texts[a:b]) for e, a, b in zip(edits, first, first[1:])]
    counts = [pa.array(_flags(x, first), pa.int64()) for x in (blank, duplicate, cut, illegal)]
    columns = [pa.array([ids[i] for i in first[:-1]], pa.int64()), pa.array(gaps, pa.int64()), *counts, pa.array(cost), pa.array([a for a, _ in done], pa.string()), pa.array([t for _, t in done], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hand on whole conversations; the last one of a batch may go on in the next."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_pylist()
        start = next((i for i in range(len(ids) - 1, 0, -1) if ids[i - 1] != ids[-1]), 0)
        if held and held[-1].column("conv_id")[-1].as_py() != ids[0]:
            yield _repair(pa.Table.from_batches(held))
            held = []
        if start:
            yield _repair(pa.Table.from_batches([*held, batch.slice(0, start)]))
            held = []
        held.append(batch.slice(start))
    if held:
        yield _repair(pa.Table.from_batches(held))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of every conversation and its cheapest repair.

    Takes `conv_id`, `turn`, `role` and `text`; other columns are ignored. Rows are taken by turn, null first, then
    by role and text. A null role or text is one space. A turn's first fault counts: `blank` without any
    character but white space `[\\x20\\x09-\\x0D]`, `duplicate` when an earlier turn has the same role and
    text, `truncated` when its last such character is none of `.!?`. Blank and duplicate turns must be
    deleted. `gaps` counts the numbers missing between the turns, `illegal` the neighbours whose roles
    can't follow each other. Returns one row per conv_id, null being one: these counts, `cost`, `audit`
    (the edits' letters) and `repaired`, the `role:text` lines joined by newlines.

    Audit and repaired text are single values, so a conversation has to fit one task's memory.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    role = F.coalesce(F.col("role").cast("string"), F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    solid = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    rows = rows.withColumns({"blank": solid == "", "truncated": ~F.right(solid, F.lit(1)).isin(".", "!", "?")})
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return dealt.mapInArrow(_conversations, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired string")
