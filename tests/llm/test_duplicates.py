"""Exact duplicates, near-duplicates and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reportkit.llm.components import components
from reportkit.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from reportkit.llm.near_duplicates import drop_near_duplicates, group_near_duplicates, least_shared, small_boundary
from reportkit.llm.repeated_spans import COVER, PERIOD, WINDOW, remove_repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: groups of copies and near copies, shared passages, and odd rows."""
    rnd = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: [rnd.choice(words) for _ in range(n)]
    shared, out = text(20), []
    for size in (3, 6, 7, 9, 10, 12, 14, 40, 150):
        base = text(size)
        for _ in range(6):
            copy = list(base)
            for _ in range(rnd.randrange(3)):
                copy[rnd.randrange(size)] = rnd.choice(words)
            out.append(" ".join(copy))
    out += [" ".join(text(30) + shared + text(rnd.randrange(40))) for _ in range(30)]
    long = text(90)
    out += [" ".join(long[:i] + ["x%d" % i] + long[i:]) for i in range(25)]
    out += [None, None, "", " \t\n", "one", "One", "a b c d", "a  b c\td", out[60].upper(), out[60] + "\n", "é É ß"]
    ids = list(range(100, 100 + len(out)))
    rnd.shuffle(ids)
    found = list(zip(ids, out))
    return found + [found[3], found[70], (found[5][0], "another text under a known id"), (None, out[10]), (None, "a text of its own")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns that clash with those the operators use inside.
    table = spark.createDataFrame(rows, "doc_id long, text string")
    return table.select("doc_id", "text", F.lit(1).alias("key"), F.lit("x").alias("kept"), F.lit(2.5).alias("n"), F.lit("y").alias("row")).repartition(5)


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    for doc_id, text in rows:
        groups[plain(text)].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    want = []
    for doc_id, text in rows:
        group = groups[plain(text)]
        best = min(group)
        want.append((doc_id, best[3], len(group), (-len(text or ""), doc_id) == (best[0], best[3]), hashlib.sha256(plain(text).encode()).hexdigest()))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in exact_duplicates(docs).collect())
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(plain(r["text"]) for r in kept.collect()) == sorted(groups)


def _near_groups(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(lower))
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows):
        names[g] += [doc_id] if doc_id is not None else []
    return [(doc_id, len(s), min(names[g], default=None) if s else doc_id) for g, s, (doc_id, _) in zip(group, sets, rows)]


def test_near_duplicates(docs, rows):
    want = _near_groups(rows)
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in group_near_duplicates(docs).collect())
    assert sum(a != c for a, _, c in want) > 30


def test_pages_that_share_a_template_are_not_compared_in_pairs(spark):
    # Made-up pages: most of the words are the template's, and a few pairs are near copies besides.
    template = " ".join(f"t{i}" for i in range(88))
    own = lambda i: " ".join(f"p{i}w{k}" for k in range(16))
    pages = [(i, f"{own(i)} {template}") for i in range(12_000)] + [(50_000 + i, f"{own(i)} {template} more") for i in range(0, 12_000, 1000)]
    found = {r["doc_id"]: r["component_id"] for r in group_near_duplicates(spark.createDataFrame(pages, "doc_id long, text string").repartition(8)).collect()}
    assert all(c == (i - 50_000 if i >= 50_000 else i) for i, c in found.items()) and len(found) == len(pages)


def test_one_near_duplicate_of_each_group_stays(docs, rows):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert all(a == c for a, _, c in _near_groups([(n, t) for n, (_, t) in enumerate(found)]))
    own = {(i, t) for i, t in rows if not WORD.search(t or "")}
    assert own <= set(found)
    with_words = [r for r in rows if WORD.search(r[1] or "")]
    numbered = [(n, t) for n, (_, t) in enumerate(with_words)]
    assert len(found) - len(own) == len({c for _, _, c in _near_groups(numbered)})


def test_small_sets_list_subsets_while_that_is_cheap():
    assert small_boundary(0) <= 2 and small_boundary(5) <= small_boundary(50) <= small_boundary(5000)
    assert all(100 * k >= 80 * (a + b - k) and 100 * (k - 1) < 80 * (a + b - k + 1) for a in range(1, 40) for b in range(1, 40) for k in [least_shared(a, b)])


def test_components_of_a_path_and_a_star(spark, scratch):
    edges = [(i * 7919 % 101, (i + 1) * 7919 % 101) for i in range(60)] + [(1000, 1001 + i) for i in range(50)] + [(5000, 5000)]
    found = defaultdict(set)
    for r in components(spark.createDataFrame(edges, "a long, b long"), scratch).collect():
        found[r["component"]].add(r["node"])
    assert sorted(map(len, found.values())) == [51, 61]


def test_cover_aligns_all_places():
    assert all(any((i + s) % PERIOD in COVER and (j + s) % PERIOD in COVER for s in range(PERIOD)) for i in range(PERIOD) for j in range(PERIOD))


def test_repeated_spans(docs, rows):
    texts = [(i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for i, words in texts:
        for k in range(len(words) - WINDOW + 1 if i is not None else 0):
            window = tuple(words[k : k + WINDOW])
            first[window] = min(first.get(window, i), i)
    want = []
    for i, words in texts:
        gone = {k + s for k in range(len(words) - WINDOW + 1 if i is not None else 0) if first[tuple(words[k : k + WINDOW])] < i for s in range(WINDOW)}
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in remove_repeated_spans(docs).collect())
    assert sum(n for _, _, n, _ in want) > 500


def test_empty_tables(docs):
    empty = docs.where("false")
    for operator in (exact_duplicates, drop_exact_duplicates, group_near_duplicates, drop_near_duplicates, remove_repeated_spans):
        assert operator(empty).count() == 0
