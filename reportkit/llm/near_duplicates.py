"""Join documents whose sets of word shingles are alike, exactly, and group what is linked.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles is at
least 0.8. The join treats sets by size. Small sets list all their subsets of the sizes that a
linked partner must share, and meet where they have a subset in common. Large sets scan inverted
lists: shingles are ranked from rare to frequent, and a linked pair shares one of the first
fifth of either set, so only those lists are needed. Where small ends is chosen by cost, from the
lengths of the lists.

Lists of rare shingles are short, and all their pairs are candidates. A frequent shingle comes so
early only in sets that are copies of each other nearly throughout. Their lists first link every set
to one of the list, and only sets that are still apart afterwards are compared pair by pair, as far as
their sizes and the shingle's place in them allow a link. Equal sets count as one. All candidates are
compared by their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.components import components, saved
from reportkit.llm.exchange import FLUSH_RECORDS, key_ranges, pack, unpack
from reportkit.llm.rows import keep_one
from reportkit.llm.words import mix, read_words, run_hashes, text_chunks
from reportkit.session import scratch_dir

SHINGLE = 5
#: Linked sets share at least this part of their union, as a fraction.
SHARED, OF = 4, 5
#: A shingle in so many sets counts as frequent; the lists of all others are shorter.
FREQUENT = 16
#: Lists of so many sets are never compared pair by pair at first, also those of shingles not known as frequent.
LONG_LIST = 4 * FREQUENT
#: The tasks get at most so many frequent shingles, the most frequent ones. Which they get changes
#: how much is compared, never what is found.
RANKED_SHINGLES = 1_000_000
#: Small sets are never larger than this.
LARGEST_SMALL = 16


def least_shared(a: int, b: int) -> int:
    """How many shingles linked sets of these sizes share at least."""
    return -(-SHARED * (a + b) // (SHARED + OF))


def _prefix(size: np.ndarray) -> np.ndarray:
    """How many of a set's first shingles hold one that a linked set has too."""
    return size - -(-SHARED * size // OF) + 1


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingle sets of some texts: row and hash of every shingle, by row and hash, and set sizes."""
    words = read_words(texts, lower=True)
    counts = np.diff(words.first)
    hashes = run_hashes(words.hashes, SHINGLE)
    row = np.repeat(np.arange(len(texts)), counts)[: len(hashes)]
    whole = np.arange(len(hashes)) + SHINGLE <= words.first[1:][row]
    row, hashes = row[whole], hashes[whole]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        single = [mix(run_hashes(words.hashes[words.first[i] : words.first[i + 1]], int(counts[i])) + np.uint64(counts[i]))[0] for i in short]
        row, hashes = np.concatenate((row, short)), np.concatenate((hashes, np.array(single, dtype=np.uint64)))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    row, hashes = row[new], hashes[new]
    return row, hashes, np.bincount(row, minlength=len(texts))


def _set_ids(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each set that depends on its shingles alone."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)))
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        _, hashes, sizes = shingle_sets(chunk.column("text"))
        ids = pa.array(_set_ids(hashes, sizes), mask=sizes == 0)
        yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(sizes.astype(np.int64)), ids], ["doc_id", "n_shingles", "set_id"])


def _new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Row, shingles, sizes and ids of sets; of equal sets in one task only the first."""
    seen: set[int] = set()
    for chunk in text_chunks(batches):
        row, hashes, sizes = shingle_sets(chunk.column("text"))
        ids = _set_ids(hashes, sizes)
        new = np.zeros(len(ids), dtype=bool)
        for i in np.flatnonzero(sizes):
            if ids[i] not in seen:
                seen.add(ids[i])
                new[i] = True
        keep = new[row]
        yield row[keep], hashes[keep], sizes, ids


def _list_lengths(texts: DataFrame, ranges: int) -> DataFrame:
    """Frequent shingles with the number of sets that hold them, and both sums over all shingles.

    Shingles are told apart by their range and their last 32 bits, which is enough to rank them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            once = counts == 1
            yield from pack(keys[once], {"once": keys[once].astype(np.uint32), "more": np.zeros(once.sum(), "V0"), "counts": np.zeros(once.sum(), "V0")}, ranges)
            more = ~once
            yield from pack(keys[more], {"once": np.zeros(more.sum(), "V0"), "more": keys[more].astype(np.uint32), "counts": counts[more].astype(np.uint32)}, ranges)

        for _, hashes, _, _ in _new_sets(batches):
            held.append(hashes)
            n += len(hashes)
            if n >= FLUSH_RECORDS:
                yield from flush()
                held, n = [], 0
        if n:
            yield from flush()

    def merge(table: pa.Table) -> pa.Table:
        once, more = unpack(table["once"], np.uint32), unpack(table["more"], np.uint32)
        keys, place = np.unique(np.concatenate((once, more)), return_inverse=True)
        lengths = np.bincount(place, weights=np.concatenate((np.ones(len(once)), unpack(table["counts"], np.uint32)))).astype(np.int64)
        often = lengths >= FREQUENT
        part = np.int64(table["part"][0].as_py())
        ids = np.append(part << 32 | keys[often].astype(np.int64), -1)
        return pa.table({"shingle": ids, "length": np.append(lengths[often], lengths.sum()), "squares": np.append(lengths[often] ** 2, (lengths**2).sum())})

    packed = texts.mapInArrow(count, "part int, once binary, more binary, counts binary")
    return packed.groupBy("part").applyInArrow(merge, "shingle long, length long, squares long")


def _frequent(lengths: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, at most RANKED_SHINGLES, with the lengths of their lists."""
    known = lengths.where("shingle >= 0")
    power = F.floor(F.log2("length")).cast("int")
    sizes = {r["power"]: r["n"] for r in known.groupBy(power.alias("power")).agg(F.count("*").alias("n")).collect()}
    total, least = 0, 64
    for p in sorted(sizes, reverse=True):
        total += sizes[p]
        if total > RANKED_SHINGLES:
            break
        least = p
    table = known.where(F.col("length") >= F.lit(2**least if least < 63 else 2**62)).select("shingle", "length").toArrow()
    order = np.argsort(table["shingle"].to_numpy())
    return table["shingle"].to_numpy()[order], table["length"].to_numpy()[order]


def _shared_sizes(size: int, small: int) -> set[int]:
    """Sizes of the subsets that a small set has in common with linked small sets."""
    return {least_shared(size, b) for b in range(-(-SHARED * size // OF), min(size * OF // SHARED, small) + 1)}


@lru_cache(maxsize=None)
def _subset_places(size: int, small: int) -> tuple[np.ndarray, np.ndarray]:
    """For a set of this size, a row of ones and zeros for each subset to list, and subset sizes."""
    chosen = [c for k in sorted(_shared_sizes(size, small)) for c in combinations(range(size), k)]
    places = np.zeros((len(chosen), size), dtype=np.uint64)
    for i, c in enumerate(chosen):
        places[i, list(c)] = 1
    return places, places.sum(axis=1)


def small_boundary(mean_length: float) -> int:
    """The largest size at which listing subsets costs no more than scanning lists of this length."""
    small = 1
    while small < LARGEST_SMALL and len(_subset_places(small + 1, small + 1)[0]) <= int(_prefix(np.array([small + 1]))[0]) * mean_length:
        small += 1
    return small


def _candidates(texts: DataFrame, ranges: int, frequent: tuple[np.ndarray, np.ndarray], small: int) -> DataFrame:
    """Pairs `a`, `b` of sets from short lists, and entries `key`, `a`, `size`, `reach` of long ones.

    `reach` is the number of a set's shingles from the listed one on: no more can be shared by two
    sets that have this shingle as their first in common.
    """
    context = texts.sparkSession.sparkContext
    known = context.broadcast(frequent)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, lengths = known.value
        buffer, n = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys, ids, sizes, reach, long = (np.concatenate(x) for x in zip(*buffer))
            # Long lists are only passed on, by set, so that no task gets a whole one.
            yield from pack(np.where(long, mix(ids.view(np.uint64)), keys), {"keys": keys, "sets": ids, "sizes": sizes, "reach": reach, "long": long}, ranges)

        for row, hashes, sizes, ids in _new_sets(batches):
            part = ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            names = (part << np.uint64(32) | (hashes & np.uint64(0xFFFFFFFF))).view(np.int64)
            place = np.minimum(np.searchsorted(shingles, names), max(len(shingles) - 1, 0))
            often = shingles[place] == names if len(shingles) else np.zeros(len(names), dtype=bool)
            length = np.where(often, lengths[place], 0) if len(shingles) else np.zeros(len(names), dtype=np.int64)
            order = np.lexsort((hashes, length, row))
            row_, hashes_, often_ = row[order], hashes[order], often[order]
            first = np.searchsorted(row_, np.arange(len(sizes)))
            position = np.arange(len(row_)) - first[row_]
            size = sizes[row_]
            scanned = (position < _prefix(size)) & (size * OF // SHARED > small)
            buffer.append((hashes_[scanned], ids[row_[scanned]], size[scanned].astype(np.int32), (size - position)[scanned].astype(np.int32), often_[scanned]))
            n += int(scanned.sum())
            for i in np.unique(row[sizes[row] <= small]):
                members = mix(hashes[row == i])
                places, shared = _subset_places(len(members), small)
                keys = mix(places @ members + shared)
                buffer.append((keys, np.full(len(keys), ids[i]), np.full(len(keys), len(members), np.int32), np.full(len(keys), len(members), np.int32), np.ones(len(keys), dtype=bool)))
                n += len(keys)
            if n >= FLUSH_RECORDS // 2:
                yield from flush()
                buffer, n = [], 0
        if n:
            yield from flush()

    def pairs(table: pa.Table) -> pa.Table:
        keys, ids = unpack(table["keys"], np.uint64), unpack(table["sets"], np.int64)
        sizes, reach, long = unpack(table["sizes"], np.int32), unpack(table["reach"], np.int32), unpack(table["long"], np.bool_)
        # Whatever the tasks knew of its frequency, a list of this length is compared like those of frequent shingles.
        _, list_of, lengths = np.unique(keys, return_inverse=True, return_counts=True)
        long |= lengths[list_of] >= LONG_LIST
        short = np.flatnonzero(~long)
        order = short[np.lexsort((ids[short], keys[short]))]
        key, found_a, found_b = keys[order], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        step = 1
        while step < len(order) and (same := np.flatnonzero(key[step:] == key[:-step])).size:
            a, b = order[same], order[same + step]
            linked = (ids[a] != ids[b]) & _may_link(sizes[a], sizes[b], reach[a], reach[b])
            found_a.append(ids[a[linked]])
            found_b.append(ids[b[linked]])
            step += 1
        both = np.unique(np.stack((np.concatenate(found_a), np.concatenate(found_b)), axis=1), axis=0)
        none = pa.nulls(len(both), pa.int64())
        out = pa.table({"a": both[:, 0], "b": both[:, 1], "key": none, "size": none, "reach": none})
        entries = {"a": ids[long], "b": pa.nulls(int(long.sum()), pa.int64()), "key": keys[long].view(np.int64), "size": sizes[long].astype(np.int64), "reach": reach[long].astype(np.int64)}
        return pa.concat_tables([out, pa.table(entries)])

    packed = texts.mapInArrow(listed, "part int, keys binary, sets binary, sizes binary, reach binary, long binary")
    return packed.groupBy("part").applyInArrow(pairs, "a long, b long, key long, size long, reach long")


def _may_link(size_a, size_b, reach_a, reach_b):
    """Whether sets of these sizes can be linked, given how much they can still share; for arrays or columns."""
    needed = SHARED * (size_a + size_b)
    return ((SHARED + OF) * reach_a >= needed) & ((SHARED + OF) * reach_b >= needed) & (OF * size_a >= SHARED * size_b) & (OF * size_b >= SHARED * size_a)


def _partner_sizes(size: Column, reach: Column) -> tuple[Column, Column]:
    """The smallest and the largest set that an entry of a list can be linked with, by the bounds of `_may_link`."""
    largest = F.least(size * OF / SHARED, (reach * (SHARED + OF) - size * SHARED) / SHARED)
    return F.ceil(size * SHARED / OF), F.floor(largest)


def _size_class(size: Column) -> Column:
    """Classes of sizes that differ by a twentieth."""
    return F.floor(F.log(size.cast("double")) * 20)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of some pairs of sets, those that are linked."""
    sides = [sets.select(F.col("set_id").alias(c), F.col("shingles").alias(f"{c}_shingles")) for c in ("a", "b")]
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    enough = (SHARED + OF) * shared >= SHARED * (F.size("a_shingles") + F.size("b_shingles"))
    return pairs.join(sides[0], "a").join(sides[1], "b").where(enough).select("a", "b")


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        _, hashes, sizes = shingle_sets(chunk.column("text"))
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        shingles = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(_set_ids(hashes, sizes)), shingles], ["set_id", "shingles"])


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked directly or through others.

    Takes `doc_id` and `text`; other columns are ignored. Words are runs without ASCII white space,
    with A-Z in lower case. A text of fewer than five words is one shingle. Returns one row per input
    row: `doc_id`, `n_shingles` (distinct ones) and `component_id`, the smallest doc_id of the group.
    A null text, or one without words, has no shingles and is a group of its own. Rows without doc_id
    are grouped too and never name a group; a group of such rows alone has a null component_id.
    Intermediate tables go to the session's checkpoint folder. Shingles and sets are told apart by
    64-bit hashes.
    """
    spark = docs.sparkSession
    folder, ranges = scratch_dir(spark, "near-duplicates"), key_ranges(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    members = saved(rows.mapInArrow(_members, "doc_id long, n_shingles long, set_id long"), folder)
    texts = rows.select("text")

    lengths = saved(_list_lengths(texts, ranges), folder)
    sums = lengths.where("shingle < 0").agg(F.sum("length").alias("n"), F.sum("squares").alias("squares")).first()
    small = small_boundary((sums["squares"] or 0) / (sums["n"] or 1))
    found = saved(_candidates(texts, ranges, _frequent(lengths), small), folder)

    close = saved(found.where("b IS NOT NULL").select("a", "b").distinct(), folder)
    entries = found.where("key IS NOT NULL").select("key", F.col("a").alias("set_id"), "size", "reach").distinct()
    several = entries.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.max_by("set_id", F.struct(F.col("reach") / F.col("size"), "set_id")).alias("hub")).where("low <> high")
    entries = saved(entries.join(several.select("key", "hub"), "key"), folder)

    wanted = close.select(F.explode(F.array("a", "b")).alias("set_id")).unionByName(entries.select("set_id")).distinct()
    holders = members.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    sets = saved(rows.join(holders, "doc_id", "left_semi").select("text").mapInArrow(_whole_sets, "set_id long, shingles array<long>").dropDuplicates(["set_id"]), folder)

    stars = close.groupBy("b").agg(F.min("a").alias("a")).select("a", "b").unionByName(entries.where("set_id <> hub").select(F.col("hub").alias("a"), F.col("set_id").alias("b"))).distinct()
    first = components(_linked(stars, sets), folder)

    group = lambda name: first.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    grouped = lambda pairs, name: pairs.join(group(name), name, "left").withColumn(f"{name}_group", F.coalesce(f"{name}_group", name))
    apart = grouped(grouped(close, "a"), "b").where("a_group <> b_group").select("a", "b")
    lists = grouped(entries.select("key", F.col("set_id").alias("a"), "size", "reach"), "a")
    mixed = lists.groupBy("key").agg(F.min("a_group").alias("low"), F.max("a_group").alias("high")).where("low <> high").select("key")
    lists = saved(lists.join(mixed, "key", "left_semi"), folder)
    # Entries meet by the size class of the partner, so those that can't be linked are never paired.
    low, high = _partner_sizes(F.col("size"), F.col("reach"))
    x = lists.where(low <= high).withColumn("size_class", F.explode(F.sequence(_size_class(low), _size_class(high)))).alias("x")
    y = lists.withColumn("size_class", _size_class(F.col("size"))).alias("y")
    possible = _may_link(F.col("x.size"), F.col("y.size"), F.col("x.reach"), F.col("y.reach"))
    crossing = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.size_class") == F.col("y.size_class")) & (F.col("x.a") < F.col("y.a")) & (F.col("x.a_group") != F.col("y.a_group")) & possible)
    rest = _linked(apart.unionByName(crossing.select("x.a", F.col("y.a").alias("b"))).distinct(), sets)
    second = components(grouped(grouped(rest, "a"), "b").select(F.col("a_group").alias("a"), F.col("b_group").alias("b")), folder)

    labelled = members.join(first.select(F.col("node").alias("set_id"), F.col("component").alias("a")), "set_id", "left").withColumn("a", F.coalesce("a", "set_id"))
    labelled = labelled.join(second.select(F.col("node").alias("a"), "component"), "a", "left").select("doc_id", "n_shingles", F.coalesce("component", "a").alias("component"))
    names = labelled.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = labelled.join(names, "component", "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of `docs`, with all its columns, of each group that `group_near_duplicates` finds.

    Which one is settled by a hash of doc_id and text. Rows without shingles are groups of their own;
    of rows that repeat both doc_id and text one stays.
    """
    key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    groups = group_near_duplicates(docs.select(key.alias("doc_id"), "text"))
    return keep_one(docs, key, F.lit(0), groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates in the `documents` table."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
