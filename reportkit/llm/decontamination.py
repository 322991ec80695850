"""Find documents that hold benchmark items, word for word or lightly reworded.

Documents are cut into short passages. Their TF-IDF vectors are taken over the words of the
benchmark, since no other word can make a passage like an item, and reduced to a latent space by a
randomised singular value decomposition: every task multiplies its passages with the same random
matrix and back, Spark adds up the products, and an orthogonal basis of the sum spans the space.
Passages near an item there are candidates, and so are those that share a run of words with it. The
longest common subsequence of words then tells how much of the item a candidate really holds, and a
reworded item must have its answer there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.components import saved
from reportkit.llm.words import read_words, run_hashes, text_chunks
from reportkit.operators.joins import bounded_broadcast
from reportkit.session import scratch_dir

#: Words of a passage; a candidate is two neighbouring passages.
PASSAGE = 32
#: Longer items are searched for in parts of so many words.
PART = 48
#: Dimensions of the latent space.
RANK = 128
#: A word in more than this share of all passages has no weight, but every item keeps its rarest words.
COMMON, KEPT_TERMS = 0.05, 8
#: The least cosine of a candidate in the latent space.
NEAR = 0.4
#: The least share of an item's words, in order, of a copy; and of a reworded item that has its answer.
COPIED, REWORDED = 0.8, 0.6
#: Without answers of their own, items end with the answer: this share of their words.
ANSWER = 0.2
#: Shorter items are found only where they stand word for word; it is also the length of a shared run.
LEAST_WORDS = 8
#: Items searched for in one pass over the documents; it bounds what every task gets.
BLOCK_ITEMS = 20_000
#: Queries compared with a batch of passages at a time.
BLOCK_QUERIES = 1000

_TOKENS = "doc_id long, version long, n_words long, positions binary, terms binary"
_LEAKS = "doc_id long, item_id long, version long, similarity double, shared double, first_word long, last_word long"


class Items(NamedTuple):
    """Benchmark items as sequences of term numbers; `words` has the hash of each term."""

    ids: list[int | None]
    terms: list[np.ndarray]
    answers: list[np.ndarray]
    words: np.ndarray


def _read_items(table: pa.Table) -> Items:
    batch = table.combine_chunks()
    texts = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (batch["text"], batch["answer"])]
    read = [read_words(x, marks=False) for x in texts]
    words = np.unique(np.concatenate([r.hashes for r in read]))
    cut = lambda r: [np.searchsorted(words, r.hashes[a:b]) for a, b in zip(r.first, r.first[1:])]
    terms, answers = cut(read[0]), cut(read[1])
    answers = [a if len(a) else t[len(t) - max(round(ANSWER * len(t)), 1) :] for a, t in zip(answers, terms)]
    keep = [i for i, t in enumerate(terms) if len(t)]
    ids = batch["item_id"].to_pylist()
    return Items([ids[i] for i in keep], [terms[i] for i in keep], [answers[i] for i in keep], words)


def _tokens(words: np.ndarray):
    """Keep of every document the words that the benchmark has, with their places."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hint = np.zeros(1 << 16, dtype=bool)
        hint[(words >> np.uint64(48)).astype(np.int64)] = True
        for chunk in text_chunks(batches):
            found = read_words(chunk.column("text"), marks=False)
            maybe = np.flatnonzero(hint[(found.hashes >> np.uint64(48)).astype(np.int64)])
            terms = np.minimum(np.searchsorted(words, found.hashes[maybe]), len(words) - 1)
            known = words[terms] == found.hashes[maybe]
            at, terms = maybe[known], terms[known].astype(np.int32)
            cuts = np.searchsorted(at, found.first)
            places = (at - np.repeat(found.first[:-1], np.diff(cuts))).astype(np.int32)
            binary = lambda x: pa.Array.from_buffers(pa.binary(), chunk.num_rows, [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(x))])
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), chunk.column("version"), pa.array(np.diff(found.first)), binary(places), binary(terms)], ["doc_id", "version", "n_words", "positions", "terms"])

    return read


def _passages(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage and term of every word of some documents, and the first passage of each document.

    After the last passage of a document an empty one follows.
    """
    words = batch.column("n_words").to_numpy()
    first = np.concatenate(([0], np.cumsum(-(-words // PASSAGE) + 1)))
    terms, places = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.int32) for c in ("terms", "positions"))
    counts = np.array([len(x) // 4 for x in batch.column("terms").to_pylist()], dtype=np.int64)
    return np.repeat(first[:-1], counts) + places // PASSAGE, terms, first


def _slices(batches: Iterator[pa.RecordBatch], words: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Cut batches to about so many words."""
    for batch in batches:
        if batch.num_rows:
            group = np.cumsum(batch.column("n_words").to_numpy()) // words
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
            yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def _weights(tokens: DataFrame, items: Items) -> np.ndarray:
    """The inverse document frequency of every term over all passages."""
    size = len(items.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 1, dtype=np.int64)
        for batch in _slices(batches):
            passage, term, first = _passages(batch)
            counts[:size] += np.bincount(np.unique(passage * size + term) % size, minlength=size)
            counts[size] += first[-1] - batch.num_rows
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["term", "n"])

    counts = np.zeros(size + 1, dtype=np.int64)
    table = tokens.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts[table["term"].to_numpy()] = table["n"].to_numpy()
    total, counts = max(counts[size], 1), counts[:size]
    idf = np.log((1 + total) / (1 + counts)) + 1e-3
    weights = np.where(counts <= COMMON * total, idf, 0)
    for terms in (t for t in items.terms if len(t) >= LEAST_WORDS):
        rarest = np.unique(terms)
        rarest = rarest[np.argsort(counts[rarest], kind="stable")[:KEPT_TERMS]]
        weights[rarest] = idf[rarest]
    return weights.astype(np.float32)


def _sums(matrix: np.ndarray, rows: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Sums of the matrix rows that each run of `rows` names; runs begin at `start`.

    Short runs are added up side by side, one row of each at a time.
    """
    lengths = np.diff(start, append=len(rows))
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = start[order], lengths[order]
    total = np.empty((len(start), matrix.shape[1]), dtype=matrix.dtype)
    long = int(np.searchsorted(-lengths, -PASSAGE))
    for i in range(long):
        total[i] = matrix[rows[begin[i] : begin[i] + lengths[i]]].sum(axis=0)
    total[long:] = matrix[rows[begin[long:]]]
    for k in range(1, PASSAGE):
        end = int(np.searchsorted(-lengths, -k))
        if end > long:
            total[long:end] += matrix[rows[begin[long:end] + k]]
    sums = np.empty_like(total)
    sums[order] = total
    return sums


def _products(passage: np.ndarray, term: np.ndarray, weights: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multiply TF-IDF passages with a matrix and back: the terms that occur, and their rows."""
    used = weights[term] > 0
    passage, term = passage[used], term[used]
    if not len(term):
        return term, np.zeros((0, matrix.shape[1]), dtype=np.float32)
    start = np.flatnonzero(np.diff(passage, prepend=-1))
    rows = _sums(matrix, term, start)
    row = np.cumsum(np.diff(passage, prepend=-1) != 0) - 1
    order = np.argsort(term, kind="stable")
    start = np.flatnonzero(np.diff(term[order], prepend=-1))
    terms = term[order][start]
    return terms, _sums(rows, row[order], start) * weights[terms][:, None]


def _latent_space(tokens: DataFrame, items: Items, weights: np.ndarray) -> np.ndarray:
    """A row for each term: its weight times its place in the latent space."""
    size, rank = len(weights), min(RANK, len(weights))
    random = np.random.default_rng(0).standard_normal((size, rank), dtype=np.float32) * weights[:, None]
    held = tokens.sparkSession.sparkContext.broadcast((weights, random))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, random = held.value
        total = np.zeros_like(random)
        for batch in _slices(batches):
            terms, rows = _products(*_passages(batch)[:2], weights, random)
            total[terms] += rows
        some = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some % 64), pa.array(some), pa.array([x.tobytes() for x in total[some]], pa.binary())], ["part", "term", "row"])

    def add(table: pa.Table) -> pa.Table:
        terms, place = np.unique(table["term"].to_numpy(), return_inverse=True)
        total = np.zeros((len(terms), rank), dtype=np.float64)
        np.add.at(total, place, np.frombuffer(b"".join(table["row"].to_pylist()), dtype=np.float32).reshape(-1, rank))
        return pa.table({"term": terms, "row": pa.array([x.tobytes() for x in total], pa.binary())})

    sums = tokens.mapInArrow(multiply, "part long, term long, row binary").groupBy("part").applyInArrow(add, "term long, row binary").toArrow()
    product = np.zeros((size, rank))
    if sums.num_rows:
        product[sums["term"].to_numpy()] = np.frombuffer(b"".join(sums["row"].to_pylist()), dtype=np.float64).reshape(-1, rank)
    # The items take part with as much weight as the corpus, so the space has room for each of them.
    own = np.zeros_like(product)
    terms, rows = _products(np.repeat(np.arange(len(items.terms)), [len(t) for t in items.terms]), np.concatenate(items.terms), weights, random)
    own[terms] = rows
    norm = lambda x: np.linalg.norm(x) or 1.0
    basis, _ = np.linalg.qr(product / norm(product) + own / norm(own))
    return (basis * weights[:, None]).astype(np.float32)


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """The length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for i, term in enumerate(item.tolist()):
        places[term] = places.get(term, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for term in text.tolist():
        match = row & places.get(term, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


def _find(space: np.ndarray, items: Items):
    parts = [(i, part) for i, t in enumerate(items.terms) for part in np.array_split(t, -(-len(t) // PART))]
    queries = np.stack([space[part].sum(axis=0) for _, part in parts])
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
    item_of = np.array([i for i, _ in parts])
    return queries.T, item_of


def _item_runs(items: Items, item_of: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Hashes of the items' runs of LEAST_WORDS words, and of whole shorter items, by length, with the first query of each."""
    runs: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for item, query in zip(*np.unique(item_of, return_index=True)):
        length = min(len(items.terms[item]), LEAST_WORDS)
        hashes = np.unique(run_hashes(items.terms[item].astype(np.uint64), length))
        runs.setdefault(length, []).append((hashes, np.full(len(hashes), query)))
    joined = {length: [np.concatenate(x) for x in zip(*found)] for length, found in runs.items()}
    return {length: (h[np.argsort(h, kind="stable")], q[np.argsort(h, kind="stable")]) for length, (h, q) in joined.items()}


def _shared_runs(runs: tuple[np.ndarray, np.ndarray], length: int, term: np.ndarray, places: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of words of the texts are runs of items: the first word of each, and the query."""
    n = max(len(term) - length + 1, 0)
    begin = np.flatnonzero((places[length - 1 :][:n] - places[:n] == length - 1) & (rows[length - 1 :][:n] == rows[:n]))
    found = run_hashes(term.astype(np.uint64), length)[begin]
    low, high = np.searchsorted(runs[0], found), np.searchsorted(runs[0], found, side="right")
    counts = high - low
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(begin, counts), runs[1][np.repeat(low, counts) + nth]


def _near(pairs: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of passages and queries with a cosine of at least NEAR."""
    at, query = [], []
    for start in range(0, queries.shape[1], BLOCK_QUERIES):
        a, q = np.nonzero(pairs @ queries[:, start : start + BLOCK_QUERIES] >= NEAR)
        at.append(a)
        query.append(q + start)
    return np.concatenate(at), np.concatenate(query)


def _search(spark: SparkSession, space: np.ndarray, items: Items):
    queries, item_of = _find(space, items)
    held = spark.sparkContext.broadcast((space, items, queries, item_of, _item_runs(items, item_of)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, items, queries, item_of, runs = held.value
        long = np.array([len(items.terms[i]) >= LEAST_WORDS for i in item_of])
        weighty = space.any(axis=1)
        for batch in _slices(batches):
            passage, term, first = _passages(batch)
            used = weighty[term]
            sums = np.zeros((first[-1] + 1, space.shape[1]), dtype=np.float32)
            if used.any():
                start = np.flatnonzero(np.diff(passage[used], prepend=-1))
                sums[passage[used][start]] = _sums(space, term[used], start)
            pairs = sums[:-1] + sums[1:]
            pairs /= np.maximum(np.linalg.norm(pairs, axis=1, keepdims=True), 1e-9)
            cosine = lambda p, q: float(pairs[p] @ queries[:, q])
            at, query = _near(pairs, queries)
            at, query = at[long[query]], query[long[query]]
            leaks: dict[tuple[int, int], tuple] = {}
            cuts = np.searchsorted(passage, first)
            places = np.frombuffer(b"".join(batch.column("positions").to_pylist()), dtype=np.int32)
            rows_of = np.repeat(np.arange(batch.num_rows), np.diff(cuts))
            for length, known in runs.items():
                words, queries_of = _shared_runs(known, length, term, places, rows_of)
                if length == LEAST_WORDS:
                    pairs_of = np.unique(np.concatenate((at * len(item_of) + query, passage[words] * len(item_of) + queries_of)))
                    at, query = pairs_of // len(item_of), pairs_of % len(item_of)
                    continue
                for word, q in zip(words.tolist(), queries_of.tolist()):
                    found = (1.0, cosine(passage[word], q), int(places[word]), int(places[word]) + length - 1)
                    key = int(rows_of[word]), int(item_of[q])
                    leaks[key] = max(leaks.get(key, found), found)
            for row, p, q in zip((np.searchsorted(first, at, side="right") - 1).tolist(), at.tolist(), query.tolist()):
                item = int(item_of[q])
                terms, reach = items.terms[item], len(items.terms[item])
                own, begin = places[cuts[row] : cuts[row + 1]], (p - first[row]) * PASSAGE
                low, high = np.searchsorted(own, (begin - reach, begin + 2 * PASSAGE + reach))
                near = term[cuts[row] + low : cuts[row] + high]
                shared = common_subsequence(terms, near) / reach
                answer = items.answers[item]
                if shared >= COPIED or shared >= REWORDED and common_subsequence(answer, near) >= COPIED * len(answer):
                    found = (shared, cosine(p, q), int(own[low]), int(own[high - 1]))
                    leaks[row, item] = max(leaks.get((row, item), found), found)
            docs, versions = batch.column("doc_id").to_pylist(), batch.column("version").to_pylist()
            rows = [(docs[r], items.ids[i], versions[r], cos, shared, a, b) for (r, i), (shared, cos, a, b) in leaks.items()]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in rows], pa.float64() if k in (3, 4) else pa.int64()) for k in range(7)], ["doc_id", "item_id", "version", "similarity", "shared", "first_word", "last_word"])

    return search


def text_version(text: Column) -> Column:
    """A number that tells apart the texts of rows with one doc_id."""
    return F.xxhash64(text.cast("string"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """List the benchmark items that documents hold.

    Takes `doc_id` and `text` of documents, and `item_id`, `text` and perhaps `answer` of items; other
    columns are ignored. Returns one row for each document and item found in it: `doc_id`, `item_id`,
    `version` (a hash of the text, which tells apart rows that repeat a doc_id), `similarity` (the
    latent cosine), `shared` (the part of the item's words that the document has in order) and the
    words `first_word` to `last_word` between which it stands. Case and punctuation don't count. Null
    and empty texts hold nothing. Items of fewer than LEAST_WORDS words are found only word for word.
    Repeated rows are found each, and of items with equal texts every one is reported.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "decontamination")
    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.col("text").cast("string")).alias("text"), text_version(F.col("text")).alias("version"))
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), F.lower(F.col("text").cast("string")).alias("text"), F.lower(F.coalesce(answer, F.lit(""))).alias("answer"))
    blocks = max(-(-items.count() // BLOCK_ITEMS), 1)
    found = []
    for block in range(blocks):
        known = _read_items(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow())
        if not known.terms:
            continue
        tokens = saved(texts.mapInArrow(_tokens(known.words), _TOKENS), folder)
        space = _latent_space(tokens, known, _weights(tokens, known))
        found.append(tokens.mapInArrow(_search(spark, space, known), _LEAKS))
    if not found:
        return spark.createDataFrame([], _LEAKS)
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.unionByName(more)
    return leaks


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, that hold no benchmark item; see `find_leaks`."""
    key = F.xxhash64(F.col("doc_id").cast("long"), text_version(F.col("text")))
    leaks = find_leaks(docs, benchmark).select(F.xxhash64("doc_id", "version").alias("leak")).distinct()
    leaks = bounded_broadcast(saved(leaks, scratch_dir(docs.sparkSession, "decontamination")))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(leaks, F.col("key") == F.col("leak"), "left_anti").select("row.*")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the `benchmark` table that the `documents` table holds."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
