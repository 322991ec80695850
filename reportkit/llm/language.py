"""Tell the language of texts with one Bloom filter for all languages.

The filter is bit-sliced: a slot holds a bit for each language, so the slots of an n-gram, ANDed
together, give all languages that the n-gram is typical of. The n-grams of a text are counted for
each language, less those that the filter is expected to report by mistake, and most counts win.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.words import mix, read_bytes, text_chunks

#: Lengths of the n-grams, in bytes of UTF-8; digits, marks and white space count as one space.
GRAMS = (3, 5)
#: Slots of the filter and slots for each n-gram.
SLOTS, HASHES = 1 << 22, 3
WORD_BITS = 64
#: An n-gram is typical of a language when it is at least this often there, against the language
#: where it is most frequent, and when the learned texts hold it so many times.
TYPICAL, LEAST_COUNT = 0.35, 3
#: About so many labelled documents are learned from, shared out among the languages; a filter on a
#: hash of doc_id picks them.
LEARNED_DOCUMENTS = 20_000
UNKNOWN = "und"
#: A text with a smaller share of typical n-grams is in no learned language.
LEAST_SCORE = 0.2

_LETTERS = np.full(256, 0x20, dtype=np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


class LanguageFilter(NamedTuple):
    """Languages, the most frequent one first; a slot has one bit for each, in as many rows as its words need."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_rates: np.ndarray


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of some texts as numbers, each with the row of its text, in the order of rows."""
    offsets, data = read_bytes(texts)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    letters = _LETTERS[data]
    keep = letters != 0x20
    keep[1:] |= keep[:-1] & (rows[1:] == rows[:-1])  # one space after each word
    letters, rows = letters[keep].astype(np.uint64), rows[keep]
    grams, owners = [], []
    for n in GRAMS:
        size = max(len(letters) - n + 1, 0)
        gram = np.zeros(size, dtype=np.uint64)
        for k in range(n):
            gram = gram << np.uint64(8) | letters[k : k + size]
        inside = rows[:size] == rows[n - 1 : n - 1 + size]
        grams.append(gram[inside])
        owners.append(rows[:size][inside])
    return np.concatenate(grams), np.concatenate(owners)


def _places(grams: np.ndarray) -> Iterator[np.ndarray]:
    hashed = mix(grams)
    step = hashed >> np.uint64(42) | np.uint64(1)
    for k in range(HASHES):
        yield (hashed + np.uint64(k) * step) & np.uint64(SLOTS - 1)


def _shares(sizes: dict[str, int], documents: int) -> dict[str, int]:
    """How many documents of each language to learn from: equal shares, and all of a language that has fewer."""
    shares, left = {}, documents
    for i, x in enumerate(sorted(sizes, key=lambda x: sizes[x])):
        shares[x] = min(sizes[x], max(left // (len(sizes) - i), 1))
        left -= shares[x]
    return shares


def learn_languages(labelled: DataFrame, documents: int = LEARNED_DOCUMENTS) -> LanguageFilter:
    """Learn a filter from rows of `doc_id`, `text` and `lang`; rows without text or lang don't count.

    About `documents` rows are used, all if there are fewer. Each language has an equal share of them,
    so a rare one is learned from all its rows. Each 64 languages take another word in every slot.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(F.col("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    measured = lambda rows: rows.groupBy("lang").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size")).collect()
    groups = measured(labelled)
    sizes = {r["lang"]: r["n"] for r in groups}
    languages = tuple(sorted(sizes, key=lambda x: (-sizes[x], x)))
    if sum(sizes.values()) > documents:
        limits = {x: (share << 40) // sizes[x] for x, share in _shares(sizes, documents).items()}
        limit = F.element_at(F.create_map(*[F.lit(v) for pair in limits.items() for v in pair]), F.col("lang"))
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < limit)
        groups = measured(labelled)
    lengths = {r["lang"]: r["size"] for r in groups}
    number = {x: i for i, x in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            grams, rows = _grams(chunk.column("text"))
            of = np.array([number[x] for x in chunk.column("lang").to_pylist()], dtype=np.int64)[rows]
            for i in np.unique(of):
                values, counts = np.unique(grams[of == i], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), i)), pa.array(values.view(np.int64)), pa.array(counts)], ["language", "gram", "n"])

    counts = labelled.mapInArrow(count, "language long, gram long, n long").groupBy("gram", "language").agg(F.sum("n").alias("n"))
    length = F.element_at(F.array(*[F.lit(float(lengths.get(x) or 1)) for x in languages] or [F.lit(1.0)]), F.col("language").cast("int") + 1)
    rates = counts.withColumn("rate", F.col("n") / length)
    rates = rates.groupBy("gram").agg(F.sum("n").alias("n"), F.max("rate").alias("most"), F.collect_list(F.struct("language", "rate")).alias("rates")).where(F.col("n") >= LEAST_COUNT)
    words = range(-(-len(languages) // WORD_BITS) or 1)

    def mask(word: int) -> Column:
        """The bits of the languages that an n-gram is typical of, as far as they are in this word."""
        own = lambda x: (x["rate"] >= TYPICAL * F.col("most")) & (F.floor(x["language"] / WORD_BITS) == word)
        bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("long"), (x["language"] % WORD_BITS).cast("int"))
        return F.aggregate("rates", F.lit(0).cast("long"), lambda bits, x: F.when(own(x), bits.bitwiseOR(bit(x))).otherwise(bits))

    learned = rates.select("gram", *[mask(word).alias(f"mask{word}") for word in words]).toArrow()
    slots = np.zeros((len(words), SLOTS), dtype=np.uint64)
    for place in _places(learned["gram"].to_numpy().view(np.uint64)):
        for word in words:
            np.bitwise_or.at(slots[word], place, learned[f"mask{word}"].to_numpy().view(np.uint64))
    filled = np.array([np.count_nonzero(slots[i // WORD_BITS] >> np.uint64(i % WORD_BITS) & np.uint64(1)) / SLOTS for i in range(len(languages))])
    return LanguageFilter(languages, slots.astype(np.min_scalar_type((1 << min(len(languages), WORD_BITS)) - 1)), filled**HASHES)


def _predict(known: LanguageFilter, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    grams, rows = _grams(texts)
    masks = np.full((len(known.slots), len(grams)), -1, dtype=np.int64).astype(known.slots.dtype)
    for place in _places(grams):
        for word, slots in enumerate(known.slots):
            masks[word] &= slots[place]
    total = np.bincount(rows, minlength=len(texts))
    votes = np.zeros((len(texts), max(len(known.languages), 1)))
    for i, rate in enumerate(known.false_rates):
        found = np.bincount(rows, weights=(masks[i // WORD_BITS] >> masks.dtype.type(i % WORD_BITS)) & masks.dtype.type(1), minlength=len(texts))
        votes[:, i] = np.maximum(found - rate * total, 0) / (1 - rate)
    best = votes.argmax(axis=1)
    score = np.minimum(votes[np.arange(len(texts)), best] / np.maximum(total, 1), 1.0)
    names = []
    for i, text in enumerate(texts.to_pylist()):
        letters = bool(text) and known.languages and any(map(str.isalpha, text))
        names.append(known.languages[best[i]] if letters else UNKNOWN)
        score[i] *= bool(letters)
    return names, score


def identify_languages(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """Add `lang_pred` and `score` to `docs`, replacing columns of these names.

    `score` is the share of the text's n-grams that are typical of the language, from 0 to 1. A null
    text, and one without any letter, is `und` with score 0; so is every text where nothing was
    learned. Of languages with equal counts the one most frequent in the learned texts wins.
    """
    held = docs.sparkSession.sparkContext.broadcast(known)
    schema = "lang_pred string, score double"

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            names, scores = [], []
            for chunk in text_chunks(iter([pa.RecordBatch.from_arrays([batch], ["text"])])):
                name, score = _predict(held.value, chunk.column("text"))
                names += name
                scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang_pred", "score"])

    judge = F.arrow_udf(predict, schema)
    found = docs.select(F.struct("*").alias("row"), judge(F.col("text").cast("string")).alias("found"))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return found.select(*others, "found.lang_pred", "found.score")


def drop_unreadable(docs: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of `docs`, with all their columns, that are in one of the languages of their column `lang`.

    The languages are learned from the labelled rows themselves. Texts without letters go, and texts
    whose n-grams are typical of no learned language. If no row has a language, all texts with letters stay.
    """
    known = learn_languages(docs)
    found = identify_languages(docs.select(F.struct("*").alias("row"), "text"), known)
    stays = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least) if known.languages else F.col("text").rlike(r"\p{L}")
    return found.where(stays).select("row.*")


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of doc_id: never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of the `documents` table, learned from the two thirds not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), known).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
