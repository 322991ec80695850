"""Remove passages that an earlier document already holds, word by word.

A window is a run of WINDOW consecutive words. Comparing every window of a corpus would move one
record for each word, so the search starts from anchors: runs of ANCHOR words that begin at the
positions of a difference cover. Position p is in the cover when ``p % PERIOD`` is in COVER. For
any two positions, wherever equal windows start in their documents, the cover holds a common shift
below PERIOD that brings both to cover positions, so equal windows always share an aligned anchor.
Only windows around anchors that two documents share are then extended to WINDOW words and compared.

At both steps a task first settles what repeats among its own documents and sends each such run
once, so a passage that a third of all documents hold costs one record for each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.columns import materialize
from reportkit.llm.exchange import FLUSH_RECORDS, key_ranges, pack, unpack
from reportkit.llm.words import mix, read_words, run_hashes, text_chunks

WINDOW = 13
#: Every difference modulo 7 is a difference of two of these residues.
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_RECORDS = "part int, keys binary, docs binary, versions binary, positions binary, settled binary"
_FOUND = "doc_id long, found array<struct<version int, positions binary>>"
_FOUND_ARROW = pa.schema([("part", pa.int32()), ("docs", pa.binary()), ("versions", pa.binary()), ("positions", pa.binary())])


def _versions(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each text, which tells apart different texts that carry one doc_id."""
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words + place.astype(np.uint64)), dtype=np.uint64)))
    return (sums[first[1:]] - sums[first[:-1]]).astype(np.uint32).view(np.int32)


def _runs(*sorted_columns: np.ndarray) -> np.ndarray:
    """For each row of sorted columns the number of its run of equal rows."""
    new = np.zeros(len(sorted_columns[0]), dtype=bool)
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return np.cumsum(new)


def _shared(keys: np.ndarray, docs: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors: those whose run of words is in two documents; one of each run goes on."""
    run = _runs(keys[order])
    start = np.flatnonzero(np.diff(run, prepend=-1))
    end = np.append(start[1:], len(run)) - 1
    several = docs[order][start] != docs[order][end]
    repeated = several[run]
    sent = ~repeated
    sent[start] = True
    return repeated, sent


def _later(keys: np.ndarray, docs: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows: those that a document with a smaller id holds; the smallest id's go on."""
    run = _runs(keys[order])
    start = np.flatnonzero(np.diff(run, prepend=-1))
    repeated = docs[order] != docs[order][start][run]
    return repeated, ~repeated


def _send(buffer: list[tuple[np.ndarray, ...]], judge: Callable, key_type: type, ranges: int) -> Iterator[pa.RecordBatch]:
    """Settle what repeats within the buffer and pack the records, which stay in the order of documents."""
    keys, docs, versions, positions = (np.concatenate(x) for x in zip(*buffer))
    order = np.lexsort((docs, keys))
    repeated, sent = judge(keys, docs, order)
    keep = repeated | sent
    settled = np.zeros(len(keys), dtype=np.uint8)
    settled[order] = repeated.astype(np.uint8) + 2 * sent.astype(np.uint8)
    order = np.sort(order[keep])
    settled = settled[order]
    yield from pack(keys[order], {"keys": keys[order].astype(key_type), "docs": docs[order], "versions": versions[order], "positions": positions[order], "settled": settled}, ranges)


def _settle(judge: Callable, key_type: type, doc_ranges: int) -> Callable[[pa.Table], pa.Table]:
    """Settle the records of one range of keys, and pack the positions found by range of documents."""

    def settle(table: pa.Table) -> pa.Table:
        keys, docs = unpack(table["keys"], key_type), unpack(table["docs"], np.int64)
        versions, positions = unpack(table["versions"], np.int32), unpack(table["positions"], np.int32)
        settled = unpack(table["settled"], np.uint8)
        found = (settled & 1).astype(bool)
        open_ = np.flatnonzero(settled & 2)
        order = open_[np.lexsort((docs[open_], keys[open_]))]
        if len(order):
            found[order] |= judge(keys, docs, order)[0]
        order = np.flatnonzero(found)
        order = order[np.lexsort((positions[order], versions[order], docs[order]))]
        docs = docs[order]
        packed = list(pack(mix(docs.view(np.uint64)), {"docs": docs, "versions": versions[order], "positions": positions[order]}, doc_ranges))
        return pa.Table.from_batches(packed, _FOUND_ARROW)

    return settle


def _by_document(table: pa.Table) -> pa.Table:
    """Nest the positions found in one range of documents: a row for each document."""
    docs, versions, positions = unpack(table["docs"], np.int64), unpack(table["versions"], np.int32), unpack(table["positions"], np.int32)
    order = np.lexsort((positions, versions, docs))
    docs, versions, positions = docs[order], versions[order], np.ascontiguousarray(positions[order])
    text = np.flatnonzero(np.diff(_runs(docs, versions), prepend=-1))
    packed = pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer((np.append(text, len(docs)) * 4).astype(np.int32)), pa.py_buffer(positions)])
    first = np.flatnonzero(np.diff(_runs(docs[text]), prepend=-1))
    found = pa.StructArray.from_arrays([pa.array(versions[text]), packed], ["version", "positions"])
    return pa.table({"doc_id": docs[text][first], "found": pa.ListArray.from_arrays(pa.array(np.append(first, len(text)).astype(np.int32)), found)})


def _found(records: DataFrame, judge: Callable, key_type: type) -> DataFrame:
    """Per document, the positions found in every range of keys."""
    # Positions found take far less room than records, so they need fewer ranges.
    doc_ranges = -(-key_ranges(records.sparkSession) // 8)
    found = records.groupBy("part").applyInArrow(_settle(judge, key_type, doc_ranges), "part int, docs binary, versions binary, positions binary")
    return found.groupBy("part").applyInArrow(_by_document, _FOUND)


def _positions(found: list[dict] | None, version: int) -> np.ndarray:
    return np.frombuffer(b"".join(x["positions"] for x in found or () if x["version"] == version), dtype=np.int32)


def _anchor_records(ranges: int) -> Callable:
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, held = [], 0
        for chunk in text_chunks(batches):
            words = read_words(chunk.column("text"))
            doc = np.repeat(np.arange(chunk.num_rows), np.diff(words.first))
            place = np.arange(len(words.hashes)) - words.first[doc]
            starts = np.flatnonzero(_IN_COVER[place % PERIOD] & (place + ANCHOR <= np.diff(words.first)[doc]))
            if len(starts):
                keys = run_hashes(words.hashes, ANCHOR)[starts]
                ids = chunk.column("doc_id").to_numpy(zero_copy_only=False)
                buffer.append((keys, ids[doc[starts]], np.zeros(len(starts), np.int32), place[starts].astype(np.int32)))
                held += len(starts)
            if held >= FLUSH_RECORDS:
                yield from _send(buffer, _shared, np.uint32, ranges)
                buffer, held = [], 0
        if held:
            yield from _send(buffer, _shared, np.uint32, ranges)

    return records


def _window_records(ranges: int) -> Callable:
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, held = [], 0
        for chunk in text_chunks(batches):
            words = read_words(chunk.column("text"))
            versions = _versions(words.hashes, words.first)
            hashes = run_hashes(words.hashes, WINDOW)
            for i, (doc_id, found) in enumerate(zip(chunk.column("doc_id").to_pylist(), chunk.column("found").to_pylist())):
                first, last = words.first[i], words.first[i + 1] - WINDOW
                anchors = _positions(found, 0)
                near = np.zeros(max(last - first + 1, 0), dtype=bool)
                for shift in range(PERIOD):
                    at = anchors - shift
                    near[at[(at >= 0) & (at < len(near))]] = True
                starts = np.flatnonzero(near)
                if len(starts):
                    buffer.append((hashes[first + starts], np.full(len(starts), doc_id), np.full(len(starts), versions[i]), starts.astype(np.int32)))
                    held += len(starts)
            if held >= FLUSH_RECORDS:
                yield from _send(buffer, _later, np.uint64, ranges)
                buffer, held = [], 0
        if held:
            yield from _send(buffer, _later, np.uint64, ranges)

    return records


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = read_words(chunk.column("text"))
        versions = _versions(words.hashes, words.first)
        counts, removed, kept = np.diff(words.first), [], []
        for i, found in enumerate(chunk.column("found").to_pylist()):
            first, n = words.first[i], counts[i]
            change = np.zeros(n + 1, dtype=np.int64)
            starts = np.unique(_positions(found, versions[i]))
            np.add.at(change, starts, 1)
            np.add.at(change, starts + WINDOW, -1)
            stays = first + np.flatnonzero(np.cumsum(change[:n]) == 0)
            removed.append(n - len(stays))
            kept.append(_joined(words.data, words.starts[stays], words.ends[stays]))
        yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    """Words joined by one space each."""
    if not len(starts):
        return ""
    lengths = ends - starts + 1
    at = np.cumsum(lengths)
    index = np.arange(at[-1]) - np.repeat(at - lengths - starts, lengths)
    out = data[np.minimum(index, len(data) - 1)]
    out[at - 1] = 0x20
    return out[:-1].tobytes().decode()


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Drop every word that a window covers which also starts in a document with a smaller doc_id.

    Takes `doc_id` and `text`; other columns are ignored. Returns one row per input row: `doc_id`,
    `n_words`, `n_removed` and `kept_text`, the kept words joined by one space. Windows are judged
    on the input, not on what is left of it. A null text has no words. Rows that repeat a doc_id
    are judged each by its own text and never against each other. A row without doc_id keeps all
    of its words and removes none elsewhere. Words and windows are compared by 64-bit hashes.
    """
    ranges = key_ranges(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Behind a generator the rows look the same to both joins below, so Spark moves the texts once.
    known = materialize(texts, doc_id=F.col("doc_id"), text=F.col("text")).where("doc_id IS NOT NULL")
    # Anchors only say where to look, so 32 bits of their hash do, whatever else has the same ones.
    anchors = _found(known.mapInArrow(_anchor_records(ranges), _RECORDS), _shared, np.uint32)
    windows = _found(known.join(anchors, "doc_id").mapInArrow(_window_records(ranges), _RECORDS), _later, np.uint64)
    judged = known.join(windows, "doc_id", "left").unionByName(texts.where("doc_id IS NULL").withColumn("found", F.lit(None).cast(windows.schema["found"].dataType)))
    return judged.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the `documents` table: counts of words, and a digest of what is kept."""
    cut = remove_repeated_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
