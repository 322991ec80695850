"""Encode texts with a merge-type SentencePiece vocabulary, and decode them again.

The merges of byte-pair encoding are not replayed. A sequence of pieces is the one that the merges
give exactly when every piece and every two neighbours survive re-merging. So an Aho-Corasick
automaton proposes the longest pieces, neighbours are checked (a result that is kept for the next
time), and a conflict backtracks to shorter pieces, with a bitfield of positions from which the rest
of the word can't be encoded. Merges never cross from a word into the white space after it when no
piece holds such a step, so texts are encoded word by word and frequent words only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.words import text_chunks

SPACE = "▁"
#: Words and pairs of pieces whose result a Python worker keeps. Of the words, those seen since the
#: last time that half as many were new stay.
KEPT_WORDS, KEPT_PAIRS = 600_000, 1_000_000


class Vocabulary(NamedTuple):
    """Pieces by id with their merge scores; `byte_ids` has the id of each byte's own piece."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    mergeable: tuple[bool, ...]
    byte_ids: tuple[int, ...]


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a model of type BPE with byte fallback and without text normalisation."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    normal, kinds = model.normalizer_spec, model.SentencePiece
    if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback:
        raise ValueError(f"{model_file}: only BPE models with byte fallback are supported")
    if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix or not normal.escape_whitespaces:
        raise ValueError(f"{model_file}: only the identity normaliser with a leading space is supported")
    if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces):
        raise ValueError(f"{model_file}: user-defined and unused pieces are not supported")
    byte_ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
    return Vocabulary(
        tuple(p.piece for p in model.pieces),
        tuple(p.score for p in model.pieces),
        tuple(p.type == kinds.NORMAL for p in model.pieces),
        tuple(byte_ids[f"<0x{b:02X}>"] for b in range(256)),
    )


class PieceTokenizer:
    """Encodes and decodes single texts; keeps what it learned about words and pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self.pieces, self.byte_ids = vocabulary.pieces, vocabulary.byte_ids
        self.ids = {p: i for i, (p, ok) in enumerate(zip(vocabulary.pieces, vocabulary.mergeable)) if ok}
        self.scores = vocabulary.scores
        self.longest = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.survives(piece, (piece,)):
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        crossing = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        strange = "".join(c for c in "\t\n\r" if not any(c in p for p in self.ids))
        word = f"{SPACE}*[^{SPACE}{strange}]+" if not crossing else f"[^{strange}]+"
        self.split = re.compile(f"{word}|{SPACE}+" + (f"|[{strange}]" if strange else "")).findall
        self.byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, tuple[int, str, str]] = {}
        self.older: dict[str, tuple[int, str, str]] = {}

    def merged(self, text: str) -> list[str]:
        """Replay the merges on a text: best score first, then leftmost."""
        parts, n = list(text), len(text)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            """Put the part at i and the one after it in line, if they make a piece."""
            if i >= 0 and after[i] < n:
                piece = self.ids.get(joined := parts[i] + parts[after[i]])
                if piece is not None:
                    heappush(waiting, (-self.scores[piece], i, joined))

        for i in range(n):
            offer(i)
        while waiting:
            _, i, joined = heappop(waiting)
            # A part that has been merged since is empty or longer, so its old entries don't fit.
            if parts[i] and (j := after[i]) < n and parts[i] + parts[j] == joined:
                parts[i], parts[j], after[i] = joined, "", after[j]
                if after[i] < n:
                    before[after[i]] = i
                offer(before[i])
                offer(i)
        return [part for part in parts if part]

    def survives(self, text: str, parts: tuple[str, ...]) -> bool:
        return tuple(self.merged(text)) == parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether two neighbouring pieces come out of merging their joined text."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            a, b = self.pieces[left], self.pieces[right]
            known = self.pairs[left, right] = self.survives(a + b, (a, b))
        return known

    def _word_ids(self, word: str) -> tuple[int, ...]:
        if len(word.lstrip(SPACE)) < len(word) - 1:
            # Runs of spaces merge at equal scores, where the order depends on the whole run.
            return tuple(i for p in self.merged(word) for i in self._piece_ids(p))
        ids, at = [], 0
        for end, (piece, length) in self.automaton.iter_long(word):
            if end + 1 - length != at or ids and not self.compatible(ids[-1], piece):
                break
            ids.append(piece)
            at = end + 1
        return tuple(ids) if at == len(word) else self._backtrack(word)

    def _backtrack(self, word: str) -> tuple[int, ...]:
        """Encode a word whose longest pieces don't go together."""
        starts: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, (piece, length) in self.automaton.iter(word):
            starts[end + 1 - length].append((piece, length))  # of one start, shorter pieces come first
        ids: list[int] = []
        begins, tried = [], []
        failed = bytearray(len(word) + 1)
        at, choice = 0, len(starts[0])
        while at < len(word):
            if not starts[at]:
                # No piece begins with this character: its bytes stand for it, and nothing merges with them.
                if not failed[at + 1]:
                    ids.append(-1 - at)
                    begins.append(at)
                    tried.append(0)
                    at += 1
                    choice = len(starts[at]) if at < len(word) else 0
                    continue
                choice = 0
            while choice:
                choice -= 1
                piece, length = starts[at][choice]
                if not failed[at + length] and (not ids or ids[-1] < 0 or self.compatible(ids[-1], piece)):
                    ids.append(piece)
                    begins.append(at)
                    tried.append(choice)
                    at += length
                    choice = len(starts[at]) if at < len(word) else 0
                    break
            else:
                failed[at] = 1
                ids.pop()
                at, choice = begins.pop(), tried.pop()
        return tuple(j for i in ids for j in ((i,) if i >= 0 else self._piece_ids(word[-1 - i])))

    def _piece_ids(self, piece: str) -> tuple[int, ...]:
        known = self.ids.get(piece)
        return (known,) if known is not None else tuple(self.byte_ids[b] for b in piece.encode())

    def _word(self, word: str) -> tuple[int, str, str]:
        if len(self.words) >= KEPT_WORDS // 2:
            self.older = dict(self.words)
            self.words.clear()
        found = self.older.get(word)
        if found is None:
            ids = self._word_ids(word)
            found = (len(ids), ",".join(map(str, ids)), self._joined(ids))
        self.words[word] = found
        return found

    def round_trip(self, text: str) -> tuple[int, str, str]:
        """The number of ids of a text, the ids as decimals joined by commas, and their text."""
        if not text:
            return 0, "", ""
        known, keep = self.words.get, self._word
        words = [known(word) or keep(word) for word in self.split(SPACE + text.replace(" ", SPACE))]
        return sum([w[0] for w in words]), ",".join([w[1] for w in words]), "".join([w[2] for w in words])[1:]

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without begin or end marks."""
        joined = self.round_trip(text)[1]
        return [int(x) for x in joined.split(",")] if joined else []

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids; bytes that are no UTF-8 become U+FFFD."""
        text = self._joined(ids)
        return text[1:] if ids and self.pieces[ids[0]].startswith(SPACE) else text

    def _joined(self, ids: Sequence[int]) -> str:
        out = bytearray()
        for i in ids:
            byte = self.byte_of.get(i)
            if byte is None:
                out += self.pieces[i].replace(SPACE, " ").encode()
            else:
                out.append(byte)
        return out.decode(errors="replace")


@lru_cache(maxsize=1)
def _worker_tokenizer(vocabulary: Vocabulary) -> PieceTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return PieceTokenizer(vocabulary)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add each document's `n_tokens`, `ids` (decimals joined by commas) and `decoded` text.

    Takes `doc_id` and `text` and returns one row per input row with `doc_id` and these columns;
    other columns are ignored. A null text counts as empty and has no ids. The model file is read
    where the job is planned, so the executors need no copy of it.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(vocabulary.value)
        for chunk in text_chunks(batches):
            counts, joined, decoded = [], [], []
            for text in chunk.column("text").to_pylist():
                count, ids, back = tokenizer.round_trip(text or "")
                counts.append(count)
                joined.append(ids)
                decoded.append(back)
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(counts, pa.int64()), pa.array(joined, pa.string()), pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids string, decoded string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the `documents` table, with digests of the ids and of the decoded texts.

    The vocabulary is `piece_bpe_32k.model` in the folder that TOKENIZER_DIR names.
    """
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
