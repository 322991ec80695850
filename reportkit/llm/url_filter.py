"""Judge URLs by wildcard rules, all rules at once.

The rules are packed into the bits of one Shift-And automaton of several 64-bit words: a bit says
that a rule matches so far up to one of its characters. One step moves every rule ahead by one
character of the URL, and numpy takes the step for a whole batch of URLs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: URLs simulated together.
BATCH = 4096


class Rule(NamedTuple):
    """A verdict for every host that is `host` or below it, where the path starts with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
#: What parts the words of a host name, besides dots.
PARTS = str.maketrans("-_:", "...")
#: Words of a host name that mark a site as not worth reading where no rule fits.
UNWANTED_HOSTS = ("casino", "gambling", "malware", "phishing", "pills", "porn", "spam", "viagra")


class Automaton:
    """Globs over a whole string: ``*`` stands for any characters but ``/``, ``**`` for any at all."""

    def __init__(self, globs: list[str]):
        states = []  # (byte or None for a start, loops on these: 0 none, 1 all but "/", 2 all)
        self.last = []
        for glob in globs:
            states.append([None, 0])
            parts = glob.encode()
            i = 0
            while i < len(parts):
                if parts[i] == 0x2A:
                    wide = parts[i : i + 2] == b"**"
                    states[-1][1] = max(states[-1][1], 1 + wide)
                    i += 1 + wide
                else:
                    states.append([parts[i], 0])
                    i += 1
            self.last.append(len(states) - 1)
        self.words = max(-(-len(states) // 64), 1)
        self.moves = np.zeros((256, self.words), dtype=np.uint64)
        self.loops = np.zeros((256, self.words), dtype=np.uint64)
        self.start = np.zeros(self.words, dtype=np.uint64)
        for i, (byte, loop) in enumerate(states):
            word, bit = i // 64, np.uint64(1 << (i % 64))
            if byte is None:
                self.start[word] |= bit
            else:
                self.moves[byte, word] |= bit
            if loop:
                self.loops[:, word] |= bit
            if loop == 1:
                self.loops[0x2F, word] &= ~bit

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text: which globs match it."""
        lengths = np.array([len(x) for x in texts], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        begin = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(texts), 1))
        running = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        for step, n in enumerate(running):
            now, char = state[:n], data[begin[:n] + step]
            ahead = now << np.uint64(1)
            ahead[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (ahead & self.moves[char]) | (now & self.loops[char])
        last = np.array(self.last, dtype=np.int64)
        found = np.empty((len(texts), len(last)), dtype=bool)
        found[order] = (state[:, last // 64] >> (last % 64).astype(np.uint64)) & np.uint64(1) != 0
        return found


def _judge(rules: tuple[Rule, ...], unwanted: tuple[str, ...]):
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.name))
    globs = [g for r in ranked for g in (f"{r.host}{r.path}**", f"*.{r.host}{r.path}**")]
    names = np.array([*(r.name for r in ranked), None], dtype=object)
    verdicts = np.array([*(r.verdict for r in ranked), ""], dtype=object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, words = Automaton(globs), Automaton([f"*.{w}.*" for w in unwanted])
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                found = automaton.matches([(h + p).encode() for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())])
                fits = found.reshape(len(found), len(ranked), 2).any(axis=2)
                best = np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked)) if ranked else np.zeros(len(found), dtype=np.int64)
                parted = [f".{host.translate(PARTS)}.".encode() for host in batch.column("host").to_pylist()]
                own = np.where(words.matches(parted).any(axis=1), "block", "allow")
                verdict = np.where(best < len(ranked), verdicts[best], own)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best], pa.string()), pa.array(verdict, pa.string())], [*batch.schema.names, "rule", "verdict"])

    return judge


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES, unwanted: tuple[str, ...] = UNWANTED_HOSTS) -> DataFrame:
    """Give every page's URL a verdict.

    Takes `page_id` and `url`; other columns are ignored. Returns one row per input row: `page_id`,
    `host` (lower case), `path`, `rule` (the longest rule that fits, else null) and `verdict`. Of
    rules of equal length the first by name wins. Where no rule fits, a host is blocked when one of
    the words between its dots and hyphens is unwanted, and every other URL is allowed. A null URL, or
    one without ``://``, has an empty host and path. Rules hold plain text, in which ``*`` is a wildcard.
    """
    upper, part = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), F.translate(F.regexp_extract(url, part, 1), upper, upper.lower()).alias("host"), F.regexp_extract(url, part, 2).alias("path"))
    return parts.mapInArrow(_judge(tuple(rules), tuple(unwanted)), "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of the `pages` table by the site rules."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"))
