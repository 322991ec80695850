"""Find licence texts and notices in documents, in DataFrame operations alone.

A passage and a licence template are compared by the Dice coefficient of their sets of word
bigrams: twice the shared bigrams over the sum of both sizes. A coefficient of at least `t` needs
sizes within a factor of ``(2 - t) / t`` of each other, so a passage meets only the templates whose
size allows a match, by a join on its own number of words.

A licence can also stand inside a longer line, or run over several blocks. So windows of a template's
size are laid over the whole text wherever it has one of the template's anchors: so many of its
bigrams, the ones of the longest words, that a match can't lack them all.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.columns import materialize
from reportkit.llm.license_texts import LICENSE_NOTICES, LICENSE_TEXTS

#: The least Dice coefficient of a match.
SIMILARITY = 0.8


def license_templates() -> list[tuple[str, str]]:
    """Licence names with template texts: notices, whole licences, and their paragraphs."""
    texts = [(name, part) for name, text in LICENSE_TEXTS.items() for part in dict.fromkeys([text, *text.split("\n\n")])]
    return texts + [(name, notice) for name, notices in LICENSE_NOTICES.items() for notice in notices]


def _normalised(text: Column) -> Column:
    """Lower case, with one space for whatever is no letter, digit or line end."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _words(passage: Column) -> Column:
    joined = F.when(F.contains(passage, F.lit("\n")), F.regexp_replace(passage, r"[ \n]+", " ")).otherwise(passage)
    return F.split(F.trim(joined), " ")


def _bigrams(words: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words."""
    following = F.slice(words, 2, F.size(words))
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(following)), following, lambda a, b: F.xxhash64(a, b)))


def _pairs(words: Column) -> Column:
    """Hashes of all pairs of neighbouring words, in order."""
    following = F.slice(words, 2, F.size(words))
    return F.zip_with(F.slice(words, 1, F.size(following)), following, lambda a, b: F.xxhash64(a, b))


def _constants(spark: SparkSession, templates: list[tuple[str, str]], similarity: float) -> tuple[Column, Column, Column, Column]:
    """The licences of each template text, its bigrams, the anchors with template and place, and the anchors' hashes, as constants."""
    texts = spark.createDataFrame([(text,) for text in dict.fromkeys(text for _, text in templates)], "text string")
    rows = texts.select("text", _words(_normalised(F.col("text"))).alias("words")).where("size(words) > 1").select("text", "words", _pairs(F.col("words")).alias("pairs")).collect()
    anchors = []
    for t, row in enumerate(rows, start=1):
        places = {pair: i for i, pair in reversed(list(enumerate(row["pairs"])))}
        least = math.ceil(similarity / (2 - similarity) * len(places) - 1e-9)
        longest = sorted(places, key=lambda x: -len(row["words"][places[x]] + row["words"][places[x] + 1]))
        anchors += [{"pair": x, "t": t, "place": places[x]} for x in longest[: len(places) - least + 1]]
    constant = lambda value, schema: F.from_json(F.lit(json.dumps(value)), schema)
    return (
        constant([[name for name, text in templates if text == r["text"]] for r in rows], "array<array<string>>"),
        constant([r["pairs"] for r in rows], "array<array<bigint>>"),
        constant(anchors, "array<struct<pair: bigint, t: int, place: int>>"),
        constant(sorted({a["pair"] for a in anchors}), "array<bigint>"),
    )


def _dice(a: Column, b: Column) -> Column:
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)))


def _with_windows(texts: DataFrame, templates: list[tuple[str, str]], similarity: float) -> DataFrame:
    """Add `windows`, where the text holds a template that no line or block there is like, and `held`, its licences."""
    names, bigrams, anchors, hashes = _constants(texts.sparkSession, templates, similarity)
    col = F.col
    split = lambda pattern: F.transform(F.split("text", pattern), lambda x: F.filter(_words(x), lambda w: w != ""))
    unit_of = lambda units: F.flatten(F.transform(units, lambda x, i: F.array_repeat(i, F.size(x))))
    some = lambda value: F.when(F.size("found") > 0, value)
    rows = materialize(texts, words=_words(col("text")))
    rows = materialize(rows, pairs=_pairs(col("words")))
    rows = materialize(rows, found=F.array_intersect("pairs", hashes))
    hits = F.filter(F.transform("pairs", lambda x, i: F.struct(x.alias("pair"), i.alias("at"))), lambda x: F.array_contains("found", x["pair"]))
    place = lambda hit: F.transform(F.filter(anchors, lambda a: a["pair"] == hit["pair"]), lambda a: F.struct(a["t"].alias("t"), F.greatest(hit["at"] - a["place"], F.lit(0)).alias("start")))
    rows = materialize(rows, places=some(F.array_distinct(F.flatten(F.transform(hits, place)))), lines=some(split("\n")), blocks=some(split(r"\n ?\n")))
    rows = materialize(rows, line_of=some(unit_of(col("lines"))), block_of=some(unit_of(col("blocks"))))
    size = lambda x: F.size(F.get(bigrams, x["t"] - 1))
    held = lambda x: F.slice("pairs", x["start"] + 1, size(x))
    scored = F.transform("places", lambda x: F.struct((-F.size(F.array_intersect(held(x), F.get(bigrams, x["t"] - 1)))).alias("shared"), x["start"].alias("start"), F.least(x["start"] + size(x) + 1, F.size("words")).alias("end"), x["t"].alias("t"), _dice(held(x), F.get(bigrams, x["t"] - 1)).alias("dice")))
    rows = materialize(rows, scored=F.array_sort(F.filter(scored, lambda x: x["dice"] >= similarity)))

    def reported(x: Column, units: str, unit_of: str) -> Column:
        first, last = F.get(col(unit_of), x["start"]), F.get(col(unit_of), x["end"] - 1)
        return F.exists(F.slice(units, first + 1, last - first + 1), lambda u: (F.size(u) > 1) & (_dice(_pairs(u), F.get(bigrams, x["t"] - 1)) >= similarity))

    # Of overlapping windows the one that shares most with its template stays.
    apart = lambda kept, x: F.when(F.exists(kept, lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])), kept).otherwise(F.concat(kept, F.array(x)))
    rows = materialize(rows, best=F.aggregate("scored", F.slice("scored", 1, 0), apart))
    new = F.filter("best", lambda x: ~reported(x, "lines", "line_of") & ~reported(x, "blocks", "block_of"))
    passage = lambda x: F.struct(F.lit("window").alias("unit"), x["start"].alias("position"), F.array_join(F.slice("words", x["start"] + 1, x["end"] - x["start"]), " ").alias("passage"))
    windows = F.coalesce(F.transform(new, passage), F.array().cast("array<struct<unit: string, position: int, passage: string>>"))
    held_names = F.coalesce(F.flatten(F.transform("best", lambda x: F.get(names, x["t"] - 1))), F.array().cast("array<string>"))
    return materialize(rows, windows=windows, held=held_names).select(*texts.columns, "windows", "held")


def _by_size(spark: SparkSession, templates: list[tuple[str, str]], similarity: float) -> DataFrame:
    """For each number of words, the templates that a passage of this size can match."""
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("template")) for name, text in templates])
    known = spark.range(1, numPartitions=1).select(F.explode(rows).alias("t")).select("t.license", _words(_normalised(F.col("t.template"))).alias("words")).where("size(words) > 1")
    size, reach = F.size("words") - 1, (2 - similarity) / similarity
    sizes = F.sequence(F.greatest(F.ceil(size / reach - 1e-9), F.lit(1)).cast("int") + 1, F.floor(size * reach + 1e-9).cast("int") + 1)
    return known.select(F.explode(sizes).alias("n_words"), F.struct("license", _bigrams(F.col("words")).alias("bigrams")).alias("template")).groupBy("n_words").agg(F.collect_list("template").alias("templates"), F.array_distinct(F.flatten(F.collect_list("template.bigrams"))).alias("known"))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """List the passages of documents that match a licence template.

    Takes `doc_id` and `text`; other columns are ignored. Passages are the lines of a text, for
    wrapped texts its blocks of several lines between blank lines, and windows: runs of words inside
    longer lines or across blocks, where no line or block matches by itself. Returns one row for each
    passage that matches: `doc_id`, `unit` (line, block or window), `position` (from 0, among the
    units of its kind; of a window, its first word), `license` (the best match; of equal ones one
    that the text holds a longer part of, then the first by name), `similarity` and the normalised
    `passage`. Null and empty texts match nothing. Repeated rows give repeated matches.
    """
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity {similarity} is not above 0 and at most 1")
    templates = license_templates() if templates is None else templates
    if not templates:
        raise ValueError("no licence templates")
    known = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = _with_windows(materialize(known, text=_normalised(F.col("text"))), templates, similarity)
    units = lambda kind, parts: F.transform(parts, lambda x, i: F.struct(F.lit(kind).alias("unit"), i.alias("position"), x.alias("passage")))
    blocks = F.filter(units("block", F.split("text", r"\n ?\n")), lambda x: F.contains(x["passage"], F.lit("\n")))
    passages = texts.select("doc_id", "held", F.explode(F.concat(units("line", F.split("text", "\n")), blocks, "windows")).alias("x")).select("doc_id", "held", "x.*")
    passages = materialize(passages, words=_words(F.col("passage"))).withColumn("n_words", F.size("words"))
    # The templates are a fixed list of texts, so the broadcast side doesn't grow with the data.
    near = passages.join(F.broadcast(_by_size(docs.sparkSession, templates, similarity)), "n_words")
    near = materialize(near, bigrams=_bigrams(F.col("words"))).where(F.arrays_overlap("bigrams", "known"))
    dice = lambda t: 2 * F.size(F.array_intersect(F.col("bigrams"), t["bigrams"])) / (F.size("bigrams") + F.size(t["bigrams"]))
    elsewhere = lambda t: ~F.array_contains("held", t["license"])
    scored = F.array_min(F.transform("templates", lambda t: F.struct((-dice(t)).alias("distance"), elsewhere(t).alias("elsewhere"), t["license"].alias("license"))))
    best = materialize(near, best=scored).where(F.col("best.distance") <= -similarity)
    return best.select("doc_id", "unit", "position", "best.license", (-F.col("best.distance")).alias("similarity"), "passage")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in the `documents` table."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
