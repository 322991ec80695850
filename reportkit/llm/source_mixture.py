"""Mix the documents of many sources to target weights, in whole documents.

A document's expected number of copies is its source's target over its source's size, or more or less
where documents are preferred to others. The whole part of that number is certain. The rest is the
probability of one more copy, drawn by Pareto order sampling: every document gets a random number, its
odds are divided by the odds of being included, and the smallest quotients are taken, as many as
the probabilities add up to. So the sample has a fixed size though its probabilities differ.

Samples are drawn by classes of similar size, the longest documents first. What a class takes too much
or too little by rounding to whole documents goes to the next one, so only short texts are left to err.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.components import saved
from reportkit.operators.joins import bounded_broadcast
from reportkit.operators.ordering import with_position
from reportkit.session import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Size classes for each doubling of a document's length.
CLASSES = 8
#: Documents whose exact order is looked at where a class is cut.
CUT_ROWS = 1000


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Share the words of all sources by weight, none beyond `most` times its own size.

    Takes a row for each `source` with its `source_size`. Weights go to the sources in the order of their
    names, null last, and start again when they run out. What a source can't take goes to the others
    by weight, until nothing is left over. Adds `place`, the source's number in that order, and `target`.
    """
    placed = with_position(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    weighted = saved(placed.select("source", "source_size", "place", weight.alias("weight")), scratch_dir(sources.sparkSession, "mixture"))
    limit = F.col("source_size") * float(most)
    level, full = 0.0, -1
    while True:
        held = F.lit(full >= 0) & (F.col("weight") * level > limit)
        found = weighted.agg(F.sum("source_size"), F.sum(F.when(held, limit)), F.sum(F.when(~held, F.col("weight"))), F.count(F.when(held, 1))).first()
        if not found[0] or found[3] == full:
            break
        level, full = (found[0] - (found[1] or 0.0)) / found[2], found[3]
    return weighted.select("source", "source_size", "place", F.least(F.col("weight") * level, limit).alias("target"))


def _odds(p: Column) -> Column:
    return p / (1 - p)


def _chosen(strata: DataFrame) -> DataFrame:
    """How many documents each size class gives, from the longest texts to the shortest."""
    classes = F.sort_array(F.collect_list(F.struct("size_class", "n", "words", "expected")), asc=False)

    def choose(state: Column, x: Column) -> Column:
        wanted, mean = state["left"] + x["words"], x["words"] / x["expected"]
        n = F.greatest(F.lit(0), F.least(x["n"], F.round(wanted / mean).cast("long")))
        given = F.array(F.struct(x["size_class"].alias("size_class"), n.alias("chosen"), x["n"].alias("n")))
        return F.struct((wanted - n * mean).alias("left"), F.concat(state["given"], given).alias("given"))

    start = F.struct(F.lit(0.0).alias("left"), F.array().cast("array<struct<size_class:int,chosen:bigint,n:bigint>>").alias("given"))
    folded = strata.groupBy("place").agg(classes.alias("classes")).select("place", F.aggregate("classes", start, choose)["given"].alias("given"))
    return folded.select("place", F.inline("given"))


def _cuts(drawn: DataFrame, chosen: DataFrame) -> DataFrame:
    """The last rank and doc_id that each size class takes.

    Ranks are counted in bins first, so only the documents of the bin that holds the cut are sorted.
    """
    key = ["place", "size_class"]
    binned = drawn.join(bounded_broadcast(chosen.where("chosen > 0")), key)
    bins = F.ceil(F.col("n") / CUT_ROWS)
    binned = binned.withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * bins))
    counts = binned.groupBy(*key, "chosen", "bin").agg(F.count("*").alias("rows"))
    listed = counts.groupBy(*key, "chosen").agg(F.sort_array(F.collect_list(F.struct("bin", "rows"))).alias("bins"))
    start = F.struct(F.col("chosen").alias("left"), F.lit(-1).cast("long").alias("bin"))
    passed = F.aggregate(
        "bins",
        start,
        lambda s, x: F.when(s["bin"] >= 0, s).otherwise(
            F.struct(F.when(x["rows"] < s["left"], s["left"] - x["rows"]).otherwise(s["left"]).alias("left"), F.when(x["rows"] < s["left"], F.lit(-1).cast("long")).otherwise(x["bin"]).alias("bin"))
        ),
    )
    cut = listed.select(*key, passed.alias("cut")).select(*key, "cut.*")
    near = binned.join(bounded_broadcast(cut), [*key, "bin"])
    order = F.sort_array(F.collect_list(F.struct("rank", "doc_id")))
    return near.groupBy(*key).agg(F.element_at(order, F.first("left").cast("int")).alias("last"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...], most: int = 3, preference: str | None = None, seed: int = 0) -> DataFrame:
    """Tell how often each document goes into a mixture as large as all documents together.

    Takes `doc_id`, `text`, `source` and the column named by `preference`, if any; others are ignored. A
    size is a number of words `[^\\x20\\x09-\\x0D]+`; a null text has none. Targets are those of
    `source_targets`. A document has `most` copies at most. With a preference, a positive number, documents
    of one source are expected in proportion to it, where the limit allows; null counts as 0. Returns
    one row per input row: `doc_id`, `size`, `source_size`, `target` (both of its source) and `taken`,
    the words of all of its copies. Random numbers depend on seed and doc_id alone, so reruns agree,
    and rows that repeat a doc_id and its size are drawn together.
    """
    spark = docs.sparkSession
    wanted = F.coalesce(F.col(preference).cast("double"), F.lit(0.0)) if preference else F.lit(1.0)
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    folder = scratch_dir(spark, "mixture")
    sized = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"), wanted.alias("wanted")), folder)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("wanted")).alias("preferred"))
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    rates = targets.join(sources.select(F.col("source").alias("s"), "preferred"), F.col("source").eqNullSafe(F.col("s")))
    rates = saved(rates.select(F.col("source").alias("s"), "source_size", "place", "target", F.try_divide("target", "preferred").alias("rate")), folder)

    copies = F.least(F.lit(float(most)), F.coalesce(F.col("rate") * F.col("wanted"), F.lit(0.0)))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 0.5) / float(1 << 53)
    drawn = sized.join(bounded_broadcast(rates), F.col("source").eqNullSafe(F.col("s"))).withColumn("copies", copies)
    drawn = drawn.withColumns({"certain": F.floor("copies"), "p": F.col("copies") - F.floor("copies")})
    drawn = drawn.withColumns({"size_class": F.floor(F.log2(F.greatest("size", F.lit(1))) * CLASSES).cast("int"), "rank": F.when((F.col("p") > 0) & (F.col("size") > 0), _odds(uniform) / _odds(F.col("p")))})
    open_ = drawn.where("rank IS NOT NULL")
    strata = open_.groupBy("place", "size_class").agg(F.count("*").alias("n"), F.sum(F.col("p") * F.col("size")).alias("words"), F.sum("p").alias("expected"))
    cuts = saved(_cuts(open_.select("place", "size_class", "rank", "doc_id"), saved(_chosen(strata), folder)), folder)
    more = F.coalesce(F.struct("rank", "doc_id") <= F.col("last"), F.lit(False)) & F.col("rank").isNotNull()
    taken = F.col("size") * (F.col("certain") + more.cast("long"))
    return drawn.join(bounded_broadcast(cuts), ["place", "size_class"], "left").select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table mixed to weights of 5, 2 and 1 in turn."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), weights=(5, 2, 1), most=3)
