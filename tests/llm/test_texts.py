"""Licences, languages, tokens and benchmark items in small tables."""

from __future__ import annotations

import os
import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from reportkit.llm.decontamination import common_subsequence, drop_leaks, find_leaks
from reportkit.llm.language import document_languages, drop_unreadable, identify_languages, learn_languages
from reportkit.llm.license_scan import license_templates, scan_licenses
from reportkit.llm.license_texts import LICENSE_TEXTS
from reportkit.llm.piece_tokenizer import PieceTokenizer, encode_texts, read_vocabulary


def _table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("bigrams", F.lit(1)).withColumn("version", F.lit("v"))


def test_every_license_template_matches_itself(spark):
    templates = license_templates()
    found = {r["doc_id"]: r for r in scan_licenses(_table(spark, [" ".join(t.split()) for _, t in templates])).collect()}
    assert all(found[i]["similarity"] == 1 for i in range(len(templates)))
    assert {found[i]["license"] for i in range(len(templates))} == {name for name, _ in templates}


def test_licenses_in_wrapped_and_plain_texts(spark):
    wrapped = "A header\n\n" + textwrap.fill(LICENSE_TEXTS["ISC"].split("\n\n")[0], 60) + "\n\nThe end"
    found = scan_licenses(_table(spark, [wrapped, None, "", "word", "Some text.\nReleased under the  MIT license\nMore of it", "He had a license to drive and was under age."]))
    assert [(r["doc_id"], r["unit"], r["position"], r["license"]) for r in found.orderBy("doc_id").collect()] == [(0, "block", 1, "ISC"), (4, "line", 1, "MIT")]
    assert scan_licenses(_table(spark, ["x"]).where("false")).count() == 0


def test_licenses_inside_lines_and_across_blocks(spark):
    around = " ".join(f"word{i}" for i in range(90))
    flat = f"{around} {' '.join(LICENSE_TEXTS['MIT'].split())} {around}"
    notice = "Copyright 2024 Example Authors. Licensed under the MIT License."
    found = scan_licenses(_table(spark, [flat, notice, "A title\n\n" + LICENSE_TEXTS["BSD-3-Clause"] + "\n\nThe end", LICENSE_TEXTS["BSD-2-Clause"]])).collect()
    of = lambda i: [(r["unit"], r["position"], r["license"]) for r in found if r["doc_id"] == i]
    assert of(0) == [("window", 90, "MIT")] and of(1) == [("window", 4, "MIT")]
    assert ("window", 2, "BSD-3-Clause") in of(2) and {x[2] for x in of(2)} == {"BSD-3-Clause"} and len(of(2)) == 6
    assert {x[2] for x in of(3)} == {"BSD-2-Clause"}


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    judged = document_languages(spark, folder).join(labels, "doc_id").where("held_out AND lang IS NOT NULL")
    assert judged.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_odd_texts_and_languages(spark):
    # Made-up labelled rows.
    rows = [(i, t, g) for i, (t, g) in enumerate([("the cat and the dog of the house", "en"), ("der hund und die katze in dem haus", "de")] * 5)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = learn_languages(labelled)
    odd = _table(spark, [None, "", "12 %& 3", "the dog", "und die katze", "жзи"]).withColumn("score", F.lit("old"))
    found = {r["doc_id"]: r for r in identify_languages(odd, known).collect()}
    assert [found[i]["lang_pred"] for i in range(5)] == ["und", "und", "und", "en", "de"]
    assert found[5]["lang_pred"] in ("en", "de") and found[0]["score"] == 0 and 0.5 < found[3]["score"] <= 1
    nothing = learn_languages(labelled.where("false"))
    assert {r["lang_pred"] for r in identify_languages(odd, nothing).collect()} == {"und"}
    mixed = labelled.unionByName(spark.createDataFrame([(90, "1234", "en"), (91, None, None), (92, "the house", None)], labelled.schema))
    kept = drop_unreadable(mixed)
    assert kept.columns == mixed.columns and {r["doc_id"] for r in kept.collect()} == {*range(10), 92}


def test_two_hundred_languages(spark):
    # Made-up languages: each has words of its own.
    words = lambda i: [chr(97 + i % 26) + chr(97 + i // 26) + chr(97 + k % 26) * 2 + "xyz"[k % 3] for k in range(8)]
    rows = [(i * 3 + k, " ".join(words(i) * 3), f"made-up {i}") for i in range(200) for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, learn_languages(docs)).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(rows)


def test_rare_languages_are_learned_in_large_tables(spark):
    # Made-up words in two scripts; one document in a hundred is in the rare language.
    rnd = random.Random(7)
    words = {g: ["".join(rnd.choice(letters) for _ in range(rnd.randint(3, 7))) for _ in range(60)] for g, letters in (("en", "abcdefghijklmnop"), ("el", "αβγδεζηθικλμνξοπ"))}
    rows = [(i, " ".join(rnd.choices(words[g], k=40)), g) for i, g in enumerate((["en"] * 99 + ["el"]) * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, learn_languages(docs, documents=40)).where("lang = 'el'").collect()
    assert [r["lang_pred"] for r in found] == ["el"] * 8 and min(r["score"] for r in found) > 0.5


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_tokens_equal_the_library(spark, model_file):
    import sentencepiece

    library, own = sentencepiece.SentencePieceProcessor(model_file=model_file), PieceTokenizer(read_vocabulary(model_file))
    rnd = random.Random(3)
    texts = ["", " ", "\n", "a  b   c", "▁▁x", "日本 😀 x", "\x00", "a" * 3000, "x" + " " * 70 + "y", "  " + "QWxsIHdvcmRz/" * 10_000, "<s> <unk> <0x0A>", "é́", "\r\n\t", "unbelievable pretokenization"]
    texts += ["".join(rnd.choice("abcdeghinorst  \n▁.,éñ中😀") for _ in range(rnd.randint(1, 80))) for _ in range(800)]
    for text in texts:
        ids = library.encode(text)
        assert own.encode(text) == ids and own.decode(ids) == library.decode(ids)
    found = {r["doc_id"]: r for r in encode_texts(_table(spark, [*texts[:14], None]), model_file).collect()}
    assert all(found[i]["ids"] == ",".join(map(str, library.encode(t))) and found[i]["decoded"] == library.decode(library.encode(t)) for i, t in enumerate(texts[:14]))
    assert (found[14]["n_tokens"], found[14]["ids"], found[14]["decoded"]) == (0, "", "")


def test_common_subsequence():
    rnd = random.Random(5)
    for _ in range(100):
        a, b = ([rnd.randrange(5) for _ in range(rnd.randint(1, 70))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(new[j], row[j + 1]))
            row = new
        assert common_subsequence(np.array(a), np.array(b)) == row[-1]


def test_benchmark_items_are_found(spark):
    rnd = random.Random(11)
    word = lambda: "".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randint(2, 7)))
    common = [word() for _ in range(40)]
    text = lambda n: [rnd.choice(common) if rnd.random() < 0.5 else word() for _ in range(n)]
    items = [text(rnd.randint(10, 60)) for _ in range(12)] + [text(200), ["too", "short"]]
    docs, want = [text(rnd.randint(1, 300)) for _ in range(150)], set()
    for i, item in enumerate(items[:13]):
        docs.append(text(rnd.randrange(90)) + item + text(rnd.randrange(90)))
        want.add((len(docs) - 1, i))
        # Reworded: one word in five is another, but the answer at the end stays.
        docs.append(text(30) + [word() if k % 5 == 2 and k < 0.75 * len(item) else w for k, w in enumerate(item)] + text(30))
        want.add((len(docs) - 1, i))
    texts = [" ".join(d) for d in docs]
    texts[min(want)[0]] = texts[min(want)[0]].upper().replace(" ", ", ")
    table = _table(spark, [*texts, None, ""])
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (None, None)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(table, benchmark).collect()} == want
    kept = drop_leaks(table, benchmark)
    assert kept.columns == table.columns and {r["doc_id"] for r in kept.collect()} == {*range(len(texts) + 2)} - {d for d, _ in want}
    assert drop_leaks(table.withColumn("doc_id", F.col("doc_id").cast("int")), benchmark).count() == kept.count()
    assert find_leaks(table, benchmark.where("false")).count() == 0 and find_leaks(table.where("false"), benchmark).count() == 0


def test_copies_beside_repeated_words_and_short_items(spark):
    # Made-up items; a word of the first one is repeated all around its copy.
    item = "which small river flows past the old stone mill before it meets the wide northern lake"
    benchmark = spark.createDataFrame([(1, item), (2, "name the tallest tower")], "item_id long, text string")
    noise = " ".join(["mill"] * 60)
    docs = [f"{noise} {item} {noise}", "Please name the tallest tower, he said.", "name the very tallest tower", noise] + [f"word{i} lake and river" for i in range(40)]
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(_table(spark, docs), benchmark).collect()} == {(0, 1), (1, 2)}
