"""The whole pipeline against plain Python, and licence matches against every template."""

from __future__ import annotations

import os
import random
import re

import corpus_pipeline
import sentencepiece

from reportkit.llm.license_scan import license_templates, scan_licenses

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text: str) -> set[tuple[str, ...]]:
    words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def _groups(texts: dict[int, str]) -> list[set[int]]:
    """Documents linked by four fifths of their shingles, directly or through others."""
    sets = {i: _shingles(t) for i, t in texts.items()}
    groups: list[set[int]] = []
    for i, own in sets.items():
        near = [g for g in groups if any(100 * len(own & sets[j]) >= 80 * len(own | sets[j]) for j in g)]
        groups = [g for g in groups if g not in near] + [set().union({i}, *near)]
    return groups


def test_pipeline_keeps_one_clean_document_of_each_group(spark, scratch):
    # Made-up documents in two made-up languages, with copies, near copies and benchmark items.
    rnd = random.Random(4)
    lexicon = {lang: ["".join(rnd.choice(letters) for _ in range(rnd.randint(3, 8))) for _ in range(300)] for lang, letters in (("aa", "abcdefgh"), ("zz", "mnopqrst"))}
    text = lambda lang, n: [rnd.choice(lexicon[lang]) for _ in range(n)]
    items = [text("aa", 25) for _ in range(4)]
    rows = []
    add = lambda words, lang: rows.append((len(rows), " ".join(words), lang))
    for k in range(60):
        lang = ("aa", "zz")[k % 2]
        words = text(lang, rnd.randint(40, 120))
        if k % 10 == 0:
            words[20:20] = items[k // 10 % 4]
        add(words, lang)
        if k % 3 == 0:
            add(words, lang)
            rows.append((len(rows), "  ".join(words) + "\n", None))
        if k % 4 == 0:
            add([*words, "end"], lang)
    rows += [(len(rows), None, None), (len(rows) + 1, "", "aa"), (len(rows) + 2, "12 34 -- 5", "aa")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = {r["doc_id"]: list(r["ids"]) for r in corpus_pipeline.run(spark, scratch).collect()}
    texts = {i: t for i, t, _ in rows if t and re.search("[a-z]", t)}
    leaked = {i for i, t in texts.items() if any(" ".join(x) in " ".join(t.split()) for x in items)}
    for group in _groups(texts):
        assert len(group & found.keys()) == (0 if group & leaked else 1)
    assert found.keys() <= texts.keys() and len(leaked) > 6
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert found == {i: library.encode(texts[i]) for i in found}


def test_licences_of_lines_equal_those_by_every_template(spark):
    # Notices with words replaced, dropped and added, so that similarities lie on both sides of the bound.
    rnd = random.Random(8)
    short = [(name, t) for name, t in license_templates() if "\n" not in t and len(t.split()) < 40]
    pairs = lambda words: set(zip(words, words[1:]))
    plain = lambda t: " ".join(re.findall(r"[a-z]+", t.lower())).split()
    templates = [(name, " ".join(plain(t))) for name, t in short]
    lines = []
    for _ in range(300):
        words = rnd.choice(templates)[1].split()
        for _ in range(rnd.randint(0, 3)):
            k = rnd.randrange(len(words))
            words[k : k + rnd.randint(0, 1)] = rnd.choice([["other"], ["made", "up"], []])
        lines.append(" ".join(words))
    want = {}
    for i, line in enumerate(lines):
        own = pairs(line.split())
        scores = [2 * len(own & pairs(t.split())) / max(len(own) + len(pairs(t.split())), 1) for _, t in templates if len(t.split()) > 1]
        if own and max(scores) >= 0.8:
            want[i] = round(max(scores), 9)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r["doc_id"]: round(r["similarity"], 9) for r in scan_licenses(docs, templates, 0.8).where("unit = 'line'").collect()}
    assert found == want and 50 < len(want) < 300
