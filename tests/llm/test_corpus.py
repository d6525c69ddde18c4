"""Benchmark leaks, source mixing, shards and page texts on small made-up rows."""

import random
from collections import defaultdict

import numpy as np
import pytest

from corpus_pipeline import mix_sources
from revisit.llm.decontamination import contaminated
from revisit.llm.extraction import extract_main_text, labelled_pages, trained_labeller
from revisit.llm.mixing import document_mix, mixed_sources
from revisit.llm.sharding import sharded

QUESTION = "A farmer called Anna sells 12 baskets of apples at the market and gives 5 baskets to her neighbour before going home. How many baskets of apples does the farmer keep?"


def test_questions_with_other_values_are_found(spark):
    changed = QUESTION.replace("Anna", "Miguel").replace("12", "340").replace("5 ", "77 ")
    docs = [(1, f"Some words before. {QUESTION} And after."), (2, f"Intro text. {changed}"), (3, "The farmer sells apples at the market."), (4, None), (5, ""),
            (6, "filler words here " * 60_000 + changed), (None, "nothing to see")]
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, template string")
    items = spark.createDataFrame([(10, QUESTION), (11, "too short"), (12, None), (None, QUESTION)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(1, 10), (2, 10), (6, 10)}
    assert contaminated(docs, items.where("false")).count() == 0 and contaminated(docs.where("false"), items).count() == 0


def test_questions_whose_sentences_open_with_another_name_are_found(spark):
    question = "Lisa buys 3 pens for 2 dollars each. Lisa also buys 4 books. Lisa pays with a note. How much money does Lisa get back?"
    docs = [(1, question), (2, question.replace("Lisa", "Omar")), (3, "So " + question.replace("Lisa", "Omar Haddad")), (4, "Lisa buys a note. Lisa also pays.")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.matched for r in contaminated(docs, spark.createDataFrame([(10, question)], "item_id long, text string")).collect()}
    assert set(found) == {1, 2, 3} and found[1] == 1 and found[2] > 0.8


def test_sources_reach_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randint(1, 60)), rng.choice(["a"] * 12 + ["b"] * 3 + ["c"] * 5 + [None]), "x") for i in range(4000)]
    rows += [(9000, None, "a", "x"), (9001, "", "empty", "x"), (None, "w w", "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_size string").repartition(5)
    out = mixed_sources(docs).collect()
    assert len(out) == len(rows) and sorted(out, key=str) == sorted(mixed_sources(docs.repartition(3)).collect(), key=str)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        size[r.source] += r.mix_size
        taken[r.source] += r.mix_size * r.mix_copies
        target[r.source] = r.mix_target
        assert 0 <= r.mix_copies <= 3
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 61 for s in size)
    assert mixed_sources(docs.where("false")).count() == 0


def test_samples_favour_longer_documents(spark, workdir):
    rows = [(i, "w " * (1000 if i % 2 else 20), "abc"[i % 3]) for i in range(6000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{workdir}/documents.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    for taken in (document_mix(spark, workdir).where("taken > 0"), mix_sources(spark, docs, workdir)):
        ids = [r.doc_id for r in taken.select("doc_id").collect() if r.doc_id % 3 == 2]
        long = sum(i % 2 for i in ids)
        assert long > 1.3 * (len(ids) - long) > 0


def test_only_overflowing_shards_are_split(spark):
    rng = random.Random(5)
    rows = [(i, "é" * rng.randint(0, 400), "x") for i in range(3000)] + [(5000, "y" * 30_000, "x"), (5001, None, "x"), (None, "z", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    out = sharded(docs, limit=20_000).collect()
    held = defaultdict(list)
    for r in out:
        held[r.shard].append(len((r.text or "").encode()))
        assert r.shard_bytes > 0
    assert len(out) == len(rows) and {r.shard: r.shard_bytes for r in out} == {s: sum(x) for s, x in held.items()}
    assert all(sum(x) <= 20_000 or len(x) == 1 or max(x) == 30_000 for x in held.values())
    assert not any(a != b and b.startswith(a) for a in held for b in held)
    assert {r.shard for r in sharded(docs).collect()} == {"b"} and sharded(docs.where("false")).count() == 0


def test_main_text_of_pages(spark):
    labeller = trained_labeller(700)
    pages, labels = labelled_pages(150, 99)
    right = np.concatenate([(c >= 0.5) == y for c, y in zip(labeller.chances(pages), labels)])
    assert right.mean() > 0.96
    page = (
        "<html><head><title>T</title><script>var a = '<p>no</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li><li><a>News</a></li></ul></nav>"
        "<article><h1>Bridges &amp; rivers</h1><p>The old  bridge\nwas built in a hurry, long before the town had a name.</p><p>It still stands today, and people cross it daily.</p></article>"
        "<div class='comments'><h3>Comments</h3><div class='comment'><p>Nice read, thanks!</p></div></div><footer>Copyright notice</footer></body></html>"
    )
    rows = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(rows, labeller).collect()}
    assert got == {1: "Bridges & rivers The old bridge was built in a hurry, long before the town had a name. It still stands today, and people cross it daily.", 2: "", 3: ""}


def test_short_questions_and_long_quotes_are_found(spark):
    capital, sum_, numbers = "What is the capital city of France?", "What is 12 plus 7?", " ".join(str(i * 7919 % 1000) for i in range(30))
    story = (
        "A small town keeps its old tower open for visitors who climb the narrow stairs in groups while a guide explains how the bells were cast and why "
        "one of them cracked during a cold winter night before the keeper could loosen the heavy ropes and cover the metal with warm blankets, so which part of the bell failed first?"
    )
    quote = " ".join(story.split()[10:35])
    items = spark.createDataFrame([(1, capital), (2, sum_), (3, story), (4, numbers), (5, "Why?"), (3, story)], "item_id long, text string")
    texts = [f"Quiz: {capital} Paris.", f"{sum_} 19", f"He wrote that {quote} and left.", f"see {numbers}", "What is the capital of France? Why? What is 12 plus 8?", story, " ".join(story.split()[10:26])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(0, 1), (1, 2), (2, 3), (3, 4), (5, 3)}


def test_malformed_pages_are_read(spark):
    text = "The old bridge was built in a hurry, long before the town had a name, and people cross it daily."
    broken = ["<![foo[bar]]>", "<![ x", "<!", "</", "<", "<a", "&#xFFFFFFFF;&bogus;&", "<p <b>", "</p></p></div>", "<!-- open", "<!doctype", "<?php", "<![CDATA[x]]>", "<p a='", "\x00", "<table><p>", "<svg>"]
    rng = random.Random(2)
    pages = [f"<article><p>{text}</p></article>{b}" for b in broken] + ["".join(rng.choice([*broken, "<div>", "x ", ">", "]]>", "--"]) for _ in range(30)) for _ in range(500)]
    pages += [None, "", "<article>" + f"<p>{text}</p>" * 20_000 + "</article>", "<div>" * 50_000, f"<article><p>Energy is <math><mi>E</mi><mo>=</mo><mi>m</mi></math> here. {text}</p></article>"]
    rows = spark.createDataFrame([(i % 400, p, 1) for i, p in enumerate(pages)], "page_id long, html string, n_chars int")
    labeller = trained_labeller(700)
    got = extract_main_text(rows, labeller).collect()
    assert len(got) == len(pages) and all(text in r.text for r in got[: len(broken)])
    assert got[-3].text.count(text) == 20_000 and f"Energy is E=m here. {text}" in got[-1].text
    assert extract_main_text(rows.where("false"), labeller).count() == 0
