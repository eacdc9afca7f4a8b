"""Operators that learn: held-out accuracy and recall over small rows that the tests build."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from addrweave.llm import ann, quality_model, queries, toxicity, url_filter
from addrweave.llm.text import labelled_sample


def made_up_text(rnd: random.Random, extra: list[str], words: int = 60) -> str:
    return " ".join([rnd.choice(["river", "stone", "cloud", "table", "green", "walk"]) + rnd.choice(["", "s", "."]) for _ in range(words)] + extra)


def test_quality_of_held_out_texts(spark):
    rnd = random.Random(1)
    rows = [(i, made_up_text(rnd, []) if i % 3 else made_up_text(rnd, ["$$$ %%%"] * 20), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300] + [(5000, 1), (3, None)], "doc_id long, quality int")
    model = quality_model.fit(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality_model.quality_score(model, "text").alias("s")).collect()}
    assert all((got[i] >= 0.5) == bool(label) for i, _, label in rows if i >= 300) and 0 <= got[900] == got[901] <= 1
    untaught = quality_model.fit(docs, labels.where("false"))
    assert {r[0] for r in docs.select(quality_model.quality_score(untaught, "text")).collect()} == {0.5}


def test_toxicity_chain(spark):
    rnd = random.Random(2)
    # Invented marker words stand for insults.
    rows = [(i, made_up_text(rnd, ["zorgle"] if i % 5 == 0 else []), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[2]) for r in rows if r[0] < 300], "doc_id long, insult int, toxic int")
    chain = toxicity.fit(labelled_sample(docs, labels, 1000), ["insult", "toxic"])
    got = {r.doc_id: r.p for r in docs.select("doc_id", toxicity.toxicity_scores(chain, "text").alias("p")).collect()}
    assert all((got[i][1] >= 0.5) == bool(mark) for i, _, mark in rows if i >= 300) and got[900][1] < 0.5


@pytest.mark.parametrize("rows", [0, 1, 4, 3000])
def test_neighbours(spark, rows):
    rnd = np.random.default_rng(3)
    vectors = np.repeat(rnd.normal(size=(rows // 2 + 1, 12)), 2, axis=0)[:rows] + np.where(np.arange(rows) % 4 == 3, 0.01, 0)[:, None]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 12), (9003, [float("nan")] * 12), (9004, [None] * 12), (9050, [float("inf")] * 12)]
    df = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    found = ann.nearest_neighbours(df, F.col("vec_id") % 50 == 0, near=5, block=500).orderBy("query_id", "rank").collect()
    assert len(found) == len(range(0, rows, 50)) * min(5, max(rows - 1, 0))
    if rows > 1:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        want = {(q, int(i)) for q in range(0, rows, 50) for i in sorted(set(range(rows)) - {q}, key=lambda i: (-round(float(unit[q] @ unit[i]), 12), i))[:5]}
        assert len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(want)


def test_url_rules_and_model(spark):
    urls = {0: None, 1: "", 2: "no scheme", 3: "http://A.Example.NET/en/1?x#y", 4: "http://x.net/en/", 5: "http://x.net", 6: "http://a.example.com/de/2",
            7: "http://b.org/fr/", 8: "http://notexample.net/en/", 9: "http://net/a"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string").union(
        spark.range(100, 400).selectExpr("id", "concat('http://', if(id % 5 = 0, 'cheap-pills', 'garden'), id % 7, if(id % 2 = 0, '.example.org/fr/', '.example.org/en/'), id)"))
    got = {r.page_id: r for r in url_filter.judged(pages).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(10)] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"), ("x.net", "/en/", "net/"), ("x.net", "", None),
        ("a.example.com", "/de/2", "example.com/de/"), ("b.org", "/fr/", "org/fr/"), ("notexample.net", "/en/", "net/"), ("net", "/a", "net/")]
    assert [got[i].verdict for i in (3, 4, 6, 7, 8, 9)] == ["allow", "block", "block", "allow", "block", "block"]
    assert all(got[i].verdict == ("block" if i % 5 == 0 else "allow") for i in range(101, 400, 2))
    assert url_filter.judged(pages.where("false")).count() == 0


def test_url_scores_are_those_of_plain_python(spark):
    """Models of single characters and histories up to the longest, counted by hand; all URLs are made up."""
    urls = {1: ("shop/a1", True), 2: ("shop/b2", True), 3: ("buy-pills", False), 4: ("my-pills/a", False), 5: ("shop*", None)}
    rows = spark.createDataFrame([(k, u, a, 1.0) for k, (u, a) in urls.items()], "key long, spelled string, accepted boolean, weight double")
    model = url_filter.train(rows.where("accepted is not null"))
    got = {r.key: r.score for r in url_filter.scores(rows.select("key", "spelled"), model).collect()}
    padded = {k: "^" * url_filter.ORDER + u for k, (u, _) in urls.items()}
    counts = {side: Counter(p[i - n : i + 1] for k, p in padded.items() if urls[k][1] is side for i in range(url_filter.ORDER, len(p)) for n in range(url_filter.ORDER + 1))
              for side in (True, False)}
    histories = {side: Counter() for side in counts}
    for side, grams in counts.items():
        for gram, n in grams.items():
            histories[side][gram[:-1]] += n

    def chance(side, history, char):
        if len(history) == 0:
            shorter = 1 / (len(url_filter.ALPHABET) + 1)
        else:
            shorter = chance(side, history[1:], char)
        return (counts[side][history + char] + url_filter.SMOOTHING * shorter) / (histories[side][history] + url_filter.SMOOTHING)

    for key, (url, _) in urls.items():
        total = 0.0
        for i, char in enumerate(url):
            history = padded[key][i : i + url_filter.ORDER]
            while history and histories[True][history] + histories[False][history] < url_filter.SEEN:
                history = history[1:]
            total += math.log(chance(True, history, char) / chance(False, history, char))
        assert got[key] == pytest.approx(total / len(url))


def test_url_model_sees_the_registered_domain(spark):
    # All hosts are made up.
    pages = spark.range(400).selectExpr("id as page_id", "concat('http://', if(id % 4 = 0, 'cheap-pills', 'garden-club'), id % 9, '.com/x') as url").union(
        spark.createDataFrame([(900, "http://cheap-pilz.com/x"), (901, "http://garden-clubs.com/x")], "page_id long, url string"))
    got = {r.page_id: r for r in url_filter.judged(pages).collect()}
    assert all(got[i].rule is None and got[i].verdict == ("block" if i % 4 == 0 else "allow") for i in range(400))
    assert got[900].score < got[901].score
    seen = spark.createDataFrame([("https://www.Shop.example.com/de/a?b=1#c",), ("http://shop.com/es/a",), ("none",)], "url string")
    assert [r[0] for r in seen.select(url_filter.spelled_out(F.col("url"))).collect()] == ["www.shop/a?b=1#c", "shop.com/es/a", ""]


def test_toxic_share_by_source_and_language(spark, tmp_path):
    # Made-up insults of two languages; a third of the documents has no label.
    rnd = random.Random(9)
    insults = {"en": ["blorph", "snarg"], "de": ["knurzel", "wampfel"]}
    rows = [(i, made_up_text(rnd, insults[lang] if i % 5 == 0 else []), lang, None if i % 2 else "s") for i in range(300) for lang in [["en", "de"][i % 3 % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, None, "s"), (901, " ", None, "s")], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [(250, None), (5000, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {(r.source, r.lang): tuple(r)[2:] for r in queries.toxicity_by_source(spark, str(tmp_path)).collect()}
    want = {(None, None): None, ("s", None): (2, 0, 0, 0, 0.0)}
    for source, lang in {(r[3], r[2]) for r in rows}:
        ids = [r[0] for r in rows if (r[3], r[2]) == (source, lang)]
        toxic = sum(i % 5 == 0 for i in ids)
        want[source, lang] = (len(ids), sum(i < 200 for i in ids), sum(i < 200 and i % 5 == 0 for i in ids), toxic, toxic / len(ids))
    del want[None, None]
    assert got == want
