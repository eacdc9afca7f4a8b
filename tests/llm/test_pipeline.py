"""Every stage of the corpus pipeline over small odd tables; all texts and personal data are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from addrweave.llm import ann, lm, mixing, pii, quality_rules, simhash, toxicity, url_filter
from addrweave.llm.text import labelled_sample

WORDS = "river stone cloud table green walk under never bright paper winter seven cold moon glass road".split()


def prose(seed: int, words: int = 80) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(60)).translate({48 + i: 97 + i for i in range(10)}) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Null and repeated ids, null, empty and long texts, repeated rows, and columns named like those inside the stages."""
    rows = [(i, prose(i), "a" if i % 3 else None) for i in range(60)]
    rows += [(None, prose(100), "b"), (None, prose(101), "b"), (7, prose(102), "b"), (61, None, "a"), (62, "", None), (63, prose(103, 30_000), "a")]
    rows += [(64, prose(1), "b"), rows[2], rows[2], (65, "mail to jo.doe@example.com or +1 555 010 0199 now " + prose(104), "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return df.select("*", F.length("text").alias("n_chars"), *[F.lit(c).alias(c) for c in ("key", "doc", "spans", "copies", "copy", "size", "value", "Node")])


def texts_of(df) -> Counter:
    return Counter(r.text for r in df.select("text").collect())


def test_near_copies_leave_one_document(spark, docs):
    kept = P.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and {r.key for r in kept.select("key").collect()} == {"key"}
    # Null and empty texts are near copies of each other; texts that only share an id are not.
    left, before = texts_of(kept), texts_of(docs)
    assert set(left.values()) == {1} and set(left) | {None, ""} == set(before) and (None in left) != ("" in left)


def test_personal_data_gives_way_to_its_kind(spark, docs):
    hidden = P.hide_personal_data(spark, docs, "")
    assert hidden.columns == docs.columns and hidden.schema == docs.schema
    want = texts_of(docs)
    private = next(t for t in want if t and "@" in t)
    del want[private]
    want[private.replace("jo.doe@example.com", "[EMAIL]").replace("+1 555 010 0199", "[PHONE]")] += 1
    assert texts_of(hidden) == want
    assert hidden.where("n_chars != length(text)").count() == 0


def test_mix_repeats_whole_documents(spark, docs):
    mixed = P.mix_sources(spark, P.keep_one_of_each_group(spark, docs, ""), "")
    got = texts_of(mixed)
    assert mixed.columns == docs.columns and got and max(got.values()) <= 3 and not {None, ""} & set(got)


def test_sources_of_long_documents_reach_their_targets(spark):
    rnd = random.Random(5)
    rows = [(i, " ".join([f"w{i}"] * rnd.choice([40, 900, 4000])), s) for i, s in enumerate(["a"] * 4 + ["b"] * 30 + [None] * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = Counter()
    for r in P.mix_sources(spark, docs, "").collect():
        words[r.source] += len(r.text.split())
    targets = {docs_source: target for docs_source, target in mixing.mixed(docs).join(docs, "doc_id").select("source", "target").distinct().collect()}
    for source, target in targets.items():
        longest = max(len(t.split()) for _, t, s in rows if s == source)
        assert abs(words[source] - target) <= longest / 2 + 2 * mixing.BLOCK_WORDS


def test_all_stages(spark, docs, tmp_path):
    junk = spark.range(200, 260).select(F.col("id").alias("doc_id"), F.concat(F.repeat(F.lit("$$ %% ## "), 30), F.col("id")).alias("text"), F.lit("a").alias("source"))
    labels = junk.select("doc_id", F.lit(0).alias("quality")).union(docs.where("doc_id < 60").select("doc_id", F.lit(1)).distinct())
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    everything = docs.select("doc_id", "text", "source").union(junk)
    everything.write.parquet(str(tmp_path / "documents.parquet"))
    good = texts_of(P.keep_good_documents(spark, everything, str(tmp_path)))
    assert not any(t and "$$" in t for t in good) and set(texts_of(docs.where("doc_id < 60"))) - {prose(102)} <= set(good)
    ids = P.run(spark, str(tmp_path))
    assert ids.count() > 30 and ids.where("n_tokens < 1 or n_tokens is null").count() == 0
    for name, stage in P.STAGES:
        assert stage(spark, everything.where("false"), str(tmp_path)).count() == 0, name


def test_operators_take_null_and_repeated_ids(spark, docs):
    size = docs.count()
    for result in (simhash.near_duplicates(docs), mixing.mixed(docs), pii.found_spans(docs), quality_rules.judged(docs), lm.scored(docs),
                   url_filter.judged(docs.withColumn("url", F.lit("http://a.example.org/x")), key="doc_id")):
        assert result.count() == size
    vectors = docs.select("doc_id", F.array(F.length("text").cast("double"), F.lit(1.0)).alias("v"))
    assert {r["rank"] for r in ann.nearest_neighbours(vectors, F.col("doc_id") % 50 == 0, "doc_id", "v").collect()} == {1, 2, 3, 4, 5}


def test_a_repeated_key_does_not_swell_the_labelled_sample(spark):
    docs = spark.range(500).select(F.lit(1).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (None, 1)], "doc_id long, toxic int")
    rows = labelled_sample(docs, labels, 3)
    assert sorted((r.key, r.text, r.toxic) for r in rows.collect()) == [(1, "99", 0), (1, "99", 1)]
    chain = toxicity.fit(rows, ["toxic"])
    assert docs.select(toxicity.toxicity_scores(chain, "text")).count() == 500
