"""Column functions against hand-computed vectors and brute-force Python versions.

All address texts here are made up for the tests.
"""

from __future__ import annotations

import random

import bruteforce as bf
import pytest
from pyspark.sql import functions as F
from addrweave.functions.dates import parse_mdy
from addrweave.functions.indel import indel_ratio, indel_ratios, lcs_lengths
from addrweave.functions.phonetic import metaphone, soundex_full
from addrweave.functions.text import strip_ws
from addrweave.functions.trigram import (best_run_similarity, confidence, set_similarity, similarity, trigram_list,
                                         trigram_set, word_similarity, word_similarity_of)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def two_col(spark, pairs, expr):
    df = spark.createDataFrame(pairs, "a string, b string")
    return [r[0] for r in df.select(expr(F.col("a"), F.col("b"))).collect()]


# ---- trigrams -----------------------------------------------------------------------------------

def test_published_trigram_examples(spark):
    sim, ws = two_col(spark, [("word", "two words")], lambda a, b: F.struct(similarity(a, b), word_similarity(a, b)))[0]
    assert round(sim, 6) == 0.363636
    assert round(ws, 6) == 0.8


def test_confidence_is_float32_mean(spark):
    # Trigram arrays are staged as columns first, as the fuzzy tier does before its Arrow helper.
    df = spark.createDataFrame([("679 LORIMER ST", "679 LORIMER ST APT 1")], "a string, b string")
    staged = df.select(trigram_set(F.col("a")).alias("a_set"), trigram_set(F.col("b")).alias("b_set"),
                       trigram_list(F.col("b")).alias("b_list"))
    r = staged.select(confidence(set_similarity(F.col("a_set"), F.col("b_set")),
                                 word_similarity_of(F.col("a_set"), F.col("b_list")))).collect()
    assert r[0][0] == 0.8571428656578064


def test_trigram_list_matches_python(spark):
    texts = ["12 N Marlow St", "PEÑA ave", "", "  ", "#3-A", "ZOË 4D/5D", "a"]
    got = one_col(spark, texts, trigram_list)
    assert got == [bf.trigrams(t) for t in texts]


def test_similarity_and_word_similarity_brute_force(spark):
    rnd = random.Random(7)
    words = ["MARLOW", "ST", "AVE", "12", "12A", "KESTREL", "HARBOR", "N", "APT", "3B", "PEÑA", "MARLOE"]
    pairs = [(" ".join(rnd.choices(words, k=rnd.randint(0, 5))), " ".join(rnd.choices(words, k=rnd.randint(0, 6))))
             for _ in range(150)]
    df = spark.createDataFrame(pairs, "a string, b string")
    staged = df.select(trigram_set(F.col("a")).alias("a_set"), trigram_set(F.col("b")).alias("b_set"),
                       trigram_list(F.col("b")).alias("b_list"))
    got = staged.select(set_similarity(F.col("a_set"), F.col("b_set")),
                        word_similarity_of(F.col("a_set"), F.col("b_list"))).collect()
    for (a, b), (s, w) in zip(pairs, got):
        assert s == bf.similarity(a, b), (a, b)
        assert w == bf.word_similarity(a, b), (a, b)
        assert w >= s


def test_similarity_laws(spark):
    pairs = [("12 MARLOW ST", "12 MARLOW ST"), ("12 MARLOW ST", "MARLOW"), ("MARLOW", "12 MARLOW ST")]
    got = two_col(spark, pairs, similarity)
    assert got[0] == 1.0
    assert got[1] == got[2]


def test_best_run_helper_edges():
    assert best_run_similarity([], ["  a"]) == 0.0
    assert best_run_similarity(["  a"], []) == 0.0
    assert best_run_similarity(None, None) == 0.0


# ---- soundex and metaphone ----------------------------------------------------------------------

SOUNDEX_VECTORS = {
    "679 LORIMER ST": "6465", "96 WOODPOINT APT 3A": "9315", "7": "7000", "MAIN ST": "M523",
    "LORIMER ST APT 3": "L656", "PFISTER": "P236", "ASHCRAFT": "A261", "": "",
}


def test_soundex_vectors(spark):
    texts = list(SOUNDEX_VECTORS)
    assert one_col(spark, texts, soundex_full) == [SOUNDEX_VECTORS[t] for t in texts]
    assert one_col(spark, [None], soundex_full) == [None]


def test_soundex_brute_force(spark):
    rnd = random.Random(3)
    alphabet = "ABCDEHWLMNRSTYÑ 0123456789-"
    texts = ["".join(rnd.choices(alphabet, k=rnd.randint(1, 14))) for _ in range(300)]
    texts += ["bhw", "ahhb", "BWB", " 12 ST", "Ñandu"]
    got = one_col(spark, texts, soundex_full)
    assert got == [bf.soundex_full(t) for t in texts]


METAPHONE_VECTORS = {
    "": "", "KNIGHT": "NT", "THOMAS": "0MS", "PHILIP": "FLP", "SCHOOL": "SXL", "679 LORIMER ST": "LRMR ST",
    "100 KESTREL HARBOR AVE": "KSTRL HRBR AF", "WRIGHT": "RT", "EDGE": "EJ", "NATION": "NXN", "THUMB": "0M",
    "PEÑA AVE": "PN AF", "ZOË ST": "S ST", "   ": "",
}


def test_metaphone_vectors(spark):
    assert one_col(spark, list(METAPHONE_VECTORS), metaphone) == list(METAPHONE_VECTORS.values())
    assert one_col(spark, [None], metaphone) == [None]


# ---- Indel ratio --------------------------------------------------------------------------------

def test_indel_vectors(spark):
    got = two_col(spark, [("kitten", "sitting"), ("679 LORIMER ST", "679 LORIMER ST APT 1"), ("", ""), ("a", None)],
                  indel_ratio)
    assert got[0] == pytest.approx(61.53846153846154)
    assert got[1] == pytest.approx(82.3529411764706)
    assert got[2] == 100.0
    assert got[3] is None


def test_lcs_brute_force():
    rnd = random.Random(11)
    texts = ["".join(rnd.choices("ABC 1Ñ\0", k=rnd.choice([0, 3, 20, 63, 64, 65, 128, 150]))) for _ in range(800)]
    a, b = texts[:400], texts[400:]
    assert lcs_lengths(a, b).tolist() == [bf.lcs(x, y) for x, y in zip(a, b)]
    assert indel_ratios(a, b) == indel_ratios(b, a)
    assert indel_ratios([], []) == [] and indel_ratios(["", None], ["", "a"]) == [100.0, None]



# ---- parsing helpers ----------------------------------------------------------------------------


def test_strip_is_unicode_aware(spark):
    assert one_col(spark, ["\t a b ", "　x "], strip_ws) == ["a b", "x"]


def test_month_day_year_dates(spark):
    import datetime as dt
    got = one_col(spark, ["3/7/2024", "03/07/2024", "2024-03-07", "13/45/2024", "N/A", None, "2/30/2024"], parse_mdy)
    d = dt.date(2024, 3, 7)
    assert got == [d, d, None, None, None, None, None]


def test_point_text_is_plain_decimal(spark):
    from addrweave.operators.ingest import point_text
    df = spark.createDataFrame([(40.71, -73.95), (0.0001, -0.00001), (0.0, 0.0), (None, 1.0)], "lat double, lon double")
    got = [r[0] for r in df.select(point_text(F.col("lat"), F.col("lon"))).collect()]
    assert got == ["SRID=4326;POINT(-73.95 40.71)", "SRID=4326;POINT(-0.00001 0.0001)", "SRID=4326;POINT(0.0 0.0)",
                   None]
