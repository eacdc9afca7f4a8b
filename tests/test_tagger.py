"""The trained address tagger: known lines, streets it was not taught, storage. All lines here are made up for the tests."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from addrweave.functions.tagger import LABELS, Tagger, plain
from addrweave.operators.tagging import learn_tagger, store_tagger, stored_tagger
from addrweave.operators.waterfall import run_listing_waterfall
from addrweave.plans.address_parts import train_address_tagger
from addrweave.plans.matching import canonical, loaded_listings


@pytest.fixture(scope="module")
def learned(spark, small_dir):
    return learn_tagger(canonical(spark, small_dir))


def test_typed_lines(learned):
    want = {
        "12 N. Marlow Street Unit 4B": ("12", "N", "Marlow", "Street", "4B"),
        "227-229  vanbrugh   hill AVE., #3": ("227-229", "", "vanbrugh hill", "AVE", "3"),
        "Southwest 73rd Dr Apt4D/5D": ("", "Southwest", "73rd", "Dr", "4D/5D"),
        "100 Kestrel Harbor Avenue": ("100", "", "Kestrel Harbor", "Avenue", ""),
        "Unit 7": ("", "", "", "", "7"),
    }
    found = learned[0].tag([*want, "", None, "   "])
    assert [tuple(f.values()) for f in found[:-3]] == list(want.values())
    assert all(set(f.values()) == {""} for f in found[-3:])


def test_best_labels_are_those_of_all_sequences():
    draw = np.random.default_rng(3)
    tagger = Tagger(["st", "n"])
    tagger.weights = {k: draw.normal(size=v.shape) for k, v in tagger.weights.items()}
    lines = [[plain(w) for w in t.split()] for t in ("12 N", "St", "12 x St 4b")]
    words, shapes = tagger.places(lines)
    for row, line in enumerate(lines):
        def score(labels, row=row):
            pairs = zip((len(LABELS), *labels), labels)
            own = sum(tagger.weights[k][d + 1, at[row, i + 1 + d], label] for i, label in enumerate(labels) for d in (-1, 0, 1) for k, at in (("word", words), ("shape", shapes)))
            return own + sum(tagger.weights["pair"][p] for p in pairs) + tagger.weights["end"][0, labels[-1]]
        best = max(product(range(len(LABELS)), repeat=len(line)), key=score)
        assert tuple(tagger.best(words, shapes)[row, : len(line)]) == best


def test_stored_tagger_is_the_same(spark, learned, tmp_path):
    store_tagger(spark, learned[0], str(tmp_path / "tagger"))
    again = stored_tagger(spark, str(tmp_path / "tagger"))
    assert again.words == learned[0].words
    assert all((again.weights[k] == v).all() for k, v in learned[0].weights.items())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_listing_text_is_tagged_once(spark, which, request):
    tables = request.getfixturevalue(f"{which}_dir")
    rows = train_address_tagger(spark, tables).collect()
    lines = spark.read.parquet(f"{tables}/listing.parquet").select("address_line_1", "address_line_2").distinct().collect()
    texts = {" ".join(x for x in line if x) for line in lines}
    assert sorted(r.raw_address for r in rows) == sorted(t for t in texts if t.strip())
    assert all(None not in r for r in rows)


def test_waterfall_with_the_tagger(spark, small_dir, learned):
    listings, can = loaded_listings(spark, small_dir), canonical(spark, small_dir)
    plainly, tagged = (run_listing_waterfall(listings, can, tagger=t).where("matched_address_id is not null").count() for t in (None, learned[0]))
    assert tagged >= 0.99 * plainly
