"""Fill-in-the-middle texts against a plain-Python version. All texts are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from changejoin.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(ident, text):
    text, draws = text or "", hashlib.sha256(f"42:{ident}".encode()).hexdigest()
    h = [int(draws[8 * i:8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", text, None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_texts_equal_a_plain_version_and_can_be_restored(spark):
    rng = np.random.default_rng(3)
    parts = ["a", "word", "é", "日本", "🙂", " ", "  ", "\n", "\t", "\x0b", "\x1c", " ", "<", "P>", "<S", ">", "."]
    texts = [None, "", " ", "\n\n", "one", " one ", "x" * 5000, "a <P> b", "a <S>", "many words " * 9000]
    texts += ["".join(rng.choice(parts, rng.integers(0, 90))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, output string, id long")
    made = fill_middle.fill_in_middle(docs).withColumn("restored", fill_middle.restored_text(F.col("output"), F.col("form")))
    rows = made.collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.units, r.form, r.output, r.prefix_chars, r.middle_chars) == expected(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids_are_cut_alike(spark):
    rows = [(7, "a b c d e"), (7, "a b c d e"), (None, "a b"), (None, None)]
    made = fill_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"), percent=100).collect()
    assert len(made) == 4 and len({r.output for r in made if r.doc_id == 7}) == 1


def test_lanes_lead_to_the_same_place_as_counting():
    rng = np.random.default_rng(5)
    sizes = np.array([0, 1, 15, 16, 17, 255, 256, 257, 5000, 0])
    bounds, widths = np.concatenate([[0], np.cumsum(sizes)]), rng.integers(1, 9, sizes.sum())
    lists, passed = fill_middle.SkipLists(widths, bounds), np.concatenate([[0], np.cumsum(widths)])
    assert len(lists.lanes) == 4
    for _ in range(50):
        ranks = rng.integers(0, sizes + 1)
        assert (lists.code_points(ranks) == passed[bounds[:-1] + ranks] - passed[bounds[:-1]]).all()


@pytest.mark.parametrize("markers", [("<P>", "<P>", "<M>"), ("", "<S>", "<M>"), ("aa", "b", "c"), ("<P", "P>", "x"), ("ab", "xaby", "z")])
def test_markers_that_overlap_are_refused(spark, markers):
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), markers=markers)
