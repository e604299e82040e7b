"""Parts of the trained models and the corpus-wide counts, on small made-up input."""

import numpy as np
import pyarrow as pa

from changejoin.llm import gram_counts, toxicity
from changejoin.llm.language_id import FamilyTree


def test_totals_beyond_32_bits_are_exact():
    keys = b"".join(int(k).to_bytes(gram_counts.KEY_BITS // 8, "little") for k in (2, 5))
    counts = np.array([2 ** 32 - 1, 7], "<u4").tobytes()
    found = gram_counts._total(pa.table({"part": pa.array([0] * 3, pa.int32()), "block": [1, 2, 3], "keys": [keys] * 3, "counts": [counts] * 3}))
    *blocks, summary = zip(*(found[c].to_pylist() for c in ("block", "totals", "above")))
    assert [gram_counts.joined_totals([low], [above]).tolist() for _, low, above in blocks] == [[3 * (2 ** 32 - 1), 21]] * 3
    small = np.array([8, 9], "<u4").tobytes()
    assert gram_counts.joined_totals([small, blocks[0][1]], [b"", blocks[0][2]]).tolist() == [8, 9, 3 * (2 ** 32 - 1), 21]
    assert gram_counts.joined_totals([small], [b""]).tolist() == [8, 9]
    assert np.frombuffer(summary[1], "<i8").tolist() == [3 * (2 ** 32 - 1), 1]


def test_counting_partitions_never_use_more_than_the_bits_left():
    assert [gram_counts.partition_power(s) for s in (0, 1, gram_counts.PART_BYTES, 3 * gram_counts.PART_BYTES)] == [0, 0, 0, 2]
    assert gram_counts.partition_power(10 ** 15) == 16
    top = gram_counts.distinct(np.array([2 ** 64 - 1], np.uint64), 16)
    assert top[0] >> np.uint64(gram_counts.KEY_BITS) == 2 ** 16 - 1


def test_close_languages_are_told_apart_by_a_machine_for_each_pair():
    rng, langs = np.random.default_rng(1), ["de", "en", "nl", "es", "fi"]
    centres = np.eye(len(langs), 40, dtype=np.float32)
    label = np.repeat(np.array(langs, object), 40)
    x = np.repeat(centres, 40, axis=0) + rng.normal(0, 0.05, (200, 40)).astype(np.float32)
    tree = FamilyTree(x, label)
    assert sorted(tree.within["germanic"]) == [(0, 1), (0, 2), (1, 2)] and tree.within["romance"] == {}
    lang, score = tree.predict(x)
    assert (lang == label).mean() == 1 and ((score > 0) & (score <= 1)).all()


def test_evidence_compares_both_likelihoods_over_all_expressions():
    def of(text):
        raw = np.frombuffer(text, np.uint8)
        return toxicity._expressions(raw, np.array([0, len(raw)]))[0]

    keys = np.sort(np.concatenate([of(b"bad"), of(b"sun")]))
    bad = keys == of(b"bad")[0]
    measure = toxicity._evidence(keys, np.where(bad, 3.0, -1.0), bad, 0.5)
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), pa.array(["bad sun new", "sun sun", ""])], ["id", "text"])
    (found,) = measure(iter([batch]))
    assert [found.column(c).to_pylist() for c in toxicity.EVIDENCE] == [[3, 0, 0], [0, 0, 0], [1, 0, 0], [2.5 / 3, -1, 0]]
