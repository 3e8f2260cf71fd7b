"""Hard negatives against plain sorting of all inner products."""

import numpy as np

from statloom.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, size int"


def _expected(rows):
    ids, vectors, labels = (np.array(x) for x in zip(*sorted(rows.values(), key=lambda r: r[0]), strict=True))
    whole = np.floor(256 * vectors).astype(int)
    out = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            fits = [k for k in order if labels[k] != labels[a] and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
            out += [(ids[a], ids[p], rank, ids[k], scores[p], scores[k]) for rank, k in enumerate(fits[:10], 1)]
    return sorted(tuple(map(int, x)) for x in out)


def test_hard_negatives_equal_plain_sorting(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHORS", 10)  # several blocks
    monkeypatch.setattr(hn, "ROWS", 70)
    rng = np.random.default_rng(4)
    rows = {i: (i, rng.normal(0, 0.3, 11).round(1).tolist(), i % 3) for i in range(300)}
    rows |= {i: (i, rows[7][1], i % 3) for i in range(300, 360)}  # many ties
    rows[361] = (361, [90.0] * 11, 1)  # more bit planes than the others
    odd = [(400, None, 1), (410, [float("nan")] * 11, 1), (420, [None] * 11, 1), (430, [0.1] * 11, None), (None, [0.1] * 11, 1), (440, [], 1), (450, [0.5] * 3, 1), (460, [1e300] * 11, 1)]
    table = spark.createDataFrame([(*r, 0) for r in [*rows.values(), rows[3], rows[20], *odd]], SCHEMA)
    found = sorted(map(tuple, hn.hard_negatives(table, "vec_id % 10 = 0").collect()))
    assert found == _expected(rows) and len(found) > 500


def test_lookups_give_exact_products():
    rng = np.random.default_rng(1)
    for size, most in ((1, 1), (8, 300), (13, 1 << 22), (64, 5)):
        rows, anchors = rng.integers(-most, most + 1, (40, size)), rng.integers(-most, most + 1, (7, size))
        planes = hn.bit_planes(rows)
        assert (hn.from_planes(planes, size) == rows).all() and (hn.scores(planes, anchors) == anchors @ rows.T).all()


def test_no_vectors_give_no_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").count() == 0
