"""The Merkle manifest against a plain version that builds every tree in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from statloom.llm.manifest import FIELDS, leaf_digest, manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, **replaced):
    values = [replaced.get(name, row[name]) for name in FIELDS]
    return _hash(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def _climb(digests):
    """The top digest, and for each leaf what lies left and right of its way there."""
    paths, below = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(a, min(a + 8, len(digests))) for a in range(0, len(digests), 8)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    paths[leaf].append(("".join(digests[k] for k in run if k < own), "".join(digests[k] for k in run if k > own)))
        digests, below = [_hash(*(digests[k] for k in run)) for run in runs], [sum((below[k] for k in run), []) for run in runs]
    return digests[0], paths


def _expected(rows, held):
    languages = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in languages:
        own = sorted((r for r in rows if r["lang"] == lang), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r)))
        trees.append((own, *_climb([_leaf(r) for r in own])))
    root, ends = _climb([top for _, top, _ in trees])
    out = []
    for (own, top, paths), end in zip(trees, ends, strict=True):
        for row, path in zip(own, paths, strict=True):
            path, folded = path + end, held(row)
            for left, right in path:
                folded = _hash(left, folded, right)
            out.append((row["doc_id"], _leaf(row), top, root, _hash(*(a + b for a, b in path)), folded, folded == root))
    return out


@pytest.mark.parametrize("languages", [1, 3, 11])
def test_manifest_equals_plain_trees(spark, languages):
    names = [None, "é", "Zz", *"abcdefgh"][:languages]
    rows = [{"doc_id": i, "source": f"s{i % 3}" if i % 5 else None, "lang": names[0 if i < 90 else i % languages], "n_chars": i,
             "text": None if i % 11 == 0 else "" if i % 13 == 0 else f"Text {i} ü"} for i in range(160)]
    rows += [rows[3], {**rows[3], "text": "another"}, {**rows[3], "doc_id": None}, {**rows[5], "text": "x" * 50_000}]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumns({"tree": F.lit(1), "n": F.lit(2), "own": F.lit(3)})
    found = manifest(docs, held=leaf_digest(text=F.lower("text"))).collect()
    expected = _expected(rows, lambda r: _leaf(r, text=r["text"] and r["text"].lower()))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert {r.verified for r in found} == {True, False}
    assert all(r.verified for r in manifest(docs).collect())


def test_no_documents_give_no_rows(spark):
    assert manifest(spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")).count() == 0
