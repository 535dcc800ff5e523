"""The Merkle manifest against a plain recursive version."""

from __future__ import annotations

import hashlib
import itertools

import pytest

from aroundtime.llm.manifest import dataset_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, text_found string, hash string, tree int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    texts = [None if v is None else str(v) for v in values]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def climb(hashes, fanout):
    """Top of a tree, and for each leaf its (before, after) siblings."""
    paths = [[] for _ in hashes]
    owners = [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(a, min(a + fanout, len(hashes))) for a in range(0, len(hashes), fanout)]
        for run, i in ((run, i) for run in runs for i in run):
            siblings = "".join(hashes[run[0] : i]), "".join(hashes[i + 1 : run[-1] + 1])
            for owner in owners[i]:
                paths[owner].append(siblings)
        owners = [[o for i in run for o in owners[i]] for run in runs]
        hashes = [digest(*[hashes[i] for i in run]) for run in runs]
    return hashes[0], paths


def expected(rows, fanout):
    groups = []
    ordered = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), r[0]))
    for _, group in itertools.groupby(ordered, key=lambda r: r[1]):
        group = list(group)
        groups.append((group, *climb([leaf(*r[:5]) for r in group], fanout)))
    root, upper = climb([top for _, top, _ in groups], fanout)
    out = {}
    for (group, top, paths), above in zip(groups, upper):
        for row, path in zip(group, paths):
            now = leaf(*row[:4], row[5])
            for before, after in path + above:
                now = digest(before, now, after)
            proof = digest(*[b + a for b, a in path + above])
            out[row[0]] = (row[0], leaf(*row[:5]), top, root, proof, now, now == root)
    return out


@pytest.mark.parametrize("fanout", [16, 3])
def test_manifest_equals_a_plain_tree(spark, fanout):
    sizes = {None: 4, "": 1, "a": 300, "b": 16, "B": 17, "é": 2, "lone": 1}
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            i = len(rows) * 7 % 1000
            text = [None, "", "Tall Text", "small", "x:1-é中"][i % 5]
            found = text.lower() if text and i % 3 == 0 else text
            rows.append((i, source, None if i % 11 == 0 else "en", i % 4 or None, text, found, "extra", 1))
    got = dataset_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), {"text": "text_found"}, fanout=fanout)
    want = expected(rows, fanout)
    assert {r["doc_id"]: tuple(r) for r in got.collect()} == want
    assert {v[-1] for v in want.values()} == {True, False}


def test_small_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert dataset_manifest(empty).collect() == []
    row = (5, None, None, None, None, None, None, None)
    one = dataset_manifest(spark.createDataFrame([row], SCHEMA)).first()
    assert one["leaf"] == one["subroot"] == one["root"] == leaf(5, None, None, None, None) and one["verified"]
    assert one["proof_sha256"] == digest()
    twice = dataset_manifest(spark.createDataFrame([row, row], SCHEMA)).collect()
    assert len(twice) == 2 and all(r["verified"] for r in twice)
