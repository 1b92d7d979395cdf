"""Proofs of the hash tree against a tree hashed in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from panelspark.llm import manifest

COLUMNS = "doc_id long, lang string, leaf string, root_note string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
        found.append(nodes)
    return found


def siblings(found, place):
    out = []
    for nodes in found[:-1]:
        start = place // 8 * 8
        out += [n for k, n in enumerate(nodes[start : start + 8], start) if k != place]
        place //= 8
    return out


def expected(rows):
    trees = {}
    for doc_id, lang, leaf, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        trees.setdefault(lang, []).append((doc_id, leaf))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    hashed = {lang: levels([leaf for _, leaf in trees[lang]]) for lang in order}
    top = levels([hashed[lang][-1][0] for lang in order])
    return sorted(
        (str(doc_id), str(lang), leaf, hashed[lang][-1][0], top[-1][0], digest("".join(siblings(hashed[lang], k) + siblings(top, g))))
        for g, lang in enumerate(order) for k, (doc_id, leaf) in enumerate(trees[lang]))


@pytest.mark.parametrize(("block_levels", "rows", "langs"), [(4, 300, 3), (1, 1700, 20), (1, 1, 1), (1, 9, 1), (1, 0, 1)])
def test_proofs_against_a_plain_tree(spark, monkeypatch, block_levels, rows, langs):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)  # small blocks, so that few rows take several rounds
    rng = random.Random(rows)
    table = [(None if k % 50 == 7 else k - k % 9 // 8, rng.choice([None, "é", "a", "a", "a", *map(str, range(langs))]), digest(str(k)), "x")
             for k in range(rows)]
    found = manifest.with_proofs(spark.createDataFrame(table, COLUMNS), "lang", "doc_id")
    assert found.columns == ["doc_id", "lang", "leaf", "root_note", "subroot", "root", "proof"]
    got = found.select("*", manifest.proof_digest(F.col("proof")).alias("siblings"),
                       manifest.folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert all(r.folded == r.root for r in got)
    assert sorted((str(r.doc_id), str(r.lang), r.leaf, r.subroot, r.root, r.siblings) for r in got) == expected(table)


def test_leaves_tell_values_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("", "a"), ("-", None), ("é", "1")], "x string, y string")
    found = [r[0] for r in rows.select(manifest.leaf_digest(F.col("x"), F.col("y"))).collect()]
    assert found == [digest(t) for t in ("1:a-", "-1:a", "1:a0:", "0:1:a", "1:--", "2:é1:1")]
