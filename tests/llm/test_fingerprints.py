"""Fingerprints against full shingle sets. All texts are made up for the tests."""

import random

import pytest

from panelspark.llm import fingerprints as module

COLUMNS = "doc_id long, text string, edited string, fingerprint string"


def jaccard(a, b):
    sets = [set(), set()]
    for found, text in zip(sets, (a, b), strict=True):
        raw = text.encode()
        found.update(raw[k : k + 12] for k in range(max(len(raw) - 11, 1)))
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def prose(rng, words):
    return " ".join(rng.choice("alpha beta gamma delta épsilon zeta eta theta".split()) + str(rng.randrange(500)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng, found = random.Random(8), []
    for k in range(120):
        text = prose(rng, rng.choice([5, 40, 400]))
        cut = rng.randrange(len(text))
        found.append((k, text, text[:cut] + prose(rng, 400)[: len(text) - cut], "clashing name"))
    long = prose(rng, 30_000)
    odd = [(None, ""), ("", None), ("a", "a"), ("a", "a\0"), ("é" * 5, "é" * 6), (long, long + "."), (found[3][1], found[3][1])]
    return found + [(200 + k, a, b, "") for k, (a, b) in enumerate(odd)]


def test_likeness_estimates_the_jaccard_similarity(spark, rows):
    table = module.with_fingerprints(spark.createDataFrame(rows, COLUMNS), ["text", "edited"])
    assert table.columns == ["doc_id", "fingerprint", "text_fingerprint", "edited_fingerprint"]
    found = {r.doc_id: r for r in table.select("*", module.likeness("text_fingerprint", "edited_fingerprint").alias("near")).collect()}
    errors = [abs(found[k].near - jaccard(a or "", b or "")) for k, a, b, _ in rows]
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.04
    assert found[203].near < 0.1 and found[200].near == found[202].near == 1  # "a" and "a\0" are told apart
    assert found[3].text_fingerprint == found[206].text_fingerprint


def test_first_alike_against_all_pairs(spark, rows):
    rng = random.Random(9)
    texts = [r[1] or "" for r in rows if len(r[1] or "") > 300][:40]
    texts += [t[:-20] + prose(rng, 2) for t in texts[:20] for _ in range(3)] + texts[:5]
    rng.shuffle(texts)
    table = module.with_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["text"])
    prints = {r.doc_id: r.text_fingerprint for r in table.collect()}
    found = {r.fingerprint: r.first_alike for r in module.first_alike(table, "doc_id", "text_fingerprint").collect()}
    assert set(found) == set(prints.values())
    for k, text in enumerate(texts):
        assert found[prints[k]] == min(j for j, other in enumerate(texts) if jaccard(text, other) >= 0.75)


def test_first_alike_misses_no_similar_pair(spark, monkeypatch):
    """Invented fingerprints that differ in up to 23 of 120 places, spread so that few neighbours stay equal."""
    monkeypatch.setattr(module, "BUCKET_PART", 7)
    rng, prints = random.Random(4), []
    for _ in range(12):
        base = [rng.randrange(256) for _ in range(120)]
        for n in (0, 23, 23, 24, 12, 20):
            places = range(rng.randrange(5), 120, 5) if n > 20 else rng.sample(range(120), n)
            changed = set(list(places)[:n])
            prints.append(bytes((b + 1 + rng.randrange(255)) % 256 if k in changed else b for k, b in enumerate(base)))
    rng.shuffle(prints)
    table = spark.createDataFrame([(k, p.hex()) for k, p in enumerate(prints)], "doc_id long, print string")
    found = {r.fingerprint: r.first_alike for r in module.first_alike(table, "doc_id", "print").collect()}
    equal = lambda a, b: sum(x == y for x, y in zip(a, b, strict=True))
    assert [found[p.hex()] for p in prints] == [min(j for j, other in enumerate(prints) if equal(p, other) >= 97) for p in prints]


def test_no_texts(spark):
    table = module.with_fingerprints(spark.createDataFrame([], COLUMNS), ["text"])
    assert module.first_alike(table, "doc_id", "text_fingerprint").collect() == []
