"""Each operator on small built rows against a brute-force version or an exact round trip.
All texts here are made up for the tests, corrupted and rude ones included."""

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark.llm import (groups, html_text, language_model, mixing, near_duplicates, packing, sharding, token_counts, toxicity,
                            vector_duplicates, vector_search)

DOCS = "doc_id long, text string, source string, size long"


def invented(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents with nulls, blanks, repeated rows, a very long text and a column `size` of their own."""
    rng = random.Random(1)
    texts = [invented(rng, rng.randrange(3, 300)) for _ in range(60)]
    texts += [None, "", " \t\n", "one", texts[0], texts[0], invented(rng, 20_000), "Ünïcode ß\x00 <|endoftext|>  double  spaces ", texts[5] + " more"]
    found = [(k, t, rng.choice(["a", "b", "c", None]), -1) for k, t in enumerate(texts)]
    return [*found, found[3], (None, texts[7], "a", -1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def words(text):
    return (text or "").encode().lower().split()


def components(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_stars_and_cycles(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = {r.node: r.component for r in groups.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == components({x for link in links for x in link}, links)


def test_groups_over_cells_meet_in_pairs(spark):
    rows = groups.with_cells(spark.range(50).selectExpr("0 as g", "id", "4L as parts"), "g", "parts", "id").collect()
    cells = {}
    for r in rows:
        cells.setdefault(r.cell, set()).add(r.id)
    assert all(any({a, b} <= c for c in cells.values()) for a in range(50) for b in range(a))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, " ", "Two words", "two  WORDS"]
    for _ in range(30):
        own = invented(rng, 150, 5000).split()
        for edits in (0, 1, 2, 4, 8):
            copy = list(own)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            texts.append(" ".join(copy))
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0]
    expected = components(range(len(sets)), links)
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(s), expected[k], expected[k] == k) for k, s in enumerate(sets)}


def test_near_duplicates_of_odd_rows(docs, rows, none):
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[64].component_id == by_id[65].component_id == 0 and by_id[60].n_shingles == 0 and by_id[None].kept
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {64, 65}.isdisjoint(r.doc_id for r in kept.collect())
    assert near_duplicates.near_duplicates(none).count() == 0


def test_packed_pieces_give_every_text_back(docs, rows, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t, *_ in rows)
    pieces = packing.pack(packing.token_pieces(docs, path, with_ids=True)).toPandas()
    found = Counter()
    for (doc_id, _), own in pieces.groupby(["doc_id", "copy"], dropna=False):
        own = own.sort_values("piece")
        ids = tuple(int(i) for part in own["ids"] for i in part)
        assert (own["length"][1:] == 2048).all() and (len(own) == 1 or len(ids) > 2048)
        assert all(zlib.crc32(np.asarray(p, "<u4").tobytes()) == c for p, c in zip(own["ids"], own["ids_crc32"]))
        found[None if doc_id != doc_id else int(doc_id), ids] += 1
    assert found == expected
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["length"].sum() <= 2048
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
    assert pieces["sequence_id"].nunique() <= 1.2 * pieces["length"].sum() / 2048 + 8
    assert packing.pack_documents(none, path).count() == 0


def test_token_ids_equal_the_tokenizer_on_mixed_white_space():
    encoder, rng = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), random.Random(9)
    texts = ["".join(rng.choice([" ", " ", "\n", "\t", "\xa0", "\u2003", "\x1c", "a", "Word", "7", ".", "'s"]) for _ in range(rng.randrange(12))) for _ in range(20_000)]
    whole = [np.asarray(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.ids(texts) == whole


def test_open_bins_take_the_best_fit_and_close_the_fullest():
    bins = packing.OpenBins(10, most=2)
    assert [bins.put(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.put(n) for n in (6, 7, 8, 4)] == [(2, 0), (3, 0), (4, 0), (2, 6)]  # bin 3 (3 left) closed for bin 4


def test_mix_reaches_its_targets(spark, docs, rows, none):
    rng = random.Random(2)
    many = spark.createDataFrame([(k, invented(rng, rng.randrange(1, 60)), s, 0) for k in range(3000) for s in [rng.choice("aaaaaabccd")]], DOCS)
    found = mixing.mix_sources(many).toPandas()
    sources = found.groupby("source").agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"), own=("size", "sum"))
    assert (sources["own"] == sources["size"]).all() and math.isclose(sources["target"].sum(), found["size"].sum())
    assert (abs(sources["taken"] - sources["target"]) < 1).all() and (found["taken"] <= 3 * found["size"]).all()
    total = mixing.mixed_documents(many)
    assert total.columns == many.columns
    words_of = Counter()
    for r in total.collect():
        words_of[r.doc_id] += len(words(r.text))
    assert words_of == Counter(dict(zip(found["doc_id"].tolist(), found["taken"].tolist())))
    whole = mixing.mix_sources(many, whole=True).toPandas()
    assert (whole["taken"] == whole["copies"] * whole["size"]).all()
    assert (abs(whole.groupby("source")["taken"].sum() - sources["target"]) <= 30).all()
    assert mixing.mixed_documents(many, whole=True).join(many, ["doc_id", "text"], "left_anti").count() == 0
    odd = mixing.mix_sources(docs).toPandas()
    assert sorted(odd["size"]) == sorted(len(words(t)) for _, t, *_ in rows)
    assert {r["size"] for r in mixing.mixed_documents(docs).collect()} == {-1}
    assert mixing.mix_sources(none).count() == 0


def test_first_words_keep_their_white_space(spark):
    table = spark.createDataFrame([(" \n one\t\ttwo  \n three ", k) for k in (1, 2, 3)], "text string, n long")
    found = [r.t for r in table.select(mixing.first_words(F.col("text"), F.col("n")).alias("t")).collect()]
    assert found == ["one", "one\t\ttwo", "one\t\ttwo  \n three"]


def test_full_sources_pass_their_share_on(spark):
    table = spark.createDataFrame([("a", 10), ("b", 1), (None, 89)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    # Weights 1, 2, 3: b stops at 3; 97 are left for weights 1 and 3.
    assert found == {"b": 3.0, "a": pytest.approx(24.25), None: pytest.approx(72.75)}


def test_shards_are_even_and_gapless(spark, docs, rows, none):
    rng = random.Random(3)
    texts = ["the same text again and again"] * 2000 + [invented(rng, rng.randrange(1, 80)) for _ in range(3000)]
    found = sharding.shard_documents(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string"), 10).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 10 and sizes.max() - sizes.min() < 1500
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard")["slot"])
    assert found["text_crc32"].tolist() == [zlib.crc32(texts[i].encode()) for i in found["doc_id"]]
    odd = sharding.shard_documents(docs, 4).toPandas()
    assert sorted(odd["size"]) == sorted(16 + len((t or "").encode()) for _, t, *_ in rows)
    assert sharding.shard_documents(none, 4).count() == 0


def test_equal_texts_share_a_shard_that_can_hold_them(spark):
    rng = random.Random(10)
    texts = [t for k in range(120) for t in [invented(rng, 30)] * rng.choice([1, 2, 40, 90])] + [invented(rng, 30)] * 2500
    found = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 12).toPandas()
    shard, size = found["size"].sum() / 12, found.groupby("text_crc32")["size"].sum()
    spread = found.groupby("text_crc32")["shard"].nunique()
    assert (spread[size <= shard] == 1).all() and (spread[size > shard] > 1).all() and (size > shard).sum() == 1
    assert (abs(found.groupby("shard")["size"].sum() - shard) <= size[size <= shard].max()).all()
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard")["slot"])


def test_token_counts_equal_plain_dynamic_programming(docs, rows, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    trie = token_counts.UnigramTrie.from_file(path)

    def plain(word):
        text, best = "▁" + word, [(0.0, 0)]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            options = [(best[end - 1][0] + size * trie.unknown, best[end - 1][1] + size)]
            options += [(best[s][0] + trie.scores[text[s:end]], best[s][1] + 1) for s in range(end) if text[s:end] in trie.scores]
            best.append(max(options, key=lambda o: o[0]))
        return best[-1][1]

    some = sorted({w for _, t, *_ in rows for w in (t or "").split()})
    counts = {w: plain(w) for w in some}
    found = token_counts.token_counts(docs, path).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == Counter((i, sum(counts[w] for w in (t or "").split())) for i, t, *_ in rows)
    assert token_counts.token_counts(none, path).count() == 0


def vectors(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<float>")


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(0)
    base = rng.normal(size=(2500, 32))
    near = base[:200] + rng.normal(size=(200, 32)) * 0.2
    found = [v.tolist() for v in np.concatenate([base, near, base[:20], np.repeat(base[30:31], 40, axis=0)]).astype(np.float32)]
    return [*found, None, [0.0] * 32, [float("nan")] * 32, [float("inf")] + [0.0] * 31]


def test_vector_links_equal_brute_force(spark, points):
    unit = np.array(points[:-4])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    expected = components(range(len(points)), list(zip(*map(lambda x: x.tolist(), np.nonzero(linked)))))
    found = vector_duplicates.near_duplicate_vectors(vectors(spark, points)).toPandas().set_index("vec_id").sort_index()
    assert found["n_links"].tolist() == [*linked.sum(axis=1).tolist(), 0, 0, 0, 0]
    assert found["component_id"].tolist() == [expected[k] for k in range(len(points))]
    assert vector_duplicates.near_duplicate_vectors(vectors(spark, [])).count() == 0


def test_vector_links_across_cells_in_few_directions(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "CELL_VECTORS", 100)
    monkeypatch.setattr(vector_duplicates, "CELL_PART", 150)
    flat = np.zeros((1500, 64), np.float32)
    flat[:, :4] = np.random.default_rng(3).normal(size=(1500, 4))
    unit = flat.astype(float) / np.linalg.norm(flat.astype(float), axis=1)[:, None]
    found = vector_duplicates.near_duplicate_vectors(vectors(spark, flat.tolist())).toPandas().sort_values("vec_id")
    assert found["n_links"].tolist() == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()


def test_linked_vectors_take_memory_by_vector_not_by_pair():
    near = np.random.default_rng(2).normal(size=(4000, 8)) * 0.01 + 1
    rows = pd.DataFrame({"vec_id": np.arange(4000), "weight": 1, "home": True, "cell": 0, "home_part": 0, "part": 0, "embedding": list(near)})
    tracemalloc.start()
    found = pd.concat(vector_duplicates._compare(0.9)([pd.concat([rows.assign(asks=True), rows.assign(asks=False)], ignore_index=True)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 4000 and (found["n"] == 3999).all() and (found["b"] == 0).all()
    assert peak < 200e6  # 16 million pairs as two 64-bit numbers are 256 MB


def test_vector_search_finds_nine_tenths(spark, points):
    table = vectors(spark, points)
    found = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0")).toPandas()
    usable, hits = np.array(points[:-4]), 0
    for query, own in found.groupby("query_id"):
        scores = usable @ usable[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(usable)), -scores))[:20]
        assert own.sort_values("rank")["score"].is_monotonic_decreasing and len(own) == 20 and query not in set(own["vec_id"])
        np.testing.assert_allclose(own["score"], scores[own["vec_id"]])
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * len(found) and found["query_id"].nunique() == len(range(0, len(usable), 20))
    assert vector_search.nearest_vectors(vectors(spark, []), vectors(spark, [])).count() == 0


@pytest.mark.parametrize("n", [2, 10, 21])
def test_vector_search_returns_all_candidates_of_small_tables(spark, n):
    points = np.random.default_rng(n).normal(size=(n, 8)).round(1)
    points[n // 2 :] = points[: n - n // 2]  # ties go to the smaller id
    table = vectors(spark, points.tolist())
    found = vector_search.nearest_vectors(table, table.where("vec_id % 5 = 0")).toPandas().sort_values(["query_id", "rank"])
    for query in range(0, n, 5):
        scores = points @ points[query]
        best = [int(i) for i in np.lexsort((np.arange(n), -scores.round(9))) if i != query]
        assert found[found["query_id"] == query]["vec_id"].tolist() == best[:20]


def test_toxicity_on_held_out_texts(spark, docs, rows):
    rng = random.Random(5)
    made = lambda: [(t, int(rude)) for k in range(700) for rude in [k % 4 == 0]
                    for t in [" ".join(("nastyword" if rude and rng.random() < 0.05 else f"w{rng.randrange(300)}") for _ in range(80)) + (" nastyword" if rude else "")]]
    model = toxicity.fit(*zip(*made()))
    texts = made()
    scored = toxicity.with_toxicity(spark.createDataFrame(texts, "text string, toxic int"), model).toPandas()
    assert ((scored["score"] >= toxicity.TOXIC) == (scored["toxic"] == 1)).mean() > 0.97
    odd = toxicity.with_toxicity(docs, model).collect()
    assert len(odd) == len(rows) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns


def test_toxicity_of_texts_without_spaces():
    rng = random.Random(8)
    letters = lambda n: "".join(chr(0x4E10 + rng.randrange(300)) for _ in range(n))
    made = lambda: [(letters(40) + ("\u4e00\u4e01\u4e03" if rude else "") + letters(rng.randrange(40)), int(rude)) for k in range(900) for rude in [k % 3 == 0]]
    model, texts = toxicity.fit(*zip(*made())), made()
    scores = toxicity._Scorer(model)(pd.Series([t for t, _ in texts]))
    assert np.mean((scores >= toxicity.TOXIC) == [rude == 1 for _, rude in texts]) > 0.95
    assert toxicity.pieces("one-two,three/four.five;six") == ["one", "two", "three", "four", "five", "six"]


def test_toxicity_learns_only_from_given_labels(docs, spark):
    labels = spark.createDataFrame([(k, None if k == 3 else k % 2) for k in range(40)], "doc_id long, toxic int")
    first, second = (toxicity.fit_on_labels(docs, labels) for _ in range(2))
    assert np.array_equal(first.table, second.table)
    assert toxicity.fit_on_labels(docs, labels.where("toxic = 0")).thresholds[""] > 0


def test_toxicity_without_labels_or_documents(docs, none, spark):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    for model in (toxicity.fit_on_labels(docs, labels), toxicity.fit_on_labels(none, labels.fillna(1)), toxicity.fit([], [])):
        scores = {r.score for r in toxicity.with_toxicity(docs, model).collect()}
        assert len(scores) == 1 and scores.pop() < toxicity.TOXIC


def test_toxicity_is_learned_from_long_texts(spark):
    rng = random.Random(12)
    made = [(k, " ".join("nastyword" if k % 2 and rng.random() < 0.1 else f"w{rng.randrange(300)}" for _ in range(6000))) for k in range(60)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    model = toxicity.fit_on_labels(table, table.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"))
    scored = toxicity.with_toxicity(table, model).collect()
    assert all((r.score >= toxicity.TOXIC) == bool(r.doc_id % 2) for r in scored)


def test_toxicity_is_learned_from_all_labelled_texts(spark):
    # Made up for the test: a tenth of the toxic texts, those with the largest hashes, have a word of their own.
    own = "if(xxhash64(doc_id) > 7378697629483820646, 'rareword', 'nastyword')"
    plain = "concat_ws(' ', transform(sequence(1, 12), k -> concat('w', pmod(xxhash64(doc_id, k), 300))))"
    table = spark.range(10000).withColumnRenamed("id", "doc_id").selectExpr(
        "doc_id", "cast(doc_id % 2 as int) as toxic", f"concat_ws(' ', {plain}, if(doc_id % 2 = 1, {own}, null)) as text")
    model = toxicity.fit_on_labels(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    texts = pd.Series(["w1 w2 w3 rareword w4", "w5 nastyword w6 w7 w8", "w1 w2 w3 w4", "w5 w6 w7 w8"])
    assert (toxicity._Scorer(model)(texts) >= toxicity.TOXIC).tolist() == [True, True, False, False]


def test_toxicity_is_learned_from_any_place_in_a_long_text(spark):
    # Made up for the test: the telling word stands once, at about a sixteenth of the text.
    made = [(k, " ".join("nastyword" if k % 2 and j == 750 else f"w{(k * 31 + j * 17) % 300}" for j in range(12000))) for k in range(40)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    model = toxicity.fit_on_labels(table, table.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic"))
    scored = toxicity.with_toxicity(table, model).collect()
    assert all((r.score >= toxicity.TOXIC) == bool(r.doc_id % 2) for r in scored)


def test_language_model_is_a_distribution_and_beats_word_counts(spark, docs, rows):
    rng = random.Random(6)
    texts = [" ".join(f"{lang}{(k * 7 + j * step) % 50}" for j in range(rng.randrange(5, 120)))
             for k in range(300) for lang, step in [rng.choice([("a", 1), ("b", 3)])]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = language_model.document_scores(table, F.col("doc_id") % 5 != 1).toPandas().set_index("doc_id").sort_index()
    counts = Counter(w for k, t in enumerate(texts) if k % 5 != 1 for w in language_model.words(t))
    n, v = sum(counts.values()), len(counts)
    base = [sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in language_model.words(t)) for t in texts]
    np.testing.assert_allclose(found["base_score"], base)
    held = found[~found["learned"]]
    assert held["score"].sum() > 0.8 * held["base_score"].sum()
    odd = language_model.document_scores(docs, F.col("doc_id") % 2 == 0).toPandas()
    assert len(odd) == len(rows) and np.isfinite(odd["score"]).all() and odd["n_tokens"].min() == 1

    model = language_model.LanguageModel.start(np.array([50.0, 20, 9, 4, 1]), np.full(language_model.FORMS, 2.5))
    hidden = np.random.default_rng(1).normal(size=(1, language_model.HIDDEN)).astype(np.float32)
    every = np.arange(5 + language_model.FORMS)
    total = np.exp(model.log_probabilities(np.repeat(hidden, len(every), axis=0), every)).sum()
    assert total == pytest.approx(1, abs=1e-4)


def test_language_model_learns_from_long_texts(spark):
    texts = [" ".join(f"w{(k + j) % 50}" for j in range(6_000 if k % 5 != 1 else 100)) for k in range(20)]
    found = language_model.document_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") % 5 != 1).toPandas()
    held = found[~found["learned"]]
    assert held["score"].sum() > 0.7 * held["base_score"].sum()


def test_page_text():
    page = """<html><head><title>no</title><style>p{}</style></head><body><header>Site</header><nav><a>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First <b>line</b>
    goes<br>on.<p>Short.<script>var t="</p>";</script><aside>Related</aside><form>Mail <input></form>
    <div class="comments"><p>I disagree, at great length, with all of the above.</p></div></article>
    <div id="sidebar">More</div><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == "A & B\nFirst line goes on.\nShort."
    long = "Long enough to be the text of an article, this paragraph has a good many words in it."
    plain = f"<body><div><a>One</a><a>Two</a></div><div><p>{long}</p><p>{long}</p></div><p><a>x</a> <a>y</a></p></body>"
    assert html_text.main_text(plain) == f"{long}\n{long}"
    assert [html_text.main_text(h) for h in (None, "", "<p>", "just text", "<b>open")] == ["", "", "", "just text", "open"]


def test_page_text_in_marked_wrappers():
    for name in ("page has-sidebar", "no-comments", "menu-open", "ad-free", "modal", "header"):
        for tag in ("main", "article"):
            assert html_text.main_text(f'<body><div class="{name}"><{tag}><p>The text.</p></{tag}></div></body>') == "The text."
    assert html_text.main_text('<body><div class="page ad-free"><p>The text.</p></div></body>') == "The text."
    assert html_text.main_text('<body><div class="comments"><article>I disagree.</article></div><nav><main>Menu</main></nav></body>') == ""
    long = "Long enough to be the text of an article, this paragraph has a good many words in it."
    page = f"<body><div><a>One</a></div><div><h1><a>A</a> <b>title</b></h1><p>{long}</p><p>{long}</p><p><i>The</i> <b>end</b></p></div></body>"
    assert html_text.main_text(page) == f"A title\n{long}\n{long}\nThe end"


def test_page_text_by_whole_class_names():
    for name in ("search-results-explained", "social-history", "banner-image"):
        assert html_text.main_text(f'<article><p>One.</p><section class="{name}"><p>Two.</p></section></article>') == "One.\nTwo."
    for name in ("comment-list", "site-footer", "cookie-notice", "ad"):
        assert html_text.main_text(f'<article><p>One.</p><div class="{name}"><p>Two.</p></div></article>') == "One."
    assert html_text.main_text('<article><p>One.</p><article class="comment"><p>I disagree.</p></article></article>') == "One."


def test_page_table_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x</p>", 0), (1, "u", "<p>x</p>", 0), (2, None, None, 1)], "page_id long, url string, html string, text long")
    found = html_text.page_texts(pages).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in found) == [(1, "x", 1), (1, "x", 1), (2, "", 0)]
    assert html_text.page_texts(pages.limit(0)).count() == 0
