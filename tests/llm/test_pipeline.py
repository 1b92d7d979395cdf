"""From documents to packed sequences, on texts made up for the test, rude ones included."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, docs, labels):
    spark.createDataFrame([(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in docs], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_toxic_texts_and_near_copies_do_not_reach_the_sequences(spark, scratch):
    rng = random.Random(11)
    text = lambda rude: " ".join("nastyword" if rude and rng.random() < 0.2 else f"w{rng.randrange(900)}" for _ in range(80))
    docs = [(k, text(k % 4 == 0)) for k in range(600)]
    docs += [(600 + k, docs[k][1] + " more") for k in range(1, 40, 4)] + [(700, None), (701, ""), (702, docs[1][1])]
    write(spark, scratch, docs, [(k, 1, int(k % 4 == 0)) for k in range(400)])
    packed = corpus_pipeline.run(spark, scratch).toPandas()
    assert not {k for k in packed["doc_id"] if k < 600 and k % 4 == 0}
    copies = {600 + k: k for k in range(1, 40, 4)}
    assert all((copy in set(packed["doc_id"])) + (first in set(packed["doc_id"])) <= 1 for copy, first in copies.items())
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048


@pytest.mark.parametrize("docs", [[], [(1, "one text"), (2, None)]])
def test_without_documents_or_labels(spark, scratch, docs):
    write(spark, scratch, docs, [])
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} <= {k for k, _ in docs}
