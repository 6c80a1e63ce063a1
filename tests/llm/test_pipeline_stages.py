"""Stages of the corpus pipeline on small rows made for the tests."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def test_only_characters_at_the_edges_of_removed_passages_go(spark):
    # Made-up texts; the replacement character stands in the source on purpose.
    passage = "\u00a9" + "the same words stand in both of these documents, always"
    texts = ["first \ufffd text " + passage, "\ufffd \u00e9" + passage[1:] + "\ufffd end", "a \u00e9" + "\u00e9" * 3, "b \u00c9" + passage]
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in enumerate(texts)], SCHEMA)
    found = corpus_pipeline.repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [texts[0], "\ufffd \ufffd end", texts[2], "b \u00c9"]
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_missing_and_clashing_ids_lose_no_document(spark):
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("river", "mill", "road", "town")]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[0]), (5, texts[0] + " end"), (5, texts[1]), (5, texts[1]), (3, texts[2]), (8, texts[2] + " end"), (2, texts[3]), (1, texts[3])]
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in rows], SCHEMA)
    found = [(r["doc_id"], r["text"].split()[0]) for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()]
    assert sorted(found, key=str) == [(1, "town0"), (3, "road0"), (5, "mill0"), (5, "river0"), (None, "mill0"), (None, "river0")]
