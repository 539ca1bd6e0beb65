"""Stages of the corpus pipeline on small tables made up here."""

from __future__ import annotations

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i}" for i in range(60))


def _docs(spark, texts):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


def _kept(df):
    return sorted((r["doc_id"], r["text"]) for r in df.collect())


def test_language_stage_drops_only_texts_without_letters(spark):
    docs = _docs(spark, [(1, LONG), (2, None), (3, "12 34"), (4, "ª"), (5, "")])
    assert _kept(pipeline.keep_known_languages(spark, docs, "")) == [(1, LONG), (4, "ª")]


def test_line_stage_leaves_shared_lines_to_the_first_document(spark):
    docs = _docs(spark, [(i, f"Shared line\nown {i}") for i in range(30)] + [(30, "shared line"), (31, None)])
    want = [(0, "Shared line\nown 0"), *((i, f"own {i}") for i in range(1, 30))]
    got = pipeline.drop_shared_lines(spark, docs, "").where("text is not null")
    assert _kept(got) == want
    assert all(r["n_chars"] == len(r["text"]) for r in got.collect())


def test_similarity_stage_keeps_one_of_each_group_and_texts_that_share_an_id(spark):
    other = " ".join(f"other{i}" for i in range(60))
    docs = _docs(spark, [(1, LONG), (2, LONG + " more"), (2, other), (3, LONG), (1, LONG), (4, None), (5, "a b")])
    got = pipeline.keep_one_of_similar(spark, docs, "").na.fill("", ["text"])
    assert _kept(got) == [(1, LONG), (2, other), (4, ""), (5, "a b")]


def test_mixing_stage_repeats_whole_documents_up_to_twice(spark):
    docs = _docs(spark, [(i, f"{LONG} {i}") for i in range(40)])
    got = _kept(pipeline.mix_to_targets(spark, docs, ""))
    # One source: its target is one and a half times its own size.
    assert len(got) == 60 and len(set(got)) == 40


def test_packing_stage_gives_a_place_to_every_document(spark):
    docs = _docs(spark, [(1, LONG), (2, None), (3, LONG * 40)])
    rows = pipeline.pack_sequences(spark, docs, "").collect()
    assert {r["doc_id"] for r in rows} == {1, 2, 3}
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    for (s, offset, length), (t, after, _) in zip(places, places[1:]):
        assert after == (offset + length if s == t else 0)
