"""Each operator against a direct computation over small rows made up here."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from verdant.llm import (
    fingerprints,
    language,
    lines,
    mixing,
    packing,
    page_text,
    passages,
    similar_sets,
    url_rules,
    vectors,
)
from verdant.llm.storage import word_count
from verdant.llm.suffixes import suffix_array

WORDS = "amber birch cedar dune ember fjord grove heath inlet joint knoll larch mesa night oasis".split()


def _texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, null and odd ones."""
    rng = random.Random(3)
    texts: list[str | None] = []
    for _ in range(40):
        words = rng.choices(WORDS, k=rng.randint(1, 160))
        texts.append(" ".join(words))
        if rng.random() < 0.5:
            changed = words[:]
            changed[rng.randrange(len(words))] = "other"
            texts.append(" ".join(changed))
    return [*texts, texts[0], (texts[3] or "").upper(), None, "", " \n", "é" * 200, "x " * 9000, "ein Wort"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, 1.5) for i, t in enumerate(_texts())]
    rows.append(rows[5])
    # The last column has the name of a result.
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_bytes double"
    ).repartition(3)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_suffix_array_equals_sorted_suffixes():
    rng = np.random.default_rng(1)
    for size, letters in [(0, 1), (1, 1), (40, 1), (300, 2), (900, 200)]:
        text = rng.integers(0, letters, size).astype(np.uint8)
        data = text.tobytes()
        assert suffix_array(text, size).tolist() == sorted(range(size), key=lambda i: data[i:])


def test_repeated_passages_equal_a_direct_search(docs, rows):
    first: dict[bytes, int] = {}
    for i, text in sorted(rows):
        data = text.encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], i)
    want = Counter()
    for i, text in rows:
        data = text.encode()
        gone = np.zeros(len(data) + 2, dtype=bool)
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < i:
                gone[k + 1 : k + 51] = True
        kept = bytes(b for b, g in zip(data, gone[1:-1]) if not g)
        want[i, len(data), int(gone.sum()), int((gone[1:] > gone[:-1]).sum()), kept] += 1
    got = passages.remove_repeated_passages(docs).collect()
    assert Counter((*r[:4], bytes(r[4])) for r in got) == want


def test_repeated_passages_do_not_depend_on_shard_sizes(docs, monkeypatch):
    want = Counter((*r[:4], bytes(r[4])) for r in passages.remove_repeated_passages(docs).collect())
    for name, size in [("PORTION", 16), ("SHARD", 20_000)]:
        monkeypatch.setattr(passages, name, size)
        got = passages.remove_repeated_passages(docs).collect()
        assert Counter((*r[:4], bytes(r[4])) for r in got) == want


def test_similar_texts_equal_all_pairs(docs, rows):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text.replace("É", "é").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = [i for i, _ in rows]
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = min(label[a], label[b])
    want = Counter((i, len(s), c) for (i, _), s, c in zip(rows, sets, label))
    linked = similar_sets.link_similar_texts(docs)
    assert Counter(map(tuple, linked.drop("text_hash", "is_first").collect())) == want
    firsts = {r["doc_id"] for r in linked.where("is_first").collect()}
    assert firsts == {r["component_id"] for r in linked.collect()}


def test_common_lines_go_everywhere_or_stay_once(spark):
    texts = [" Shared LINE\nown 1", "shared line \n\nown 2", "x\nshared line", None, "", "own 2"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in lines.drop_common_lines(df, min_docs=3).collect()}
    assert [got[i]["kept_text"] for i in range(6)] == ["own 1", "\nown 2", "x", "", "", "own 2"]
    assert [got[i]["n_dropped"] for i in range(6)] == [1, 1, 1, 0, 0, 0]
    once = lines.drop_common_lines(df, min_docs=3, keep_first=True)
    assert [r["doc_id"] for r in once.where("n_dropped = 0").orderBy("doc_id").collect()] == [0, 3, 4, 5]


def test_first_of_many_documents_keeps_a_common_line(spark):
    df = spark.range(200).selectExpr("id doc_id", "concat('shared\\n', id) text")
    # Another text with the smallest id: only one of the two keeps the line.
    df = df.union(spark.createDataFrame([(0, "shared\nother")], df.schema))
    once = lines.drop_common_lines(df, min_docs=10, keep_first=True)
    assert [r["doc_id"] for r in once.where("n_dropped = 0").collect()] == [0]


def test_urls_get_the_longest_rule(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/x", "allow")],
        "host string, path string, verdict string",
    )
    urls = {
        "http://A.com/xy?q": ("a.com/x", "block"),
        "http://b.a.com/x": ("b.a.com/x", "allow"),
        "http://a.com/y#z": ("com/", "allow"),
        "http://a.com": (None, "block"),
        "a.com/x": (None, "block"),
        "": (None, "block"),
        None: (None, "block"),
    }
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, rule int")
    got = url_rules.judge_urls(pages, rules, default="block").collect()
    assert {r["url"]: (r["rule"], r["verdict"]) for r in got} == urls
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert url_rules.judge_urls(pages, rules.limit(0)).where("rule is null").count() == len(urls)


def test_page_text_keeps_the_article_only():
    page = (
        "<html><body><header>Site</header><nav>Menu</nav><article><h1>A &amp; B</h1><p>One<b>two</b>"
        "<div class='ad'>Buy<div>now</div></div><p>Three.</p><script>'</p>'</script></article>"
        "<div id=comments>Nice</div><footer>End"
    )
    assert page_text.main_text(page) == "A & B Onetwo Three."
    body = "word " * 60
    assert page_text.main_text(f"<p>{body}</p><p>{body}</p>") == f"{body}{body}".strip()
    assert page_text.main_text(None) == page_text.main_text("") == ""


def test_page_text_keeps_all_lines_between_surge_and_dive():
    body = "word " * 60
    menu = "".join(f"<li><a href=/{w}>{w}</a></li>" for w in WORDS)
    items = [f"item {i} of a short list" for i in range(6)]
    inner = "".join(
        ["<h1>Title</h1><p>By someone</p><p>Today</p>", f"<p>{body}</p><ul>"]
        + [f"<li>{item}</li>" for item in items]
        + [f"</ul><p><a href=/x>A linked paragraph</a></p><p>{body}</p><p>One.</p><p>Two.</p><p>Three.</p>"]
    )
    want = " ".join(
        ["Title By someone Today", body.strip(), *items, "A linked paragraph", body.strip(), "One. Two. Three."]
    )
    assert page_text.main_text(f"<ul>{menu}</ul><div>{inner}</div><ul>{menu}</ul>") == want
    assert page_text.main_text(f"<ul>{menu}</ul><article>{inner}</article><p>Imprint</p>") == want
    # A teaser marked as an article does not stand for the page.
    teaser = "<article>Read this next</article>"
    assert page_text.main_text(f"<div>{inner}</div><ul>{menu}</ul>{teaser}") == want
    assert page_text.main_text("<p>a</p>" * 30) == " ".join("a" * 30)
    assert page_text.main_text(f"<ul>{menu}</ul>") == ""


def test_page_text_goes_by_what_markup_means():
    long = "A sentence that is long enough to count as the text of an article. " * 2
    text = long.strip()

    def around(inner: str) -> str:
        return f"<body><nav>Menu</nav><div><p>{long}</p>{inner}<p>{long}</p></div><footer>Imprint</footer>"

    for kept in ("<p class='share-price'>12 Euro</p>", "<h2 id=related-work>12 Euro</h2>", "<p>12 <a>Euro</a>"):
        assert page_text.main_text(around(kept)) == f"{text} 12 Euro {text}"
    for dropped in ("<div class='share-buttons'>Mail</div>", "<p class=ad>Buy", "<ul id='related-posts'><li>x<li>y</ul>"):
        assert page_text.main_text(around(dropped)) == f"{text} {text}"
    # An element left open ends with the one around it.
    assert page_text.main_text(around("<section><aside><p>Buy</section>")) == f"{text} {text}"
    assert page_text.main_text(around("12 <span class=ad>Buy <span>it</span></span>Euro")) == f"{text} 12 Euro {text}"


def test_page_text_does_not_need_an_article_tag(sf001):
    pages = pd.read_parquet(f"{sf001}/pages.parquet")["html"]
    bare = pages.str.replace(r"</?article[^>]*>", "", regex=True)
    assert (pages.map(page_text.main_text) == bare.map(page_text.main_text)).all()


def test_language_of_mixed_and_empty_texts(spark):
    two = {"aa": "lopo mopo topo lomo", "bb": "krix wrix zrik xirk"}
    rows = [(f"{text} {i}", lang) for lang, text in two.items() for i in range(30)]
    model = language.fit_languages(spark.createDataFrame([*rows, (None, "aa")], "text string, lang string"))
    texts = [two["aa"], two["bb"], None, "", "12 !"]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, score int")
    got = {r["text"]: r["lang_pred"] for r in language.identify_languages(df, model).collect()}
    assert [got[t] for t in texts] == ["aa", "bb", "und", "und", "und"]
    mixture = model.mixture(two["aa"] * 30 + two["bb"] * 10)
    assert 0.6 < mixture["aa"] < 0.9 and abs(sum(mixture.values()) - 1) < 1e-6


def test_packing_keeps_every_token_in_its_place(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, capacity=64, keep_ids=True).toPandas()
    want = Counter()
    for i, text in rows:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        want.update((i, k // 64, tuple(ids[k : k + 64])) for k in range(0, len(ids), 64))
    ids = [tuple(np.frombuffer(x, "<u4").tolist()) for x in pieces["ids"]]
    assert Counter(zip(pieces["doc_id"], pieces["piece"], ids)) == want
    placed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    ends = placed.cumsum()
    assert (ends - pieces["length"] == pieces["offset"]).all() and ends.max() <= 64
    # No more sequences than best fit takes, longest pieces first.
    room: list[int] = []
    for length in sorted(pieces["length"], reverse=True):
        fitting = [r for r in room if r >= length]
        if fitting:
            room.remove(min(fitting))
        room.append((min(fitting) if fitting else 64) - length)
    assert len(placed) <= len(room)


def test_texts_that_name_special_tokens_are_encoded_as_the_tokenizer_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.Tokenizer.from_file(path)
    encoder = packing.WordEncoder(open(path, encoding="utf-8").read())
    for text in ["one <|endoftext|> two", "x<|EndOfText|>y", "<|startoftext|>", "a < b | c"]:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def _fewest_sequences(lengths: tuple[int, ...], capacity: int) -> int:
    """By trying every sequence for every piece."""
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted(r - length * (i == k) for i, r in enumerate(room) if i == k or r < capacity))
            for room in ((*state, capacity) for state in states)
            for k in range(len(room))
            if room[k] >= length
        }
    return min(map(len, states))


def test_packing_takes_as_few_sequences_as_possible():
    rng = random.Random(11)
    # Best fit alone takes three sequences of ten for these.
    assert [times for _, times in packing.fill_sequences({4: 2, 3: 4}, 10)] == [2]
    for _ in range(60):
        counts = Counter(rng.randint(3, 14) for _ in range(9))
        plan = packing.fill_sequences(counts, 20)
        used = Counter()
        for filling, times in plan:
            assert sum(k * n for k, n in filling.items()) <= 20
            used.update({k: n * times for k, n in filling.items()})
        assert used == counts
        fewest = _fewest_sequences(tuple(counts.elements()), 20)
        assert sum(times for _, times in plan) == fewest


def test_sources_come_near_their_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 4 else None, "w " * (1 + i % 7 * (1 + i % 4))) for i in range(2000)]
    df = spark.createDataFrame([*rows, (3, "s3", None)], "doc_id long, source string, text string")
    mixed = mixing.mix_sources(df, word_count(F.col("text")), F.lit(1.0)).select("doc_id", "source", "mix.*")
    again = mixing.mix_sources(df.repartition(5), word_count(F.col("text")), F.lit(1.0))
    assert sorted(mixed.select("doc_id", "taken").collect()) == sorted(again.select("doc_id", "mix.taken").collect())
    got = mixed.groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken")).toPandas()
    assert abs(got["taken"] - got["target"]).max() <= 2
    # Shares by hand: raise all sources together, stop each at twice its size.
    got["order"] = got["source"].fillna("~")
    got = got.sort_values("order").reset_index()
    weight, most = [3, 1, 2, 3], 2 * got["source_size"]
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(m, level * w) for m, w in zip(most, weight))
        low, high = (level, high) if total < 1.5 * got["source_size"].sum() else (low, level)
    assert np.allclose(got["target"], [min(m, low * w) for m, w in zip(most, weight)])


def test_vector_links_against_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 32))
    near = base[:60] + 0.08 * rng.normal(size=(60, 32))
    data = np.concatenate([base, near, base[:3], np.zeros((1, 32))])
    rows = [(i, v) for i, v in enumerate(data.tolist())]
    rows += [(900, None), (901, [float("nan")] * 32), (902, [None] * 32), (903, [1.0])]
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    unit = data[:-1] / np.linalg.norm(data[:-1], axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    links = got.set_index("vec_id")["n_links"]
    found = links.loc[range(len(want))].to_numpy()
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum()
    assert (links.loc[[213, 900, 901, 902, 903]] == 0).all()


@pytest.mark.parametrize("common", [0.9, 0.97])
def test_vectors_with_a_common_direction_keep_their_links(spark, common):
    rng = np.random.default_rng(6)
    own = rng.normal(size=(600, 64))
    # Near ones come in right above the threshold.
    turn = 1 - 0.09 / (1 - common**2) if common < 0.95 else 0.5
    own = np.concatenate([own, turn * own + (1 - turn**2) ** 0.5 * rng.normal(size=own.shape)])
    own[:, 0] = 0
    own *= (1 - common**2) ** 0.5 / np.linalg.norm(own, axis=1, keepdims=True)
    own[:, 0] = common
    df = spark.createDataFrame(list(enumerate(own.tolist())), "vec_id long, embedding array<double>")
    want = (own @ own.T >= 0.9).sum() - len(own)
    found = vectors.link_vectors(df).agg(F.sum("n_links")).first()[0]
    assert 0.95 * want <= found <= want


def test_vectors_of_every_length_link(spark):
    rng = np.random.default_rng(8)
    long, short = rng.normal(size=(700, 48)).tolist(), rng.normal(size=(40, 24)).tolist()
    rows = list(enumerate(long + long[:5] + short + short[:9] + [[1.0], [2.0], [-1.0], [3.0, 1.0]]))
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    got = got.set_index("vec_id").sort_index()
    assert got["n_links"].tolist() == [
        *[1] * 5, *[0] * 695, *[1] * 5, *[1] * 9, *[0] * 31, *[1] * 9, 1, 1, 0, 0
    ]
    assert got.loc[[700, 745, 754, 755], "component_id"].tolist() == [0, 705, 754, 754]


def test_tables_stay_few_where_vectors_are_close():
    # Embeddings with a mean of length 0.9: the threshold lies at a wide angle.
    flip = np.arccos((0.9 - 0.81) / 0.19) / np.pi
    for n in (1_000, 1_000_000):
        width, tables = vectors.table_layout(n, 64, flip)
        assert (width + 1) * tables <= 1_500
        met = sum(math.comb(width, k) * flip**k * (1 - flip) ** (width - k) for k in range(min(width, 2) + 1))
        assert 1 - (1 - met) ** tables >= 0.97


def test_fingerprints_of_edits(docs, rows):
    got = fingerprints.compare_with_edits(docs).toPandas()
    assert len(got) == len(rows)
    one = fingerprints.digest(" ".join(WORDS * 20).encode())
    assert fingerprints.likeness(one, one) == 1.0
    texts = dict(rows)
    prints = {}
    for row in got.itertuples():
        assert prints.setdefault(texts[row.doc_id], row.fingerprint) == row.fingerprint
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1


def test_fingerprints_read_all_of_a_short_text():
    rng = random.Random(4)
    for size in range(10, 110, 10):
        for _ in range(10):
            opening = " ".join(rng.choices(WORDS, k=60))[:size].encode()
            one, two = (fingerprints.digest(opening + end) for end in (b" to the north", b" by the south"))
            assert fingerprints.likeness(one, two) < 1
    # Texts of few symbols have no ordinary window.
    runs = [fingerprints.digest(b"-" * n) for n in (100, 300)]
    assert fingerprints.likeness(*runs) < 1


@pytest.mark.parametrize(
    "apply",
    [
        passages.remove_repeated_passages,
        similar_sets.link_similar_texts,
        lines.drop_common_lines,
        fingerprints.compare_with_edits,
        lambda df: mixing.mix_sources(df, word_count(F.col("text")), F.lit(1.0)),
        lambda df: language.identify_languages(df, language.fit_languages(df)),
        lambda df: page_text.extract_main_text(df, "text", "main"),
        lambda df: vectors.link_vectors(df.selectExpr("doc_id vec_id", "array(0.0) embedding")),
    ],
)
def test_empty_tables_give_empty_results(docs, apply):
    assert apply(docs.limit(0)).count() == 0
