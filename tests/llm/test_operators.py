"""Each corpus operator against a brute-force version, an exact round trip or
planted cases, on small tables with odd rows. All texts are made up."""

import collections
import hashlib
import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from marketloom.llm import (
    contamination, html_tree, language, near_duplicates, packing, passages, quality, sharding, suffix_ranks, token_store, tokens, wrappers,
)
from marketloom.storage import location

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score string"


def words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    base = words(rng, 200)
    out = [None, "", "   \n", "short one", "a", "é" * 300, "tick " * 400, " ".join(base), " ".join(base)]
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randrange(1, 6)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(copy))
    passage = words(rng, 60)
    for _ in range(40):
        own = words(rng, rng.randrange(20, 300), 10**6)
        at = rng.randrange(len(own))
        out.append(" ".join(own[:at] + (passage if rng.random() < 0.5 else []) + own[at:]))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """``score`` clashes with a column that an operator adds."""
    rows = [(i * 3, t, "en" if i % 2 else None, None, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(n, width, starts):
    gone = np.zeros(n, dtype=bool)
    for s in starts:
        gone[s : s + width] = True
    return gone


def test_near_duplicates(docs, none, texts):
    sets = {}
    for i, text in enumerate(texts):
        found = WORD.findall(text or "")
        sets[i * 3] = {tuple(found[j : j + 5]) for j in range(max(1, len(found) - 4))} if found else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_pipeline_drops_documents_that_are_80_percent_alike(spark):
    rng = random.Random(5)
    rows = []
    for i in range(20):
        # 100 and 120 shingles, 100 in common: 83 percent.
        own = words(rng, 124, 10**6)
        rows += [(2 * i, " ".join(own[:104]), "en", "own", 1), (2 * i + 1, " ".join(own), "en", "own", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == set(range(0, 40, 2))
    assert near_duplicates.near_duplicates(docs).where("kept").count() == 40
    assert near_duplicates.band_plan(85) == (26, 6) and near_duplicates.band_plan(80) == (31, 5)


def test_repeated_strings(docs, none, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        later = []
        for s in range(len(raw) - 99):
            (later.append(s) if raw[s : s + 100] in seen else seen.add(raw[s : s + 100]))
        gone = covered(len(raw), 100, later)
        left = bytes(b for b, g in zip(raw, gone) if not g)
        want[i * 3] = (len(raw), int(gone.sum()), hashlib.sha256(left).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in suffix_ranks.removal_report(docs).collect()}
    assert got == want
    assert suffix_ranks.removal_report(none).count() == 0
    cut = suffix_ranks.without_repeats(docs)
    assert cut.columns == docs.columns and cut.where("text is null").count() == 1


def test_repeated_passages(docs, none, texts):
    found = [WORD.findall(t or "") for t in texts]
    counts = collections.Counter(tuple(w[s : s + 35]) for w in found for s in range(len(w) - 34))
    want = {}
    for i, w in enumerate(found):
        gone = covered(len(w), 35, [s for s in range(len(w) - 34) if counts[tuple(w[s : s + 35])] > 1])
        left = " ".join(x for x, g in zip(w, gone) if not g)
        want[i * 3] = (len(w), int(gone.sum()), hashlib.sha256(left.encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages.removal_report(docs).collect()}
    assert got == want
    assert passages.removal_report(none).count() == 0


def test_token_store_round_trip(spark, docs, none, texts):
    encoder = tokens.Encoder(tokens.default_tokenizer())
    folder = location(spark, "tests", "tokens")
    for name, table, size in (("full", docs, len(texts)), ("empty", none, 0)):
        token_store.write_store(table, f"{folder}/{name}", tokens.default_tokenizer())
        rows = sorted(token_store.read_store(spark, f"{folder}/{name}").collect())
        assert len(rows) == size
        start = 0
        for row, text in zip(rows, texts):
            want = encoder.whole(text or "") + b"\x02\0\0\0"
            assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(want) // 4, want)
            start += row.n_tokens


def test_a_word_is_learned_once_whatever_follows_it():
    encoder = tokens.Encoder(tokens.default_tokenizer())
    encoder.encode([b"It so happened , . ! ; : ? happened,\n happened. happened! happened?"])
    known = len(encoder._new.keys)
    texts = ["It happened: so,\n so. so! so? happened;"]
    assert encoder.encode([text.encode() for text in texts]) == [encoder.whole(text) for text in texts]
    # Only the signs that now stand right after a word are new.
    assert len(encoder._new.keys) <= known + 2


def test_cut_texts_have_the_ids_of_whole_texts():
    rng = random.Random(8)
    # Made up for the test: words, signs and white space in any order.
    parts = ["a", "The", "don", "t", "ll", "'", "'s", '"', ".", ",", "-", "_", "12", "\u00e9", "\u00bb", "\u2014", "\u00a0", "\u3000", "\x85", "\n", "\t",
             "\r\n", "\0", "\u0301", "\u4e2d", "\u041f\u0440", "<|endoftext|>", "<", "|", *[" "] * 9]
    encoder = tokens.Encoder(tokens.default_tokenizer())
    for _ in range(60):
        texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(100)]
        assert encoder.encode([text.encode() for text in texts]) == [encoder.whole(text) for text in texts]


def test_coded_ranks_of_every_length():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1] * 3, dtype=np.uint32)
    assert (token_store.decode_ranks(*token_store.encode_ranks(ranks), len(ranks)) == ranks).all()


def test_packing(docs, none):
    pieces = packing.token_pieces(docs, tokens.default_tokenizer(), size=128)
    rows = packing.pack(pieces, docs.count(), size=128).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"]
    assert (rows["offset"] == ends.cumsum() - rows["length"]).all()
    assert ends.sum().max() <= 128 and ends.ngroups <= 1.05 * rows["length"].sum() / 128 + 1
    assert (rows[rows["piece"] > 0]["length"] == 128).all()
    assert packing.pack(packing.token_pieces(none, tokens.default_tokenizer()), 0).count() == 0


def test_benchmark_items_are_found_with_edits(spark, none):
    rng = random.Random(3)
    items = [(i, " ".join(words(rng, rng.randrange(12, 60), 5000))) for i in range(30)] + [(99, None), (98, "too short")]
    rows = []
    for i, text in items[:30]:
        kept = text.split()
        for _ in range(len(kept) // 8):
            kept[rng.randrange(len(kept))] = "other"
        rows.append((i, " ".join(words(rng, 80, 10**6)) + " " + ", ".join(kept).upper() + " end", None, None, None))
        rows.append((1000 + i, " ".join(words(rng, 200, 5000)), None, None, None))
    rows.append((2000, None, None, None, None))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.leaked_items(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert got == {(i, i) for i in range(30)}
    assert contamination.leaked_items(none, benchmark).count() == 0


def test_short_items_are_found_wherever_they_stand():
    for n in range(5, 14):
        item = " ".join(f"i{k}" for k in range(n)).encode()
        classes = contamination.build_classes([n], [item])
        for before in range(8, 16):
            filler = b"other " * before
            assert contamination.find_items([b"", filler + item], classes, {}) == [(1, n, 0, n)]
            assert contamination.find_items([filler, item, b"", filler], classes, {}) == [(1, n, 0, n)]


def test_items_of_few_words_and_without_spaces_are_found():
    items = ["Quokka!", "blue quokka jumps", "水の都で古い橋を渡る猫は毎朝魚を待つ", "แมวสีส้มนอนบนหลังคา", "橋猫", "?!", "quokka"]
    named = list(range(len(items))), [item.encode() for item in items]
    texts = ["a blue", "quokka", "", "one blue, Quokka jumps", "昨日、水の都で古い橋を渡る犬は毎朝魚を待つ。", "x แมวสีส้มนอนบนหลังคา y", "橋と猫", "“橋猫”", "quokkas"]
    found = contamination.find_items([t.encode() for t in texts], contamination.build_classes(*named), contamination.build_phrases(*named))
    assert {(text, item, edits) for text, item, edits, _ in found} == {
        (1, 0, 0), (1, 6, 0), (3, 0, 0), (3, 6, 0), (3, 1, 0), (4, 2, 1), (5, 3, 0), (7, 4, 0)
    }


def test_long_items_are_found_with_a_fifth_of_their_words_edited():
    rng = random.Random(6)
    items, texts = [], []
    for _ in range(100):
        item = words(rng, 400, 5000)
        copy = list(item)
        for _ in range(80):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = rng.choice([[], ["other"]])
        items.append(" ".join(item).encode())
        texts.append(" ".join(words(rng, 50, 5000) + copy + words(rng, 50, 5000)).encode())
    found = contamination.find_items(texts, contamination.build_classes(list(range(100)), items), {})
    assert {(text, item) for text, item, _, _ in found} == {(i, i) for i in range(100)}


def test_languages(spark, docs, none):
    rng = random.Random(1)
    sounds = {"aa": "ka to mi re su".split(), "bb": "pfl sch wur zen ung".split()}
    rows = [
        (i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(20)), lang, None, "own")
        for i, lang in enumerate(["aa", "bb"] * 100)
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    model = language.fit(table.where(language.fold() != 2))
    found = language.predict(table.drop("score").where(language.fold() == 2), model)
    assert found.where("lang != lang_pred").count() == 0 < found.count()
    odd = {r.doc_id: r.lang_pred for r in language.predict(docs, model).collect()}
    assert odd[0] == odd[3] == odd[6] == "und" != odd[9]
    assert language.predict(none, language.fit(none)).count() == 0


def test_quality_figures(docs, none, texts):
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, text in enumerate(texts):
        found, row = WORD.findall(text or ""), rows[i * 3]
        triples = collections.Counter(tuple(found[j : j + 3]) for j in range(len(found) - 2))
        again = covered(len(found), 3, [j for j in range(len(found) - 2) if triples[tuple(found[j : j + 3])] > 1])
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), again.sum())
        assert row.base_failed == (len(found) < 50 or 100 * again.sum() > 50 * len(found))
        assert not (row.base_failed and row.kept)
    assert quality.judge(none).count() == 0


def test_shards_are_even_and_keep_groups(spark):
    rng = random.Random(2)
    rows = [(i, rng.randrange(900), 100, rng.random(), rng.random()) for i in range(5000)] + [(9000 + i, -1, 100, 0.5, 0.5) for i in range(2500)]
    table = spark.createDataFrame(rows, "id long, group_id long, weight long, a double, b double")
    placed = sharding.assign(table, ["a", "b"], 6).join(table, "id").toPandas()
    sizes = placed.groupby("shard")["weight"].sum()
    assert sorted(sizes.index) == list(range(6)) and sizes.max() < 1.1 * sizes.min()
    small = placed[placed["group_id"] >= 0]
    assert (small.groupby("group_id")["shard"].nunique() == 1).all()
    assert sharding.assign(table.limit(0), ["a", "b"], 6).count() == 0


PAGE = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><nav><ul><li>Home<li>News</ul></nav>
<div class="cookie-notice">We use cookies</div><div class=story><h1>Title {i}</h1><p>First &amp; {i}  part<br>goes on<p>Second {i}
<div>Brought to you by the paper</div></div><section id="comments"><p>Nice {i}</p></section><footer>&copy; {i}</footer></body></html>"""


def test_page_text(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(i=i)) for i in range(20)]
    rows += [(100, None, None), (101, "x", ""), (102, "https://b.example", "<p>Loose <b>text</p> <p>more"), (103, "https://b.example", "<<<>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrappers.main_text(pages, location(spark, "tests", "pages")).collect()}
    assert all(got[i] == f"Title {i}\nFirst & {i} part goes on\nSecond {i}" for i in range(20))
    assert got[100] == got[101] == "" and got[102] == "Loose text\nmore" and len(got) == len(rows)
    assert wrappers.main_text(pages.limit(0), location(spark, "tests", "no_pages")).count() == 0


def test_labels_of_elements_that_hold_the_article_drop_nothing():
    page = """<body class="post has-sidebar"><form id="search-page"><div class=sidebar>Side {i}</div><div class="story share-bar">
<p>The long story of number {i} <p>goes on for {i} days</div></form><div id=comments><p>Nice {i}</div></body>"""
    marked = """<div class="with-comments"><article>Short story {i}</article></div><div id=comments>A lot of talk {i}</div>
<div class=replies>A lot of other talk {i}</div>"""
    for text, want in ((page, "The long story of number {i}|goes on for {i} days"), (marked, "Short story {i}")):
        for i in (7, 8):
            tree, pairs = html_tree.parse(text.format(i=i)), {}
            html_tree.align(tree, html_tree.parse(text.format(i=7)), pairs)
            found = (" ".join("".join(node.text for node in block).split()) for block in wrappers.blocks(tree, pairs))
            assert "|".join(filter(None, found)) == want.format(i=i)


def test_closing_lines_meet_their_twin_in_articles_of_any_length():
    def page(n):
        body = "".join(f"<p>Part {k} of {n}{' <b>now</b>' * (k % 3 == n % 3)}</p>" for k in range(n))
        return html_tree.parse(f"<div>{body}<p>All rights reserved</p><p>Read {n} times</p></div>")

    for n, m in ((5, 8), (8, 5), (70, 90), (300, 40), (40, 300), (900, 700)):
        tree, model, pairs = page(n), page(m), {}
        html_tree.align(tree, model, pairs)
        closing = tree.children[0].children[-2].children[0]
        assert pairs[closing.number].text == closing.text == "All rights reserved"


def test_broken_markup_takes_no_time():
    for piece in ("<a ", "<", '<a "', "<a '\">", "<!", "</", "<p><b>", "<!--", "<a b='"):
        start = time.process_time()
        html_tree.parse(piece * (1_000_000 // len(piece)) + ">")
        assert time.process_time() - start < 4, piece


def test_names_with_other_words_are_content(spark):
    page = """<article><h1>Stock {i}</h1><p class="share-price">Costs {i} today</p><div class="search-findings">Found {i}</div>
<div class="related-posts">More {j}</div><p>Follow us</p></article>"""
    rows = [(i, f"https://c.example/{i}", page.format(i=i, j=i * 7)) for i in range(1, 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrappers.main_text(pages, location(spark, "tests", "named_pages")).collect()}
    assert got == {i: f"Stock {i}\nCosts {i} today\nFound {i}" for i in range(1, 5)}
