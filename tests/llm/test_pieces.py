"""The merge-type vocabulary against the sentencepiece library. All texts are
made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest

from marketloom.llm import jobs, pieces

ODD = [None, "", " ", "   ", "▁", "a▁ b", "two  spaces", " leading", "trailing ", "tab\tand\nline", "\x00", "é文字😀", "é‍", "<s>", "</s> <unk> <0x0A>"]


@pytest.fixture(scope="module")
def model():
    return pieces.coder(pieces.default_model())


def texts():
    rng = random.Random(2)
    letters = " ▁\n\tabcdeéß中文😀́thein"
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(400)]
    return [*ODD, *made, "no end " * 30_000, "x" * 20_000, "ab" * 10_000]


def ids(row):
    return np.array(row, dtype="<u4").tobytes()


def test_encode_and_decode_match_the_library(model, monkeypatch):
    monkeypatch.setattr(pieces, "CHUNK_CHARS", 50)
    monkeypatch.setattr(pieces, "KEPT_WORDS", 100)
    made = [text or "" for text in texts()]
    for text, got in zip(made, model.encode(made), strict=True):
        expected = model.library.encode(text, add_bos=True, add_eos=True)
        assert got == ids(expected), text
        assert model.encode([text]) == [got]
        assert model.decode(ids(expected)) == model.library.decode(expected), text


def test_decode_of_any_ids(model):
    rng = random.Random(4)
    for _ in range(2000):
        row = [rng.choice([rng.randrange(32000), rng.randrange(300), 28705, 259]) for _ in range(rng.randrange(20))]
        assert model.decode(ids(row)) == model.library.decode(row), row


def test_documents(spark, model):
    rows = [(i, t, "x", "y") for i, t in enumerate([*texts(), "again", "again"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, agrees string").repartition(3)
    decoded = pieces.decode(pieces.encode(docs, pieces.default_model()), pieces.default_model())
    got = {r.doc_id: (r.ids, r.agrees, r.text) for r in decoded.collect()}
    for i, text, *_ in rows:
        expected = model.library.encode(text or "", add_bos=True, add_eos=True)
        assert got[i] == (ids(expected), True, model.library.decode(expected))
    assert pieces.encode(docs.limit(0), pieces.default_model()).count() == 0


def test_digests_of_a_table(spark, model):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.piece_digests(spark, root).collect()}
    rows = jobs.documents(spark, root).select("doc_id", "text").collect()
    assert len(got) == len({r.doc_id for r in rows})
    for row in rows:
        expected = model.library.encode(row.text or "", add_bos=True, add_eos=True)
        text = model.library.decode(expected).encode()
        want = (len(expected), hashlib.sha256(ids(expected)).hexdigest(), hashlib.sha256(text).hexdigest())
        assert got[row.doc_id] == want
