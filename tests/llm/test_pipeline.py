"""The document pipeline: every stage on planted documents, and a run that
stops. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketloom.llm import near_duplicates, tokens
from marketloom.storage import checkpointed, location

from tests.llm.test_operators import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "the seven blue lanterns of the harbour went out one after another before the storm"


@pytest.fixture(scope="module")
def root(spark):
    rng = random.Random(8)
    texts = {i: " ".join(words(rng, 80, 10**6)) for i in range(30)}
    shared = " ".join(words(rng, 70, 10**6))
    texts |= {100: texts[0], 101: texts[1] + " end", 102: None, 103: "12 34 !?", 104: f"{texts[2][:50]} {ITEM} {texts[3][:50]}"}
    texts |= {200 + i: " ".join([*words(rng, 60, 10**6), shared, *words(rng, 60, 10**6)]) for i in range(3)}
    rows = [(i, t, "en" if i % 3 else None, "own", len(t or "")) for i, t in texts.items()]
    folder = location(spark, "tests", "pipeline_input")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_and_a_run_that_stops(spark, root, monkeypatch):
    folder = location(spark, "tests", "pipeline_run")

    def stopped(*_):
        raise RuntimeError("stopped")

    names = [name for name, _ in corpus_pipeline.STAGES]
    whole = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*whole[:3], (names[3], stopped), whole[4]])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, root, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*((name, stopped) for name in names[:3]), *whole[3:]])
    packed = corpus_pipeline.run(spark, root, folder)

    # Copies, texts without letters and the one with the item are gone.
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*range(30), 200, 201, 202}
    kept = {r.doc_id: r for r in spark.read.parquet(f"{folder}/{names[2]}/*").collect()}
    assert all(kept[i].n_chars == len(kept[i].text) for i in kept)
    assert len(kept[200].text) > len(kept[201].text) + 300 < len(kept[202].text) + 700
    assert kept[0].lang == "en"
    encode = tokens.Encoder(tokens.default_tokenizer()).whole
    ids = {}
    for row in packed.orderBy("doc_id", "piece").collect():
        ids[row.doc_id] = ids.get(row.doc_id, b"") + bytes(row.ids)
    assert ids == {i: encode(kept[i].text) + b"\x02\0\0\0" for i in ids}
    places = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.min("offset").alias("first")).collect()
    assert all(r.length <= 1024 and r.first == 0 for r in places)


def test_documents_without_any_label_stay(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, docs, root)
    assert docs.count() - kept.count() == 2


def test_work_on_near_copies_grows_with_their_number(spark):
    """Most copies are linked; a few are just not alike enough."""
    rng, rows = random.Random(1), {}
    base = words(rng, 120, 10**6)
    for n in (1500, 3000):
        texts = []
        for i in range(n):
            copy = list(base)
            for _ in range(1 if rng.random() < 0.95 else 4):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append((i, " ".join(copy)))
        dealt = []
        blocks = near_duplicates._blocks

        def counted(*args):
            dealt.append(checkpointed(blocks(*args)))
            return dealt[-1]

        near_duplicates._blocks = counted
        try:
            near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 80).count()
        finally:
            near_duplicates._blocks = blocks
        rows[n] = dealt[0].count()
    assert rows[3000] <= 3 * max(rows[1500], 1500)
