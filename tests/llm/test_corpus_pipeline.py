"""The corpus pipeline, stage by stage and as a whole, on a small corpus that the test makes up."""

import random

import pytest

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder of documents, labels and benchmark; each kind of document has its own ids."""
    draw = random.Random(12)
    plain = lambda n: " ".join("".join(draw.choices("ka lo mi ne ru so ta vi".split(), k=3)) for _ in range(n))
    texts = {i: f"{plain(60)}." for i in range(120)}
    # "vexoth" stands for an insult, the keys for credentials. All are made up.
    texts |= {i: f"{plain(20)} vexoth {plain(5)} vexoth {plain(20)}" for i in range(200, 260)}
    texts[300] = texts[7]
    texts[301] = f"{texts[8]} more"
    item = plain(14)
    texts[302] = f"{plain(30)} {item} {plain(30)}"
    texts[303] = f"{plain(30)} password = abcdefghijkl {plain(5)}"
    texts |= {304: None, 305: "", 306: " \n "}
    rows = [(i, t, None if i % 9 == 0 else "xx", None, len(t) if t else None) for i, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    save([*rows, rows[3]], DOCUMENT, "documents")
    labels = [(i, int(i >= 200), "clash") for i in texts if i < 300 and i % 5] + [(304, None, None)]
    save(labels, "doc_id long, toxic int, text string", "labels")
    save([(1, item), (2, None)], "item_id long, text string", "benchmark")
    return folder, texts


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_each_stage_takes_out_its_own_documents(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    calm = stages["toxicity"](spark, docs, folder)
    assert calm.columns == docs.columns
    assert ids(calm) == sorted([*(i for i in texts if not 200 <= i < 260), 3])
    single = stages["near_copies"](spark, docs, folder)
    assert single.columns == docs.columns and ids(single) == sorted(set(texts) - {300, 301})
    clean = stages["decontamination"](spark, docs, folder)
    assert clean.columns == docs.columns and ids(clean) == sorted([*(set(texts) - {302}), 3])
    masked = {r.doc_id: r for r in stages["secrets"](spark, docs, folder).collect()}
    assert "password = [SECRET]" in masked[303].text and masked[303].n_chars == len(masked[303].text)
    assert all(masked[i].text == t for i, t in texts.items() if i != 303)
    coded = {r.doc_id: r for r in stages["tokens"](spark, docs, folder).collect()}
    assert len(coded) == len(texts) and coded[304].n_tokens == coded[305].n_tokens == 0
    # This vocabulary marks the ends of words, which its decoder leaves in place.
    assert coded[5].decoded.replace("</w>", "").replace(" ", "") == texts[5].replace(" ", "")


def test_the_whole_pipeline(spark, corpus):
    folder, texts = corpus
    kept = set(texts) - set(range(200, 260)) - {300, 301, 302}
    assert ids(corpus_pipeline.run(spark, folder)) == sorted(kept)


def test_stages_run_without_documents(spark, corpus):
    folder, _ = corpus
    none = spark.createDataFrame([], DOCUMENT)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
