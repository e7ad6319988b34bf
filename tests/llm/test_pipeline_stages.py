"""Pipeline stages on few, odd and repeated documents, all made up."""

from __future__ import annotations

import os

import pandas as pd
import pytest

import corpus_pipeline as pipeline
from settlekit.llm import common, language_fusion, pu_quality, queries

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
SHARED = "this very line stands in many documents of the corpus"


def document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, len(text or "")


@pytest.mark.parametrize("count", [0, 1, 9])
def test_all_stages_run_on_few_documents(spark, count):
    docs = spark.createDataFrame([document(i, f"plain text number {i} of a small table " * 5) for i in range(count)], SCHEMA)
    for name, stage in pipeline.STAGES:
        docs = pipeline.stored(stage(spark, docs, FOLDER), name.replace(" ", "-"))
    assert (docs.count() > 0) == (count > 0)


def test_documents_of_unknown_language_go_whatever_their_id(spark):
    known = [r for r in queries.table(spark, FOLDER, "documents").select(pipeline.COLUMNS).take(300)]
    noise = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(900))
    odd = [document(None, noise, None, None), document(7, noise, None, None), document(7, known[0]["text"], "en", "web")]
    got = pipeline.known_language(spark, spark.createDataFrame([*map(tuple, known), *odd], SCHEMA), FOLDER).collect()
    assert noise not in {r["text"] for r in got}
    assert sum(r["doc_id"] == 7 and r["text"] == known[0]["text"] for r in got) >= 1


def test_one_of_each_group_stays(spark):
    text = " ".join(str(i * 7919 % 1000) for i in range(300))
    rows = [document(None, text), document(3, text), document(3, text), document(4, "quite another text, said twice"),
            document(4, "quite another text, said twice"), document(4, "one more under the same id")]
    got = pipeline.one_of_each(spark, spark.createDataFrame(rows, SCHEMA), FOLDER).collect()
    assert sorted(r["text"] for r in got) == sorted({r[1] for r in rows})


def test_shared_lines_and_documents_of_nothing_else_go(spark):
    rows = [document(i, f"own words of document {i}\n{SHARED}") for i in range(4)] + [document(None, SHARED), document(2, SHARED), document(5, None)]
    got = {(r["doc_id"], r["text"], r["n_chars"]) for r in pipeline.own_lines(spark, spark.createDataFrame(rows, SCHEMA), FOLDER).collect()}
    assert (3, rows[3][1], len(rows[3][1])) in got and (0, "own words of document 0", 23) in got
    assert not any(doc_id is None or text == SHARED for doc_id, text, _ in got)


def test_a_document_taken_again_is_a_row_of_its_own(spark):
    rows = [document(i, f"a{i} b c d e f", source="small") for i in range(3)] + [document(9 + i, "x y " * 400, source="tall") for i in range(9)]
    got = pipeline.mixed_sources(spark, spark.createDataFrame(rows, SCHEMA), FOLDER).collect()
    assert got and all(len(r["text"].split()) <= 800 for r in got) and {r["source"] for r in got} == {"small", "tall"}


def test_pages_without_a_host_do_not_vouch_for_each_other(spark):
    docs = queries.table(spark, FOLDER, "documents")
    german = [r["text"] for r in docs.where("lang = 'de'").take(40)]
    rows = [(i, None, f"<p>{t}</p>") for i, t in enumerate(german)] + [(99, None, "")]
    pages = language_fusion.page_evidence(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r["id"]: r for r in language_fusion.identify(pages, language_fusion.learn(docs)).collect()}
    assert got[0]["language"] == "de" and got[99]["confidence"] < 0.98


def test_entities_are_read_as_characters(spark):
    page = spark.createDataFrame([(1, "http://a.fr", "caf&eacute;&nbsp;<b>no&#235;l</b>"), (2, None, None)], "page_id long, url string, html string")
    assert [r["text"] for r in language_fusion.page_evidence(page).orderBy("id").collect()] == ["caf\u00e9\u00a0 no\u00ebl ", None]


def test_nothing_to_learn_quality_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pu_quality.traits(none).collect() == []
    traits = pu_quality.traits(spark.createDataFrame([(1, "some text")], "doc_id long, text string"))
    model = pu_quality.learn(traits, none.select("doc_id"))
    assert [r[0] for r in traits.select(pu_quality.score(model)).collect()] == [0.5]


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 100, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 20000) AS text")
    sizes = common.texts(docs).mapInPandas(
        lambda batches: (pd.DataFrame({"size": [b["text"].str.len().sum()]}) for b in batches), "size long")
    found = [r["size"] for r in sizes.collect()]
    assert sum(found) == 10_000_000 and max(found) < 3 << 20
