"""Held-out accuracy of the learnt jobs, and licence rules on made-up texts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from settlekit.llm import language_fusion, licence_rules, pu_quality, queries

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_quality_holds_on_documents_not_learnt_from(spark):
    labels = queries.table(spark, FOLDER, "labels")
    got = queries.document_quality(spark, FOLDER).join(labels, "doc_id").where("held_out").collect()
    assert len(got) > 50 and sum(r["predicted"] == r["quality"] for r in got) >= 0.95 * len(got)


def test_the_share_of_good_documents_is_estimated():
    rng = np.random.default_rng(3)
    good = rng.normal(size=(4000, 3))
    bad = rng.normal(size=(1000, 3)) + [6, 0, 0]
    model = pu_quality.fit(good[:2000], np.vstack([good[2000:], bad]))
    assert abs(model.prior - 2 / 3) < 0.08
    assert model.scores(good).mean() > 0.8 > 0.2 > model.scores(bad).mean()


def test_wording_tells_texts_of_the_same_shape_apart():
    rng = np.random.default_rng(5)

    def texts(words: str, n: int) -> np.ndarray:
        return np.array([pu_quality.described(" ".join(rng.choice(words.split(), 60)).encode()) for _ in range(n)])

    fair, spam = "river stone cloud bread light house", "bonus crash cheap click prize deals"
    model = pu_quality.fit(texts(fair, 3000), np.vstack([texts(fair, 1500), texts(spam, 1500)]))
    assert model.scores(texts(fair, 200)).min() > model.scores(texts(spam, 200)).max()


def test_odd_texts_have_scores(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (None, "a"), (4, "word " * 50000)], "doc_id long, text string")
    model = pu_quality.fit(np.array([pu_quality.described(b"some good text %d" % i) for i in range(9)]), np.array([pu_quality.described(b"")] * 5))
    got = pu_quality.traits(rows).select("doc_id", pu_quality.score(model).alias("s")).collect()
    assert len(got) == 4 and all(0 <= r["s"] <= 1 for r in got)


def test_text_alone_tells_the_language_of_new_documents(spark):
    docs = queries.table(spark, FOLDER, "documents")
    model = language_fusion.learn(docs.where("doc_id % 2 = 0"))
    none = F.lit(None).cast("string")
    rows = docs.where("doc_id % 2 = 1").select(F.col("doc_id").alias("id"), "text", none.alias("declared"), none.alias("host"),
                                              none.alias("domain"), none.alias("suffix"))
    got = language_fusion.identify(rows, model).join(docs.withColumnRenamed("doc_id", "id"), "id").collect()
    assert sum(r["language"] == r["lang"] for r in got) >= 0.97 * len(got)


def test_other_evidence_decides_for_short_texts(spark):
    docs = queries.table(spark, FOLDER, "documents")
    model = language_fusion.learn(docs)
    rows = [(i, "", None, "h.example.de", "example.de", "de") for i in range(3)] + [
        (10, "", "fr", None, None, None), (11, None, "xx", None, None, None), (12, "漢字仮名" * 40, None, None, None, None)]
    rows += [(20 + i, r["text"], None, "h.example.de", "example.de", "de") for i, r in enumerate(docs.where("lang = 'de'").take(30))]
    df = spark.createDataFrame(rows, "id long, text string, declared string, host string, domain string, suffix string")
    got = {r["id"]: r["language"] for r in language_fusion.identify(df, model).collect()}
    assert [got[i] for i in (0, 1, 2, 10, 12)] == ["de", "de", "de", "fr", "und"] and len(got) == len(rows)
    assert language_fusion.identify(df.limit(0), model).collect() == []


def test_licences_are_found_by_their_sentences(spark):
    s = licence_rules.SENTENCES
    wrapped = s["bsd-grant"].replace(" with or", "\n  with or") + "\n* " + s["bsd-source"] + "\n* " + s["bsd-binary"]
    texts = ["Some prose here.\nReleased under the MIT License.", wrapped, f"{wrapped}\n{s['bsd-names']} More.",
             "Licensed under CC BY-NC 4.0.\nx. This work is licensed under the GNU General Public License, version 3.",
             "The licence of a driver, and a warranty.", None, "", "licensed " * 20000]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = licence_rules.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in got) == [
        (0, "MIT"), (1, "BSD-2-Clause"), (2, "BSD-3-Clause"), (3, "CC-BY-NC-4.0"), (3, "GPL-3.0")]
    assert all(texts[r["doc_id"]][r["start"]:r["end"]].strip() for r in got)


def test_licences_are_named_in_many_ways():
    s = licence_rules.SENTENCES
    named = {
        "SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: (MIT OR Apache-2.0)": ["MIT", "Apache-2.0"],
        "This code is released under the MIT License.": ["MIT"],
        "This code is not released under the MIT License.": [],
        "Content is available under CC BY-SA 3.0.": ["CC-BY-SA-3.0"],
        "Dual licensed under either the GNU GPLv3 or later, or the\n * Apache License,\n * Version 2.0.": ["GPL-3.0-or-later", "Apache-2.0"],
        "Distributed under the GNU Lesser General Public License v2.1": ["LGPL-2.1"],
        "Published under GPL-2.0-only, see below": ["GPL-2.0-only"],
        "   GNU GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n\n Copyright": ["GPL-3.0"],
        "The licence was issued under version 2.0 of the rules.": [],
        "Workers released under the mitigation plan": [],
        f"MIT License\n\nCopyright 2020 Somebody\n\n{s['mit-grant']}\n\n{s['mit-notice']}\n\n{s['mit-as-is']}": ["MIT"],
    }
    assert {t: [found[0] for found in licence_rules.licences(t)] for t in named} == named


def test_sentences_of_a_licence_lie_near_each_other():
    s = licence_rules.SENTENCES
    parts = [s["bsd-grant"], s["bsd-source"], s["bsd-binary"]]
    assert [r[0] for r in licence_rules.licences(f"\n{'other words ' * 20}\n".join(parts))] == ["BSD-2-Clause"]
    assert licence_rules.licences(f"\n{'other words ' * 4000}\n".join(parts)) == []
