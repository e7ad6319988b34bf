"""Language identification from all that is known of a text.

The likelihood of the text under each language is combined, by Bayes' rule,
with the language that its markup declares, the suffix of its address and a
prior for its host. Host priors lean on those of the host's domain and of the
whole corpus as far as the host has few texts."""

from __future__ import annotations

import html
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from settlekit.functions.joins import join_counted
from settlekit.llm.common import about, bound_batches
from settlekit.session import stored

SLOTS = 1 << 16
# Documents that the character statistics are learnt from, at most about.
EXAMPLES = 1 << 14
# A text counts as this many independent observations at most.
EVIDENCE = 40
# The weight of the wider group's prior, in texts.
LEAN = 5.0
# How often a declared language is right, as a start.
TRUST = 0.8
UNKNOWN = "und"

# Lower-case letters stay, A to Z are lowered, bytes of other letters stay;
# all else separates words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def trigrams(text: bytes) -> np.ndarray:
    """Slots of all byte triples of a text's letters."""
    b = np.frombuffer(b" " + b" ".join(text.translate(LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    return (b[:-2] * 40503 + b[1:-1] * 2057 + b[2:] * 131) % SLOTS


@dataclass(frozen=True)
class Characters:
    """Log-likelihoods of byte triples by language; the last language is
    ``UNKNOWN``, under which all triples are equally likely."""

    languages: list[str]
    table: np.ndarray

    def posterior(self, text: bytes) -> np.ndarray:
        """Probabilities of the languages by the text alone. Neighbouring
        triples depend on each other, so long texts are not fully counted."""
        found = trigrams(text)
        total = self.table[found].sum(axis=0, dtype=np.float64) if len(found) > 2 else np.zeros(len(self.languages))
        total = total * min(1.0, EVIDENCE / max(1, len(found)))
        odds = np.exp(total - total.max())
        return odds / odds.sum()


def learn(docs: DataFrame, examples: int = EXAMPLES) -> Characters:
    """Learn from about ``examples`` whole documents (doc_id, text, lang) with
    a known language. Without any, no language is known. The driver gets a table
    per language and task."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, text in zip(b["lang"], b["text"]):
                seen[lang] = seen.get(lang, 0) + np.bincount(trigrams(text), minlength=SLOTS)
        if seen:
            yield pd.DataFrame({"lang": list(seen), "counts": [c.astype("<i8").tobytes() for c in seen.values()]})

    bound_batches(docs)
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = about(known, "doc_id", examples).select("lang", F.col("text").cast("binary").alias("text")).repartition(8)
    totals: dict[str, np.ndarray] = {}
    for r in rows.mapInPandas(count, "lang string, counts binary").toLocalIterator():
        totals[r["lang"]] = totals.get(r["lang"], 0) + np.frombuffer(r["counts"], "<i8")
    languages = sorted(totals)
    table = np.full((SLOTS, len(languages) + 1), -np.log(SLOTS), np.float32)
    for i, lang in enumerate(languages):
        table[:, i] = np.log((totals[lang] + 0.05) / (totals[lang].sum() + 0.05 * SLOTS))
    return Characters([*languages, UNKNOWN], table)


def totals(n: int, own: str = "text") -> Column:
    """Per language, the sum of an array column over the rows of a group."""
    return F.array(*[F.sum(F.col(own)[i]) for i in range(n)])


def leaned(seen: Column, wider: Column) -> Column:
    """Shares of what was seen, with the wider group's counted as ``LEAN``
    more observations."""
    total = F.aggregate(seen, F.lit(0.0), lambda a, x: a + x) + LEAN
    return F.zip_with(seen, wider, lambda s, w: (F.greatest(s, F.lit(0.0)) + w * LEAN) / total)


def identify(rows: DataFrame, model: Characters) -> DataFrame:
    """The language of every row of ``rows`` (id, text, declared, host,
    domain, suffix): id, language, confidence and text_language, the likeliest
    by the text alone. ``UNKNOWN`` means none that the model knows.

    All but the id may be null; a null or empty text is judged by the rest,
    missing evidence counts for nothing (texts without a host have no host in
    common), and repeated rows each get a result.
    """
    bound_batches(rows)
    n, names = len(model.languages), F.array(*map(F.lit, model.languages))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b["text"] = [model.posterior(t) for t in b["text"]]
            yield b

    blank = lambda c: F.lower(F.coalesce(F.col(c), F.lit(""))).alias(c)
    seen = stored(rows.select(F.col("id").cast("long").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                              blank("declared"), blank("host"), blank("domain"), blank("suffix"))
                  .mapInPandas(read, "id long, text array<double>, declared string, host string, domain string, suffix string"),
                  "text-evidence")
    count, overall = seen.agg(F.count(F.lit(1)), totals(n)).first()
    if not count:
        return rows.sparkSession.createDataFrame([], "id long, language string, confidence double, text_language string")
    everywhere = F.array(*[F.lit((x + 1) / (count + n)) for x in overall])

    # One row per host, with what its domain and suffix have in all.
    hosts = stored(seen.groupBy("host", "domain", "suffix").agg(totals(n).alias("by_host"), F.count(F.lit(1)).alias("texts")), "hosts")
    size = hosts.count()
    for key in ("domain", "suffix"):
        wider = hosts.groupBy(key).agg(totals(n, "by_host").alias(f"by_{key}"), F.count(F.lit(1)).alias("hosts"))
        hosts = join_counted(hosts, stored(wider, key), key, "hosts", size).drop("hosts")
    address = F.xxhash64("host", "domain", "suffix")
    facts = stored(hosts.select(address.alias("address"), "by_host", "by_domain", "by_suffix", "texts"), "host-facts")
    met = join_counted(seen.withColumn("address", address), facts, "address", "texts", count)

    # The text itself is no evidence for its own host.
    others = lambda c: F.zip_with(c, "text", lambda s, t: s - t)
    domain = F.when(F.col("domain") == "", everywhere).otherwise(leaned(others("by_domain"), everywhere))
    prior = F.when(F.col("host") == "", domain).otherwise(leaned(others("by_host"), domain))
    suffix = F.when(F.col("suffix") == "", F.array_repeat(F.lit(1.0), n)).otherwise(
        F.zip_with(leaned(others("by_suffix"), everywhere), everywhere, lambda s, e: F.sqrt(s / e)))
    declared = F.transform(names, lambda x: F.when(~F.array_contains(names, F.col("declared")), 1.0)
                           .when(x == F.col("declared"), TRUST).otherwise((1 - TRUST) / n))
    product = lambda a, b: F.zip_with(a, b, lambda x, y: x * y)
    odds = met.select("id", "text", product(product("text", prior), product(suffix, declared)).alias("odds"))
    best = lambda c: F.element_at(names, F.array_position(F.col(c), F.array_max(c)).cast("int"))
    return odds.select("id", best("odds").alias("language"), (F.array_max("odds") / F.aggregate(
        "odds", F.lit(0.0), lambda a, x: a + x)).alias("confidence"), best("text").alias("text_language"))


@F.pandas_udf(StringType())
def without_entities(text: pd.Series) -> pd.Series:
    """Characters in place of their HTML names and numbers."""
    return text.map(html.unescape, na_action="ignore")


def page_evidence(pages: DataFrame) -> DataFrame:
    """What ``identify`` needs, from web pages (page_id, url, html)."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return pages.select(
        F.col("page_id").alias("id"), without_entities(text).alias("text"), host.alias("host"),
        F.regexp_extract("html", r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1).alias("declared"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"), F.regexp_extract(host, r"\.([a-z][^.]*)$", 1).alias("suffix"))
