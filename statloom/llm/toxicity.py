"""Toxicity scores: boosted trees over a few dense features of a text, with isotonic calibration.

The features are densities of insults from a word list and from a lexicon learned from labels, how
near they stand to words that address the reader, and the rates of capitals, shouting punctuation
and disguised words.  Lexicon, trees and calibration each learn from their own part of the labelled
documents, so that none sees its own training rows as easier than they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.rows import mapped
from statloom.session import stored

#: Common insults, as a start for corpora with few labels.
INSULTS = frozenset("""idiot moron stupid dumb loser pathetic worthless disgusting scum trash clown fool
imbecile crap jerk dumbass bastard bitch asshole idiota estúpido imbécil basura idiote stupide crétin
connard abruti dumm dummkopf arschloch blöd trottel""".split())
#: Words that address the reader in English, French, German and Spanish.
ADDRESS = frozenset("you your yours yourself u ur tu toi te ton vous votre du dich dir dein ihr euch tú ti usted ustedes vosotros".split())
LABELLED_ROWS = 20_000  # labelled documents that are learned from, taken in the order of a hash
STEMS = (4, 5, 6, 7)  # lengths of word beginnings that can be in the lexicon
FEATURES = ("listed", "learned", "hits", "near_reader", "capitals", "shouting", "disguised")
WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_]+[@$*!0134]+[^\W\d_]+")


def toxic_terms(rows: DataFrame) -> DataFrame:
    """(term) that are common in toxic texts of ``rows`` (text, toxic) and hardly occur in others.

    Each is in three different texts at least, so a bounded number of rows bounds the terms too.

    A term is a word, or a stem written with a final hyphen.  Equal texts count once.
    """
    words = F.expr(r"array_distinct(filter(split(lower(text), '[^\\p{L}]+'), w -> length(w) > 2))")
    stems = ", ".join(f"transform(filter(words, w -> length(w) > {n}), w -> concat(left(w, {n}), '-'))" for n in STEMS)
    terms = rows.dropDuplicates(["text"]).select("toxic", words.alias("words")).select(
        "toxic", F.explode(F.expr(f"array_distinct(concat(words, {stems}))")).alias("term"))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    return counts.where("bad >= 3 and bad >= 0.9 * all").select("term")


def with_features(docs: DataFrame, terms: list[str]) -> DataFrame:
    """(doc_id, FEATURES) for every row of ``docs`` (doc_id, text); an empty or null text has zeros."""
    learned = frozenset(terms)
    starts = frozenset(t[:3] for t in learned | INSULTS)

    def run(frames: Iterator) -> Iterator:
        import pandas as pd

        def telling(word: str) -> bool:
            return word in learned or any(word[:n] + "-" in learned for n in STEMS)

        for frame in frames:
            rows = []
            for text in frame["text"]:
                text = text or ""
                words = WORD.findall(text.lower())
                maybe = [i for i, w in enumerate(words) if w[:3] in starts]
                listed = [i for i in maybe if words[i] in INSULTS]
                found = [i for i in maybe if telling(words[i])]
                hits = {*listed, *found}
                near = sum(not ADDRESS.isdisjoint(words[max(0, i - 5):i + 6]) for i in hits)
                size, chars = max(1, len(words)), max(1, len(text))
                capitals = 0 if text.islower() else sum(map(str.isupper, text)) / chars
                disguised = len(DISGUISED.findall(text)) if any(c in text for c in "@$*!0134") else 0
                rows.append((len(listed) / size, len(found) / size, len(hits), near / max(1, len(hits)), capitals,
                             (text.count("!") + text.count("?")) / chars, disguised / size))
            out = pd.DataFrame(rows, columns=list(FEATURES), dtype=float)
            out.insert(0, "doc_id", frame["doc_id"].array)
            yield out

    return mapped(docs.select("doc_id", "text"), run, ", ".join(f"{name} double" for name in FEATURES))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text), from 0 to 1; learns from ``labels`` (doc_id, toxic).

    Labels that are null or have no document are not used.  Without labels of both kinds the score is
    1 for a text with a listed insult and 0 otherwise.  Repeated rows get equal scores; other columns
    are ignored.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").selectExpr("cast(doc_id as long) doc_id", "cast(toxic as int) toxic")
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    labelled = stored(docs.selectExpr("cast(doc_id as long) doc_id", "text").where("text is not null").join(chosen, "doc_id").withColumn(
        "part", F.pmod(F.xxhash64(F.lit("part"), "text"), F.lit(10))), "toxicity-labels")  # copies go to one part
    terms = [x["term"] for x in toxic_terms(labelled.where("part < 6")).collect()]
    scored = stored(with_features(docs, terms), "toxicity-features")
    known = with_features(labelled.where("part >= 6"), terms).join(labelled.select("doc_id", "toxic", "part"), "doc_id")
    known = stored(known.dropDuplicates(["doc_id"]).coalesce(4), "toxicity-training")
    both = {x["learn"]: x["n"] for x in known.groupBy((F.col("part") < 8).alias("learn")).agg(F.countDistinct("toxic").alias("n")).collect()}
    if both.get(True) != 2 or both.get(False) != 2:
        return scored.select("doc_id", F.expr("cast(listed > 0 as double)").alias("score"))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, seed=11, cacheNodeIds=False).fit(vector.transform(known.where("part < 8")))

    def margin(rows: DataFrame) -> DataFrame:
        return trees.transform(vector.transform(rows)).withColumn("margin", vector_to_array("rawPrediction")[1])

    steps = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(margin(known.where("part >= 8")).select("margin", "toxic"))
    return steps.transform(margin(scored).select("doc_id", "margin")).select("doc_id", "score")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns.

    Rows without a doc_id can't be told apart and are kept.
    """
    rejected = toxicity(docs, labels).where(F.col("score") >= threshold).select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, docs["doc_id"] == F.col("_rejected"), "left_anti")
