"""Text quality rules whose thresholds follow the corpus.

Fixed rules catch texts that are too short or repeat themselves.  Beyond them a text fails when one
of its ratios lies far outside what is usual for its language and source.  What is usual comes from
quantile sketches per language and source, which merge into sketches per language and of the whole
corpus.  The fewer texts a group has, the more its language and the corpus count in its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.rows import mapped
from statloom.session import stored
from statloom.llm.words import IS_SPACE, windows, word_hashes

#: Ratio, and the distance from the quartiles that always passes.
RATIOS = {"word_length": 2.0, "symbol_share": 0.02, "dup_line_share": 0.2, "repeat_share": 0.2}
FENCE = 4.0  # quartile distances beyond the quartiles that still pass
HALF_WEIGHT = 200  # texts with which a group counts as much as all of its language, and a language as the corpus
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_COUNTED = ~IS_SPACE & ((np.arange(256) & 0xC0) != 0x80)  # first bytes of characters in words
_SPACES = "\t\n\x0b\x0c\r "


def measures(text: str) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, words in repeated three-word windows, and lines with a word."""
    data = text.encode()
    words = word_hashes(data)
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    _, which, times = np.unique(windows(words, 3), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    for at in range(3 if len(words) >= 3 else 0):
        covered[at:len(words) - 2 + at] |= times[which] > 1
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(words), int(bytes_seen[_COUNTED].sum()), int(bytes_seen[_SYMBOL].sum()), len(lines) - len(set(lines)), int(covered.sum()), len(lines)


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) and the measures of every text; a null text counts as empty."""

    def run(frames: Iterator) -> Iterator:
        import pandas as pd

        names = [x.split()[0] for x in MEASURES.split(", ")]
        for frame in frames:
            found = pd.DataFrame([measures(x or "") for x in frame.pop("text")], columns=names)
            yield pd.concat([frame.reset_index(drop=True), found], axis=1)

    return mapped(docs.selectExpr("doc_id", "cast(lang as string) lang", "cast(source as string) source", "text"), run, "lang string, source string, " + MEASURES)


def _blended(name: str, quantile: float) -> Column:
    """A quantile of group s, drawn towards those of its language l and of the corpus c by the number of texts."""
    own, lang, corpus = (F.kll_sketch_get_quantile_double(f"{x}.{name}", F.lit(quantile)) for x in "slc")
    wider = corpus + (lang - corpus) * F.expr(f"l.n / (l.n + {HALF_WEIGHT})")
    return wider + (own - wider) * F.expr(f"s.n / (s.n + {HALF_WEIGHT})")


def thresholds(rows: DataFrame) -> DataFrame:
    """(lang, source, low_*, high_*) for each group of ``rows``, which holds the ratios."""
    sketches = stored(rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in RATIOS]), "quality-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in RATIOS]]
    by_lang = sketches.groupBy("lang").agg(*merged).alias("l")
    corpus = sketches.agg(*merged).alias("c")
    own = sketches.alias("s").join(by_lang, F.expr("s.lang <=> l.lang")).join(F.broadcast(corpus))
    limits = []
    for name, margin in RATIOS.items():
        first, third = (_blended(name, q) for q in (0.25, 0.75))
        slack = F.greatest(FENCE * (third - first), F.lit(margin))
        limits += [(first - slack).alias(f"low_{name}"), (third + slack).alias(f"high_{name}")]
    return own.select("s.lang", "s.source", *limits)


def judged(docs: DataFrame) -> DataFrame:
    """A row per row of ``docs`` (doc_id, text, lang, source) with its measures, base_failed and kept.

    base_failed: under 50 words, or more than half of the words in repeated windows.  kept: the base
    rules passed and every ratio is within the limits of its language and source.  Null languages and
    sources are groups of their own; other columns are ignored.
    """
    base = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    rows = stored(measured(docs), "quality-measures").withColumns({
        "base_failed": base, "word_length": F.try_divide("word_chars", "n_words"), "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "dup_line_share": F.try_divide("n_dup_lines", "n_lines"), "repeat_share": F.try_divide("n_repeat_words", "n_words")})
    limits = thresholds(rows.where("not base_failed")).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    inside = " and ".join(f"{name} between low_{name} and high_{name}" for name in RATIOS)
    return rows.join(limits, F.expr("lang <=> of_lang and source <=> of_source"), "left").withColumn(
        "kept", F.expr(f"not base_failed and coalesce({inside}, true)")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
