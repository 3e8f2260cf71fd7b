"""Personal data in texts, found by labelers whose reliability is estimated from the corpus.

Each kind has a pattern for candidates, and some have a looser one for other ways of writing: phone numbers
without a country code, addresses such as ``name [at] host.org``.  Three labelers vote on a candidate: the format
rule of its kind (check digits, value ranges, lengths), a gazetteer of known prefixes and domains, and cue words in
the text before it.  Expectation-maximisation finds how reliable the votes are without labelled data.

A logistic classifier then learns from the estimated probabilities.  Besides the votes it reads the text:
punctuation, earlier candidates nearby, and how often the word before a candidate stands before personal data
elsewhere in the corpus, so it knows cue words that no labeler lists.  It decides on loose candidates and on those that
fail their format rule; others are always reported.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.session import stored

_DIGITS = "regexp_replace(x.hit, '[^0-9]', '')"


@dataclass(frozen=True)
class Kind:
    """``hint`` is a cheap test of the text; ``rule``, ``known`` and ``cues`` are the three labelers."""

    name: str
    hint: str
    pattern: str
    rule: str
    known: str
    cues: str
    worth: str = "true"  # a match that fails this is no candidate


#: Possessive patterns that start where a run of their characters starts: linear time on any text.
KINDS = (
    Kind("email", "contains(text, '@')", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", r"x.hit rlike '(?i)(mail|\\.(com|org|net|edu|gov|de|fr|es)$)'", "mail|contact|write|schreib|écri|correo"),
    Kind("ip", r"text rlike '[0-9]\\.[0-9]'", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         "forall(split(x.hit, '[.]'), part -> length(ltrim('0', part)) <= 3 and int(right(part, 3)) <= 255)",
         r"x.hit rlike '^(10|127|172|192)\\.'", "ip|host|server|address|addr"),
    Kind("card", "text rlike '[0-9][ -]?[0-9]'", r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9])++",
         f"length({_DIGITS}) between 14 and 19 and luhn_check({_DIGITS})", f"length({_DIGITS}) between 14 and 19 and x.hit rlike '^(4|5[1-5]|3[47]|6011)'",
         "card|visa|credit|karte|carte|tarjeta", f"length({_DIGITS}) between 14 and 19"),
    Kind("phone", "contains(text, '+')", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) between 10 and 15",
         r"x.hit rlike '^\\+(1|33|34|44|49)[^0-9]'", "tel|phone|call|fax|mobil|llam"),
)
#: Other ways of writing, which only the classifier can report.
LOOSE = (
    Kind("email", r"text rlike '(?i)[(\\[{] ?at ?[)\\]}]'",
         r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[{] ?(?i:at) ?[)\]}] ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[{] ?(?i:dot) ?[)\]}] ?)[A-Za-z0-9-]++)++",
         "true", KINDS[0].known, KINDS[0].cues),
    Kind("phone", "text rlike '[0-9][ )/-]+[0-9]'",
         r"(?<![0-9A-Za-z+.,/-])(?:\([0-9]{2,5}\)|[0-9]{2,5})[ /-]{1,2}[0-9]{2,8}(?:[ -][0-9]{2,5}){0,3}(?![0-9A-Za-z]|[ .,/-][0-9])",
         f"length({_DIGITS}) between 8 and 12", "x.hit rlike '^[(]?0[1-9]'", KINDS[3].cues, f"length({_DIGITS}) between 6 and 12"),
)
ALL = KINDS + LOOSE
NAMES = tuple(kind.name for kind in KINDS)
CUE_REACH = 30  # characters before a candidate, back to the one before it, that are read for cue words
SURE = 0.9  # probability from which the classifier reports a candidate
RARE = 5  # candidates before which a word must stand to be known to the classifier, and
RARE_SHARE = 1 / 5000  # their share of the kind's candidates, so it knows at most 5000 words a kind
CUE_WORD = 1.1  # log odds, three to one, from which a word counts as a cue that no labeler lists
#: What the classifier reads of a candidate x, as numbers.
INPUTS = ("1", f"int(x.sort >= {len(KINDS)})", "int(x.rule)", "int(x.known)", "int(x.cue)", "int(x.colon)", "int(x.near)", "int(x.apart)")


def candidates(kind: Kind, order: int) -> Column:
    """Every match of the pattern with its place, in code points, and its votes.

    The texts between the matches and the matches themselves give the places by adding up lengths.
    """
    pattern = kind.pattern.replace("\\", "\\\\")
    found = ("array<struct<start:int,sort:int,kind:string,end:int,rule:boolean,known:boolean,cue:boolean,"
             "colon:boolean,near:boolean,apart:boolean,word:string>>")
    start = "seen.at + length(x.gap)"
    before = f"lower(right(x.gap, {CUE_REACH}))"
    context = f"""right(x.gap, 2) rlike '[:=]', seen.at > 0 and length(x.gap) <= {CUE_REACH}, x.hit rlike '[ ()/-]',
        regexp_extract({before}, '([\\\\p{{L}}]+)[^\\\\p{{L}}]*$', 1)"""
    span = f"struct({start}, {order}, '{kind.name}', {start} + length(x.hit), {kind.rule}, {kind.known}, {before} rlike '({kind.cues})', {context})"
    return F.expr(f"""if({kind.hint}, aggregate(
        zip_with(split(text, '{pattern}', -1), regexp_extract_all(text, '{pattern}', 0), (gap, hit) -> struct(gap, hit)),
        struct(0 as at, cast(array() as {found}) as spans),
        (seen, x) -> if(x.hit is null, seen, struct({start} + length(x.hit) as at,
            if({kind.worth}, concat(seen.spans, cast(array({span}) as {found})), seen.spans) as spans))).spans,
        cast(array() as {found}))""")


def vote_probabilities(votes: np.ndarray, counts: np.ndarray, loose: bool = False, rounds: int = 100) -> np.ndarray:
    """Probability that a candidate of a kind with these votes is personal data, by expectation-maximisation.

    Labelers err independently; prior counts keep each better than chance when the votes say little.  The format
    of a loose candidate says less to begin with.
    """
    right, wrong = np.array([0.95, 0.7, 0.6]), np.array([0.5 if loose else 0.1, 0.3, 0.05 if loose else 0.1])
    hit, false, share, prior = right, wrong, 0.5, 0.1 * counts.sum() + 1
    for _ in range(rounds):
        yes = share * np.prod(np.where(votes, hit, 1 - hit), 1)
        no = (1 - share) * np.prod(np.where(votes, false, 1 - false), 1)
        p = yes / (yes + no)
        weight, rest = counts * p, counts * (1 - p)
        hit = (weight @ votes + prior * right) / (weight.sum() + prior)
        false = (rest @ votes + prior * wrong) / (rest.sum() + prior)
        share = (weight.sum() + 1) / (counts.sum() + 2)
    return p


def fitted(inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on probabilistic labels, by Newton's method."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (targets - p)) - weights
        weights += np.clip(np.linalg.solve((inputs.T * (counts * p * (1 - p))) @ inputs + np.eye(len(weights)), slope), -2, 2)
    return weights


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``spans`` (start, sort, kind, end, rule) for every row of ``docs`` (text).

    Positions count code points and the end is exclusive.  ``rule`` tells spans that pass their format
    rule from those that only the classifier reports.  A null or empty text has no spans; repeated rows
    get the same spans.
    """
    found = F.array_sort(F.concat(*[candidates(kind, i) for i, kind in enumerate(ALL)]))
    # a loose candidate beside which another one takes some of its characters is part of that one
    free = F.expr(f"""filter(_all, (x, i) -> x.sort < {len(KINDS)}
        or not coalesce(get(_all, i - 1).end > x.start, false) and not coalesce(get(_all, i + 1).start < x.end, false))""")
    seen = stored(docs.select(*keep, found.alias("_all")).select(*keep, free.alias("_found")), "personal-data")
    every = seen.select(F.explode("_found").alias("x"))
    words = stored(_word_leanings(every), "personal-data-words")
    lean = "coalesce(try_element_at(_words, concat(x.kind, ' ', x.word)), 0D)"
    # a row per kind and combination of inputs: a few thousand at most, however many candidates there are
    table = every.join(F.broadcast(words)).groupBy("x.sort", F.expr(f"array({', '.join(INPUTS)}, round({lean}, 1))").alias("inputs")).count().collect()
    sorts, counts = np.array([x["sort"] for x in table], int), np.array([x["count"] for x in table], float)
    inputs = np.array([x["inputs"] for x in table], float).reshape(len(table), len(INPUTS) + 1)
    votes = inputs[:, 2:5] > 0
    votes[:, 2] |= inputs[:, -1] >= CUE_WORD
    p = _probabilities(sorts, votes, counts)
    kinds = np.array([NAMES.index(kind.name) for kind in ALL])[sorts]
    weights = [fitted(inputs[kinds == i], p[kinds == i], counts[kinds == i]) for i in range(len(NAMES))]
    own = [" + ".join(f"{value} * {float(w)!r}D" for value, w in zip((*INPUTS, lean), row, strict=True)) for row in weights]
    margin = "case x.kind " + " ".join(f"when '{name}' then {terms}" for name, terms in zip(NAMES, own, strict=True)) + " end"
    chosen = f"filter(_found, x -> x.rule and x.sort < {len(KINDS)} or 1 / (1 + exp(-({margin}))) >= {SURE}D)"
    spans = F.expr(f"transform({chosen}, x -> struct(x.start, x.sort, x.kind, x.end, x.rule and x.sort < {len(KINDS)} as rule))")
    return seen.join(F.broadcast(words)).select(*keep, spans.alias("spans"))


def _probabilities(sorts: np.ndarray, votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that candidates are personal data; each kind's labelers have a reliability of their own."""
    p = np.zeros(len(sorts))
    for sort in set(sorts.tolist()):
        at = sorts == sort
        p[at] = vote_probabilities(votes[at], counts[at], sort >= len(KINDS))
    return p


def _word_leanings(every: DataFrame) -> DataFrame:
    """One row with ``_words``: from a kind and the word before its candidates to the log odds that they are personal data."""
    table = every.groupBy("x.sort", "x.rule", "x.known", "x.cue").count().collect()  # at most 8 rows a kind
    sorts, votes = np.array([x["sort"] for x in table], int), np.array([x[1:4] for x in table], bool).reshape(len(table), 3)
    known = np.zeros(8 * len(ALL))
    known[8 * sorts + votes @ [4, 2, 1]] = _probabilities(sorts, votes, np.array([x["count"] for x in table], float))
    p = F.expr(f"array({', '.join(f'{float(x)!r}D' for x in known)})[x.sort * 8 + int(x.rule) * 4 + int(x.known) * 2 + int(x.cue)]")
    counts = every.groupBy("x.kind", "x.word").agg(F.count("*").alias("n"), F.sum(p).alias("yes"))
    totals = counts.groupBy("kind").agg(F.sum("n").alias("total"))
    frequent = counts.join(totals, "kind").where(f"word <> '' and n >= greatest({RARE}, total * {RARE_SHARE!r}D)")
    entry = F.expr("struct(concat(kind, ' ', word), ln((yes + 1) / (n - yes + 1)))")
    return frequent.agg(F.map_from_entries(F.collect_list(entry)).alias("_words"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets; all columns are kept, whatever their names.

    Where spans overlap, the later one replaces what lies beyond the earlier one.  Null texts stay null.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "text")
    spans = find_personal_data(rows, ("_row",))
    masked = F.expr("""aggregate(spans, struct(0 as at, '' as done), (seen, x) -> if(x.end <= seen.at, seen, struct(x.end as at,
        concat(seen.done, substring(_row.text, seen.at + 1, greatest(x.start - seen.at, 0)), '<', upper(x.kind), '>') as done)),
        seen -> concat(seen.done, substring(_row.text, seen.at + 1)))""")
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("_row.text")).alias("text")
    return spans.select(*[text if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns])
