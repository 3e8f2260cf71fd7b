"""Secrets in texts: fixed patterns, and a small convolutional network for what they miss.

The patterns find assignments to names such as ``password``, access keys and long hexadecimal runs.
Every other long run is a candidate.  A character network reads all of it, in overlapping windows with
the text around them, and the highest score counts.  It learns from labelled findings: runs inside a
pattern match are secrets, card-like numbers, addresses and long words are not.  Its scores are calibrated on
findings held back from training, and the threshold keeps a wanted share of the secrets among them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.rows import mapped
from statloom.session import stored

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?((?-i:[A-Za-z0-9+/_.=-]+))""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}+"), 0, 24),
)
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{14,}+")
FINDINGS = 3000  # labelled findings of either label that the network learns from
RECALL = 0.98  # share of the held-back secrets that the threshold keeps
BEFORE, INSIDE, AFTER = 20, 32, 8  # characters of a window before, in and after its part of the candidate
_CLASSES = {c: i for i, c in enumerate("abcdefghijklmnopqrstuvwxyz \n\"'=:/+-_.@,", 3)}  # 0 other, 1 capital, 2 digit
_CLASS_OF = np.array([2 if "0" <= c <= "9" else 1 if "A" <= c <= "Z" else _CLASSES.get(c, 0) for c in map(chr, range(129))])
WIDTH, FILTERS, CLASSES = 5, 24, 3 + len(_CLASSES)


def matches(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of each pattern match, in order."""
    found = []
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        if kind or "=" in text or ":" in text:
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def windows(text: str, start: int, end: int) -> list[str]:
    """Windows over a candidate; each starts half of INSIDE after the one before it."""
    found = []
    for at in range(start, max(start + 1, end - INSIDE // 2), INSIDE // 2):
        stop = min(end, at + INSIDE)
        found.append(text[max(0, at - BEFORE):at].rjust(BEFORE, "\0") + text[at:stop].ljust(INSIDE, "\0") + text[stop:stop + AFTER].ljust(AFTER, "\0"))
    return found


def candidates(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, list[str], int | None]]:
    """(start, end, windows, label) of long runs; label 1 inside a match, 0 for what secrets rarely look like, else None."""
    starts, reach = [s for s, _, _ in found], list(accumulate((e for _, _, e in found), max))
    for m in RUN.finditer(text):
        start, end, run = m.start(), m.end(), m[0]
        earlier = bisect_left(starts, end)
        if earlier and reach[earlier - 1] > start:
            label = 1
        else:
            label = 0 if run.isalpha() or run.isdigit() or "@" in text[max(0, start - 1):end + 1] else None
        yield start, end, windows(text, start, end), label


def coded(windows: list[str]) -> np.ndarray:
    """(windows, characters): the class of every character."""
    points = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), "<u4")
    return _CLASS_OF[np.minimum(points, 128)].reshape(len(windows), BEFORE + INSIDE + AFTER)


@dataclass
class Network:
    """One convolution over character classes, the maximum of each filter, and a calibrated logistic output."""

    filters: np.ndarray
    shift: np.ndarray
    output: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 0.5

    def peaks(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = codes.shape[1] - WIDTH + 1
        sums = sum(self.filters[k][codes[:, k:k + places]] for k in range(WIDTH)) + self.shift
        where = sums.argmax(1)
        return np.maximum(np.take_along_axis(sums, where[:, None], 1)[:, 0], 0), where

    def margins(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([self.peaks(x)[0] @ self.output + self.bias for x in np.array_split(codes, len(codes) // 2000 + 1)])

    def scores(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.margins(codes) + self.offset)))


def trained(windows: list[str], labels: np.ndarray, step: float = 0.5) -> Network | None:
    """Fit, calibrate and set the threshold; None without findings of both labels."""
    if len(set(labels.tolist())) < 2:
        return None
    rng = np.random.default_rng(7)
    codes, order = coded(windows), rng.permutation(len(labels))
    held, used = order[: len(order) // 3], order[len(order) // 3:]
    if len(set(labels[held].tolist())) < 2 or len(set(labels[used].tolist())) < 2:
        held = used = order
    net = Network(rng.normal(0, 0.3, (WIDTH, CLASSES, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS))
    epochs = 12 + 12_000 // len(used)  # few findings are gone through more often
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(used), len(used) // 32 + 1):
            x, y = codes[batch].copy(), labels[batch]
            x[rng.random(len(x)) < 0.5, :BEFORE] = 0  # half of the time only the run itself tells
            top, where = net.peaks(x)
            error = (1 / (1 + np.exp(-np.clip(top @ net.output + net.bias, -30, 30))) - y) / max(1, len(y))
            back = error[:, None] * net.output * (top > 0)
            rate = step / (1 + 3 * epoch / epochs)
            net.output -= rate * (top.T @ error)
            net.bias -= rate * error.sum()
            net.shift -= rate * back.sum(0)
            for k in range(WIDTH):
                np.add.at(net.filters[k], (np.take_along_axis(x, where + k, 1), np.arange(FILTERS)), -rate * back)
    margins, y = net.margins(codes[held]), labels[held]
    for _ in range(50):  # calibration: logistic regression on the margin, by Newton's method
        p = 1 / (1 + np.exp(-np.clip(net.slope * margins + net.offset, -30, 30)))
        weight = p * (1 - p) + 1e-9
        inputs = np.stack([margins, np.ones_like(margins)])
        pull = 1e-2 * np.array([net.slope, net.offset])
        change = np.linalg.solve((inputs * weight) @ inputs.T + 1e-2 * np.eye(2), inputs @ (p - y) + pull)
        net.slope, net.offset = net.slope - np.clip(change[0], -1, 1), net.offset - np.clip(change[1], -1, 1)
    net.threshold = float(np.quantile(net.scores(codes[held])[y == 1], 1 - RECALL, method="lower"))
    return net


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text): kind, start and end of each secret.

    Positions count code points and the end is exclusive.  Spans come by start, then as the kinds are
    listed; what only the network finds has kind ``learned``.  A null or empty text has none, repeated
    rows get the same spans, and other columns are ignored.
    """
    span = "array<struct<kind:string,start:int,end:int>>"
    candidate = "array<struct<start:int,end:int,windows:array<string>,label:int>>"

    def scanned(batches: Iterator) -> Iterator:
        import pandas as pd

        for frame in batches:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                found = matches(text or "")
                rows.append((doc_id, [(PATTERNS[k][0], s, e) for s, k, e in found], list(candidates(text or "", found))))
            yield pd.DataFrame(rows, columns=["doc_id", "spans", "candidates"])

    seen = stored(mapped(docs.select("doc_id", "text"), scanned, f"spans {span}, candidates {candidate}"), "secret-candidates")
    each = seen.select(F.inline("candidates")).where("label is not null").select(F.explode("windows").alias("window"), "label").distinct()
    findings = [row for label in (0, 1) for row in each.where(F.col("label") == label).orderBy(F.xxhash64("window"), "window").limit(FINDINGS).collect()]
    net = trained([x["window"] for x in findings], np.array([x["label"] for x in findings]))

    def judged(batches: Iterator) -> Iterator:
        import pandas as pd

        for frame in batches:
            rest = [[c for c in x if c["label"] != 1] for x in frame["candidates"]]
            inside = [w for x in rest for c in x for w in c["windows"]]
            lengths = [len(c["windows"]) for x in rest for c in x]
            best = np.maximum.reduceat(net.scores(coded(inside)), np.cumsum([0, *lengths[:-1]])) if net and inside else np.full(len(lengths), -1.0)
            secret = iter((best >= (net.threshold if net else 0)).tolist())
            spans = []
            for known, own in zip(frame["spans"], rest, strict=True):
                new = [("learned", c["start"], c["end"]) for c in own if next(secret)]
                spans.append(sorted([(x["kind"], x["start"], x["end"]) for x in known] + new, key=lambda x: x[1]))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": spans})

    return mapped(seen, judged, f"spans {span}")
