"""SentencePiece encoding and decoding of whole texts with numpy.

Symbols of many words lie in one flat array.  In each round every word finds its best pair, the
leftmost among equals, all words merge theirs at once, and the array is compacted; a word drops out
when none of its pairs is a piece.  That gives the ids that the library gives for a byte-pair model.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

REMEMBERED = 400_000  # distinct words kept per worker process; later ones are encoded again
CHUNK = 500  # documents encoded at a time
LONG = 512  # symbols; longer words are merged one pair at a time, in time n log n
SPACE = "▁"
CUT = "\x1f"
WORDLIKE = "A-Za-z0-9À-ɏ"
STOP_BEHIND_OTHER = re.compile(f"[.,] (?<=[^{WORDLIKE}]..)")
NONE = np.iinfo(np.int64).max


class PieceModel:
    """Ids of texts under a byte-pair model with byte fallback that marks spaces and adds one in front."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=path)
        self.size, self.end_id = library.get_piece_size(), library.eos_id()
        pieces = [library.id_to_piece(i) for i in range(self.size)]
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        special = {*self.byte_ids.tolist(), *(i for i in range(self.size) if library.is_control(i) or library.is_unknown(i))}
        ids = {piece: i for i, piece in enumerate(pieces) if i not in special}
        # an id per character; one that is no piece stands above the ids and never merges
        self.chars = np.arange(0x110000) + self.size
        self.chars[[ord(p) for p in ids if len(p) == 1]] = [i for p, i in ids.items() if len(p) == 1]
        self.chars[ord(" ")] = ids[SPACE]
        self.stops_stand_alone = not any(re.search(f"[{WORDLIKE}][.,]", p) for p in pieces)
        pairs = {ids[p[:k]] * self.size + ids[p[k:]]: i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        scores = np.array([library.get_score(i) for i in range(self.size)])
        self.rank = np.empty(self.size, np.int64)  # equal scores share a rank, so that the leftmost goes first
        self.rank[:] = np.unique(-scores, return_inverse=True)[1]
        self.output = [b"" if i in special else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for value, i in enumerate(self.byte_ids.tolist()):
            self.output[i] = bytes([value])
        self.known: dict[str, bytes] = {"": b""}

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair makes, or -1."""
        keys = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.merged[at], -1)

    def merge_all(self, flat: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over the symbols ``flat`` of all words at once; ``word`` numbers the word of each."""
        done = [(flat[:0], word[:0])]
        made = np.append(np.where(word[1:] == word[:-1], self.pairs(flat[:-1], flat[1:]), -1), -1)[:len(flat)]
        while len(flat):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            order = np.where(made >= 0, self.rank[made] * len(flat) + np.arange(len(flat)), NONE)
            best = np.minimum.reduceat(order, starts)
            going = best != NONE
            keep = np.repeat(going, np.diff(starts, append=len(flat)))
            done.append((flat[~keep], word[~keep]))
            at = best[going] % len(flat)
            flat[at] = made[at]
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            flat, word, made = flat[keep], word[keep], made[keep]
            for left in (at, at[at > 0] - 1):  # the pairs beside a new symbol
                right = np.minimum(left + 1, len(flat) - 1)
                inside = (left < right) & (word[left] == word[right])
                made[left] = np.where(inside, self.pairs(flat[left], flat[right]), -1)
        flat, word = map(np.concatenate, zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return flat[order], word[order]

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one long word, with a heap of pairs and linked neighbours."""
        after, before = [*range(1, len(symbols)), -1], list(range(-1, len(symbols) - 1))
        pairs = dict(zip(self.pair_keys.tolist(), self.merged.tolist(), strict=True))
        queue: list[tuple[int, int, int, int, int]] = []

        def push(i: int, j: int) -> None:
            a, b = symbols[i], symbols[j]
            if a < self.size and b < self.size and (piece := pairs.get(a * self.size + b)) is not None:
                heapq.heappush(queue, (int(self.rank[piece]), i, piece, a, b))

        for i in range(len(symbols) - 1):
            push(i, i + 1)
        while queue:
            _, i, piece, a, b = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = piece, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
                push(i, after[i])
            if before[i] >= 0:
                push(before[i], i)
        return [x for x in symbols if x >= 0]

    def with_bytes(self, flat: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no piece as the ids of their UTF-8 bytes."""
        if not (strange := flat >= self.size).any():
            return flat, word
        parts = [self.byte_ids[list(chr(x - self.size).encode())] if odd else [x]
                 for x, odd in zip(flat.tolist(), strange.tolist(), strict=True)]
        return np.concatenate(parts), np.repeat(word, [len(x) for x in parts])

    def learn(self, words: list[str], known: dict[str, bytes]) -> None:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        flat = self.chars[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word, long = np.repeat(np.arange(len(words)), lengths), np.repeat(lengths > LONG, lengths)
        groups = [self.merge_all(flat[~long], word[~long])]
        for i in np.flatnonzero(lengths > LONG):
            merged = np.array(self.merge_long(flat[word == i].tolist()))
            groups.append((merged, np.full(len(merged), i)))
        for flat, word in groups:
            flat, word = self.with_bytes(flat, word)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            data, ends = flat.astype("<i4").tobytes(), (4 * np.append(starts, len(flat))).tolist()
            known.update(zip(map(words.__getitem__, word[starts].tolist()), map(data.__getitem__, map(slice, ends[:-1], ends[1:])), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian 32-bit integers, without an end id."""
        split = [words_of(x, self.stops_stand_alone) for x in texts]
        found = [list(map(self.known.get, words)) for words in split]
        new = {w for words, ids in zip(split, found, strict=True) if None in ids for w, x in zip(words, ids, strict=True) if x is None}
        learnt = self.known if len(self.known) + len(new) <= REMEMBERED else {"": b""}
        self.learn(list(new), learnt)
        for words, ids in zip(split, found, strict=True):
            if None in ids:
                ids[:] = [learnt[w] if x is None else x for w, x in zip(words, ids, strict=True)]
        return [b"".join(ids) for ids in found]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding added."""
        return b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def words_of(text: str, stops_stand_alone: bool = False) -> list[str]:
    """Parts that no piece crosses: spaces with the word behind them, line breaks, and stops if they stand alone."""
    if not text:
        return []
    text = " " + text.replace(SPACE, " ")
    if "  " in text or CUT in text:
        return re.findall(r" *[^ \n]+| +|\n", text)
    if stops_stand_alone and not STOP_BEHIND_OTHER.search(text):
        text = text.replace(". ", f"{CUT}. ").replace(", ", f"{CUT}, ")
    return text.replace(" ", CUT + " ").replace("\n", f"{CUT}\n{CUT}").split(CUT)


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """One model per worker process, which keeps what it remembers from task to task."""
    return PieceModel(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text); each text ends with the model's end id.

    A null or empty text has that id alone.  Null doc_ids and repeated rows are kept; other columns are ignored.
    """

    def encoded(batches: Iterator) -> Iterator:
        import pyarrow as pa

        pieces = piece_model(model)
        end = np.array([pieces.end_id], "<i4").tobytes()
        for whole in batches:
            for at in range(0, len(whole), CHUNK):
                batch = whole.slice(at, CHUNK)
                ids = [x + end for x in pieces.encode([x or "" for x in batch.column("text").to_pylist()])]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                                  "ids": pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, model: str) -> DataFrame:
    """Adds ``text`` to ``tokens`` (doc_id, ids); null ids give an empty text."""

    def decoded(batches: Iterator) -> Iterator:
        import pyarrow as pa

        pieces = piece_model(model)
        for whole in batches:
            for at in range(0, len(whole), CHUNK):
                batch = whole.slice(at, CHUNK)
                texts = [pieces.decode(x or []) for x in batch.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")
