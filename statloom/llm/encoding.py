"""Token ids of whole texts from a tokenizers file, fast on text that repeats its words.

A tokenizer that drops white space encodes every space-separated piece on its own, so each task
asks the library once per distinct piece and joins the remembered ids.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

REMEMBERED = 600_000  # distinct pieces kept per worker process; later ones are encoded again
MARKS = re.compile(r"[.,] (?<=[^\w ]..|[_\u0130]..)")  # stops behind no letter or digit; that of U+0130 isn't one in lower case
HIGH = re.compile("[\u0250-\U0010ffff]")


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; equal to the library's own result.

    Needs a tokenizer for which a space or line break always separates tokens and leaves none itself.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.whole.model._resize_cache(0)  # the pieces are distinct already
        # lower-case letters need neither normalising nor splitting
        self.letters = Tokenizer(self.whole.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends = np.zeros(self.whole.get_vocab_size(), bool)
        self.ends[[i for token, i in self.whole.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _letters_only(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case words: the last id of a word, and no other, marks a word's end."""
        found: list[bytes] = []
        lines = [" ".join(words[i:i + 500]) for i in range(0, len(words), 500)]
        for line in self.letters.encode_batch_fast(lines, add_special_tokens=False):
            ids = np.array(line.ids, "<u4")
            data, ends = ids.tobytes(), (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            found += map(data.__getitem__, map(slice, [0, *ends], ends))
        return found

    def learn(self, pieces: set[str], known: dict[str, bytes]) -> None:
        """Add the ids of new pieces; most are words of lower-case letters."""
        words = [x for x in pieces if x.isalpha() and x.islower() and (x.isascii() or not HIGH.search(x))]
        other = list(pieces.difference(words))
        known.update(zip(words, self._letters_only(words), strict=True))
        for piece, line in zip(other, self.whole.encode_batch_fast(other, add_special_tokens=False), strict=True):
            known[piece] = np.array(line.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [pieces_of(x) for x in texts]
        found = [list(map(self.known.get, pieces)) for pieces in split]
        new = {piece for pieces, ids in zip(split, found, strict=True) if None in ids
               for piece, x in zip(pieces, ids, strict=True) if x is None}
        learnt = self.known if len(self.known) + len(new) <= REMEMBERED else {"": b""}
        self.learn(new, learnt)
        for pieces, ids in zip(split, found, strict=True):
            if None in ids:
                ids[:] = [learnt[piece] if x is None else x for piece, x in zip(pieces, ids, strict=True)]
        return [b"".join(ids) for ids in found]


def pieces_of(text: str) -> list[str]:
    """The text cut where its tokens are cut in any case; lower case if that can't change the tokens."""
    if "<|" not in text and (text.isascii() or not HIGH.search(text)):
        # up to U+024F a text's lower case is that of its characters, and normalising changes nothing
        text = text.lower()
    text = text.replace("\n", " ")
    if not MARKS.search(text):  # every stop follows a letter or digit, and is a token of its own
        text = text.replace(". ", " . ").replace(", ", " , ")
    return text.split(" ")


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process, which keeps what it remembers from task to task."""
    return WordEncoder(path)
