"""Token ids of whole texts with a vocabulary file of the tokenizers library.

A text is encoded as its space-separated pieces, each with the space before it:
byte-level pre-tokenisation always breaks before a single space, so the pieces'
ids joined are the text's ids. Pieces recur, so most come from a bounded cache,
and very long texts need no memory beyond their own ids. Texts with other white
space around spaces, where a break may fall elsewhere, are cut only where a
break is certain.
"""

from __future__ import annotations

import os
import re

import numpy as np

VOCABULARY = "byte_bpe_50k.json"
#: White space on both sides of a space, or a text's end after two: no certain break.
UNSURE = re.compile(r"\s (?:\s|$)")
SPACE_PAIRS = [" " + chr(c) for c in range(0x3001) if chr(c).isspace()]
#: A space between two other characters.
CERTAIN = re.compile(r"(?<=\S) (?=\S)")
#: Cached pieces per process, about 150 MB. The first to come stay: frequent ones come early.
CACHE_PIECES = 500_000
#: Pieces encoded in one call.
JOINED = 64


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text, to be sent to the tasks (1.6 MB). ``folder``
    defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.cache: dict[str, bytes] = {}
        ids = self.tokenizer.get_vocab()
        self.starts_piece = np.zeros(max(ids.values()) + 1, bool)
        self.starts_piece[[i for token, i in ids.items() if token[0] == "\u0120"]] = True  # how the vocabulary writes a space

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in found]

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text``; none for null or empty text."""
        if not text:
            return b""
        if (text[-1] == " " or any(pair in text for pair in SPACE_PAIRS)) and UNSURE.search(text):
            return b"".join(self._uncertain(text))
        pieces = text.split(" ")
        first = self._ids(pieces[:1])[0].tobytes()
        del pieces[0]
        ids = list(map(self.cache.get, pieces))
        if None in ids:
            made = self._encode_pieces({p for p, known in zip(pieces, ids) if known is None})
            ids = [made[p] if known is None else known for p, known in zip(pieces, ids)]
            if len(self.cache) < CACHE_PIECES:
                self.cache.update(made)
        return first + b"".join(ids)

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of each piece with a space before it. Pieces that neither begin nor end
        with white space are encoded many at a time; a token that begins with a
        space then begins a piece."""
        plain = [p for p in pieces if p and not p[0].isspace() and not p[-1].isspace()]
        other = [p for p in pieces if not p or p[0].isspace() or p[-1].isspace()]
        made = dict(zip(other, (ids.tobytes() for ids in self._ids([" " + p for p in other]))))
        for at in range(0, len(plain), JOINED * 64):
            part = plain[at : at + JOINED * 64]
            ids = np.concatenate(self._ids([" " + " ".join(part[i : i + JOINED]) for i in range(0, len(part), JOINED)]))
            ends = [*(4 * np.flatnonzero(self.starts_piece[ids])).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            made.update(zip(part, (data[a:b] for a, b in zip(ends, ends[1:]))))
        return made

    def _uncertain(self, text: str, size: int = 50_000):
        at = 0
        while at < len(text):
            cut = CERTAIN.search(text, at + size)
            end = cut.start() if cut else len(text)
            yield self._ids([text[at:end]])[0].tobytes()
            at = end


_encoders: dict[int, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """One encoder for each vocabulary and Python process."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]
