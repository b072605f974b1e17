"""Fast exact token ids for many texts with one ``tokenizers`` file.

A tokenizer splits text into pieces before it merges bytes, and no piece of the
supported splitters crosses a single space between two visible characters.  A
text is therefore cut before those spaces, each distinct unit is encoded once
per worker, and a document's ids are its units' ids joined.  Nor does a piece
cross from a letter to a closing mark, so a new unit's word and marks are encoded
apart and often known.  Texts in which white space runs touch a cut, or that hold
a token string of the tokenizer's own, are encoded whole, so ids always equal those
of encoding the whole text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

CACHED_UNITS = 700_000
SLICE_CHARS = 2_000_000
CLOSING_MARKS = ".,;:!?)"


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self._own_strings = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self._ids: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", encoded.ids).tobytes()

    def _encode_slice(self, texts: list[str]) -> list[bytes]:
        cut = [None if any(s in t for s in ("\0", *self._own_strings)) else t.replace(" ", "\0 ").split("\0") for t in texts]
        if len(self._ids) > CACHED_UNITS:
            self._ids.clear()
        # A unit ending in white space would join the next one's space: never kept.
        new = [u for u in set().union(*filter(None, cut)).difference(self._ids) if not u[-1:].isspace()]
        # What a capital sigma becomes in lower case depends on the letters beyond a mark.
        words = {u: w for u in new if (w := u.rstrip(CLOSING_MARKS)) != u and w[-1:].isalpha() and w[-1] != "Σ"}
        parts = set(words.values()).union((u[len(w):] for u, w in words.items()), (u for u in new if u not in words))
        unknown = list(parts.difference(self._ids))
        self._ids.update(zip(unknown, self._encode(unknown)))
        self._ids.update({u: self._ids[w] + self._ids[u[len(w):]] for u, w in words.items()})
        out = []
        for text, units in zip(texts, cut):
            try:
                out.append(b"".join(map(self._ids.__getitem__, units)))
            except (KeyError, TypeError):
                out.append(next(self._encode([text])))
        return out

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as bytes, in order; a missing text has none."""
        held: list[str] = []
        chars = 0
        for text in texts:
            held.append(text or "")
            chars += len(held[-1])
            if chars >= SLICE_CHARS:
                yield from self._encode_slice(held)
                held, chars = [], 0
        if held:
            yield from self._encode_slice(held)


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per worker process and file, kept between tasks."""
    return TextEncoder(tokenizer_file)


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)
