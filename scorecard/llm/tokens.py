"""Token ids of whole texts under public byte-pair tokenizer files.

The vocabulary comes from the tokenizer's JSON file; the merging is done by
tiktoken, which gives the same ids as the file's own library several times
faster. Two kinds of file are supported: byte-level pieces that keep their
leading blank, and lower-cased words with an end mark.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Sequence

import numpy as np
import regex
import tiktoken

WORD_END = "</w>"
# How byte-level tokenizers split texts before merging, with and without blanks.
WITH_BLANKS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+""")


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if it is visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load(path: str) -> str:
    """Content of a tokenizer file, to be sent to the executors."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class _Words(dict):
    """Packed ids of what stands between two blanks, for vocabularies with end marks."""

    def __init__(self, engine: tiktoken.Encoding):
        self.encode = engine._encode_single_piece

    def __missing__(self, word: str) -> bytes:
        plain = word if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ")
        ids: list[int] = []
        for w in _WORDS.findall(plain.lower()):
            ids += self.encode(w.encode("utf-8", "replace") + b"\xff")
        packed = self[word] = array("I", ids).tobytes()
        return packed


class TokenIds:
    """Encodes texts to arrays of unsigned 32-bit ids, equal to the library's for the whole text.

    No begin or end tokens are added. A special string inside a text becomes
    its own id, as the library does by default. At most ``limit`` distinct
    words are remembered.
    """

    def __init__(self, definition: str, limit: int = 400_000):
        self.definition, self.limit, self.engine = definition, limit, None

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "limit": self.limit, "engine": None}

    def size(self) -> int:
        """One more than the highest id of the vocabulary."""
        content = json.loads(self.definition)
        return 1 + max([*content["model"]["vocab"].values(), *(t["id"] for t in content["added_tokens"])])

    def _start(self) -> None:
        content = json.loads(self.definition)
        letters = byte_letters()
        ends = content["model"].get("end_of_word_suffix") == WORD_END
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {}  # an end mark is a byte that no text has; it joins the last byte before any other merge
        for token, i in content["model"]["vocab"].items():
            if token not in self.special:
                ended = ends and token.endswith(WORD_END) and token != WORD_END
                letter_part = token[: -len(WORD_END)] if ended else token
                ranks[bytes(letters[c] for c in letter_part) + b"\xff" * ended] = i
        self.ends = ends
        self.engine = tiktoken.Encoding("file", pat_str=WITH_BLANKS, mergeable_ranks=ranks, special_tokens={} if ends else self.special)
        self.words = _Words(self.engine)

    def _ended(self, text: str) -> np.ndarray:
        for mark, i in self.special.items():
            if mark in text:
                parts = [self._ended(part) for part in text.split(mark)]
                return np.concatenate([x for part in parts for x in (np.array([i], "<u4"), part)][1:])
        return np.frombuffer(b"".join(map(self.words.__getitem__, text.split(" "))), "<u4")

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; null counts as empty."""
        if self.engine is None:
            self._start()
        if not text:
            return np.zeros(0, "<u4")
        if self.ends:
            if len(self.words) > self.limit:
                self.words.clear()
            return self._ended(text)
        return self.engine.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)

    def encode_all(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        return [self.encode(t) for t in texts]
