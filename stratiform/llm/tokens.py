"""Token ids of whole texts under a word-level BPE vocabulary.

The vocabulary's tokenizer lower-cases text, drops white space and never joins text across it, so a
text's ids are those of its words in turn. Words repeat far more than they differ: each Python worker
keeps the ids of words that it has met, by hash, and only new words are tokenized.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from stratiform.llm.words import words_of

KEPT_WORDS = 500_000
"""Words a worker remembers; beyond this number it starts afresh."""
NEW_WORDS = 1 << 14
"""New words that are tokenized at a time: as Python strings they take many times their bytes."""

_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ\n]+")
_END, _NEXT = "\0", "\n"


def byte_letters() -> dict[str, int]:
    """The byte that each printable character of a byte-level vocabulary stands for."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _plain_encoding(path: str) -> tiktoken.Encoding:
    """The same merges for plain words, each piece closed by a zero byte instead of a word-end mark."""
    with open(path) as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters, ranks = byte_letters(), {}
    for token, rank in vocabulary.items():
        body = token.removesuffix("</w>")
        if all(letter in letters for letter in body):
            content = bytes(letters[letter] for letter in body)
            if not set(content) & {0, 10}:
                ranks[content + (b"\0" if body != token else b"")] = rank
    ranks |= {b"\0": len(vocabulary), b"\n": len(vocabulary) + 1}
    return tiktoken.Encoding("plain-words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})


class WordIds:
    """Ids of words by their hash, in one flat array."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.plain = _plain_encoding(path)
        self.next_word = self.plain.encode_ordinary(_NEXT)[0]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, one word after another, and how many each has."""
        plain = [bool(_PLAIN.fullmatch(w)) and "<|" not in w for w in words]
        text = _NEXT.join(w if p else "" for w, p in zip(words, plain, strict=True)).lower() + _NEXT
        found = self.plain.encode_to_numpy(_PIECE.sub(rf"\g<0>{_END}", text), disallowed_special=())
        ends = np.flatnonzero(found == self.next_word)
        sizes = np.diff(ends, prepend=-1) - 1
        ids = found[found != self.next_word]
        if not all(plain):
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            for i in np.flatnonzero(~np.array(plain)):
                parts[i] = np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, np.uint32)
                sizes[i] = len(parts[i])
            ids = np.concatenate(parts)
        return ids, sizes

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Remember the words that lie in ``data`` from ``starts`` to ``ends``."""
        parts = []
        for first in range(0, len(hashes), NEW_WORDS):
            spans = zip(starts[first : first + NEW_WORDS].tolist(), ends[first : first + NEW_WORDS].tolist(), strict=True)
            parts.append(self._encode([data[a:b].tobytes().decode("utf-8", "replace") for a, b in spans]))
        ids, sizes = (np.concatenate(column) for column in zip(*parts, strict=True))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        order = np.argsort(merged := np.concatenate([self.hashes, hashes]), kind="stable")
        self.hashes = merged[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, ids])

    def of_texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in turn, and each row's first id (one more than rows)."""
        words = words_of(data, offsets)
        if len(self.hashes) > KEPT_WORDS:
            self._forget()
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == distinct[inside]
        if not known.all():
            new = first[~known]
            self._learn(distinct[~known], data, words.starts[new], words.ends[new])
            place = np.searchsorted(self.hashes, distinct)
        sizes = self.sizes[place][which]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[place][which] - (ends - sizes), sizes)
        ids = self.ids[shift + np.arange(len(shift))]
        return ids, np.concatenate([[0], ends])[words.rows]


_known: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """This process's ids for the vocabulary file at ``path``."""
    if path not in _known:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _known[path] = WordIds(path)
    return _known[path]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
