"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json

import tiktoken

from stratiform.llm.tokens import byte_letters

# How the vocabulary cuts text before merging: contractions, words, numbers, signs and white space.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteIds:
    """Ids of texts as bytes: two bytes per id if all ids fit, else four (``width``).

    Texts are encoded whole. Looking up their words in a table of known ones takes longer than merging them anew.
    """

    def __init__(self, path: str):
        with open(path) as file:
            content = json.load(file)
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): rank for token, rank in content["model"]["vocab"].items()}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {token: rank for token, rank in ranks.items() if rank not in special.values()}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.width = 2 if self.encoding.max_token_value < 1 << 16 else 4

    def of_text(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype(f"<u{self.width}").tobytes()


_known: dict[str, ByteIds] = {}


def byte_ids(path: str) -> ByteIds:
    """This process's ids for the vocabulary file at ``path``."""
    if path not in _known:
        _known[path] = ByteIds(path)
    return _known[path]
