"""Token ids of whole texts by a public byte-level BPE vocabulary, for use inside Python tasks."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"

# The vocabulary's only special token, which a text may spell out.
_SPECIAL_TOKENS = {"<|endoftext|>": 50256}

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Ids of whole texts.  A text that spells out a special token gets that token's id."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=_SPECIAL_TOKENS)

    def encode(self, text: str) -> np.ndarray:
        """The ids as unsigned 16-bit numbers."""
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u2")


_encoders: dict[str, TextEncoder] = {}


def encoder(folder: str) -> TextEncoder:
    """The encoder of a vocabulary folder, loaded once per Python worker."""
    if folder not in _encoders:
        _encoders[folder] = TextEncoder(folder)
    return _encoders[folder]
