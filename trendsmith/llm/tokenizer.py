"""Byte-level BPE token ids and their byte lengths, from a vocabulary folder.

The rank file gives the same ids as the JSON file of the same vocabulary does
with the ``tokenizers`` library, several times faster. Only texts that hold the
string of a special token, which has an id of its own, and texts with a very
long run of white space, which overflows the fast encoder, go through
``tokenizers``.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

RANKS = "byte_bpe_50k.tiktoken"
VOCABULARY = "byte_bpe_50k.json"

# How the vocabulary splits text before merging: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The fast encoder fails on about a million white-space characters in a row.
_LONG_GAP = re.compile(r"\s{100000}")


def default_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@functools.cache
def _steady(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, VOCABULARY))


@functools.cache
def load(folder: str) -> tuple[Callable[[str], list[int]], np.ndarray]:
    """A function from a text to its ids and, for each id, the number of bytes its token stands for."""
    with open(os.path.join(folder, RANKS), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    special = {token.content: number for number, token in _steady(folder).get_added_tokens_decoder().items()}
    lengths = np.zeros(max(*ranks.values(), *special.values()) + 1, np.int64)
    for token, rank in (ranks | {content.encode(): number for content, number in special.items()}).items():
        lengths[rank] = len(token)
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if any(content in text for content in special) or _LONG_GAP.search(text):
            return _steady(folder).encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode, lengths
