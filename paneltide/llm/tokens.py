"""Byte-level BPE ids of whole texts."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's tokenizer cuts a text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's one special token.
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def rank_encoding(file: str | None = None) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once in each process.

    ``file`` has a line for each token: its bytes in base64 and its id.  By
    default it is ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names.
    The special token gets the id after the last rank, also where its name
    stands in a text.
    """
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
    if not text:
        return np.empty(0, "<u4")
    # The plain call is much faster, and right for any text without the special token.
    return np.array(encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text), "<u4")
