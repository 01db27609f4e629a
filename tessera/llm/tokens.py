"""Token ids of whole texts."""

from __future__ import annotations

import base64
import json
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE vocabularies of the GPT-2 family split a text before merging. The first group needs no
#: look-ahead, so the expression engine finds nearly every part in a single step.
SPLIT = r"""(?:'(?:[sdmt]|ll|ve|re)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+))|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=2)
def encoder(ranks_path: str) -> tiktoken.Encoding:
    """The tokenizer of a ``.tiktoken`` rank file, loaded once per Python process.

    The ``.json`` file of the same name beside it lists the special tokens, which stand for themselves
    wherever a text holds them.
    """
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    with open(ranks_path.removesuffix(".tiktoken") + ".json", "rb") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding(ranks_path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(ranks_path: str, text: str | None, end_id: int) -> np.ndarray:
    """The ids of a text (a null one is empty) and ``end_id``, as little-endian unsigned 32-bit numbers."""
    ids = encoder(ranks_path).encode_to_numpy(text or "", allowed_special="all", disallowed_special=())
    return np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
