"""Token ids of whole texts for byte-level BPE vocabularies stored as tokenizer JSON files."""

from __future__ import annotations

import json

import numpy as np

#: The split rule of byte-level BPE: contractions, then letters, numbers or other signs with
#: the space before them, then blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_sign() -> dict[str, int]:
    """Vocabulary files write visible Latin-1 bytes as themselves, the others as signs from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def encoding(path: str):
    """The encoding of the vocabulary at ``path``. Each Python worker keeps it in tiktoken's own table of encodings."""
    import tiktoken
    from tiktoken.registry import ENCODINGS

    if path in ENCODINGS:
        return ENCODINGS[path]
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    signs, added = byte_of_sign(), {t["content"]: t["id"] for t in found["added_tokens"]}
    ranks = {bytes(signs[c] for c in token): rank for token, rank in found["model"]["vocab"].items() if rank not in added.values()}
    ENCODINGS[path] = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
    return ENCODINGS[path]


def encode(path: str, text: str) -> list[int]:
    """The ids of ``text``. The strings of added tokens, such as an end mark, get those tokens' ids."""
    known = encoding(path)
    if any(token in text for token in known.special_tokens_set):
        return known.encode(text, allowed_special="all")
    return known.encode_ordinary(text)


def token_ids(path: str, text: str) -> np.ndarray:
    """The ids of ``text`` as little-endian unsigned 32-bit integers."""
    return np.array(encode(path, text), "<u4")
