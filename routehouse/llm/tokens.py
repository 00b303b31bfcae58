"""Token ids of whole texts from a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken

# Possessive forms of the vocabulary's word pattern: the same words, without a stack that grows with them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"
LONG_TEXT = 100_000
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of vocabulary files; the environment variable TOKENIZER_DIR by default."""
    return folder or os.environ["TOKENIZER_DIR"]


def byte_bpe(folder: str, name: str = "byte_bpe_50k") -> tiktoken.Encoding:
    """Read a vocabulary file.  The end-of-text string gets the id after the last rank."""
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def _stretches(text: str) -> Iterator[str]:
    """Cut a long text around long white space, where the pattern ends a word anyway."""
    start = 0
    for space in _LONG_SPACE.finditer(text) if len(text) > LONG_TEXT else ():
        # The last white space before a word belongs to that word.
        end = space.end() - (space.end() < len(text))
        yield text[start:space.start()]
        yield text[space.start():end]
        start = end
    yield text[start:]


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of a text as 32-bit integers; null has none.  An end-of-text string inside it is one token."""
    ids = []
    for k, part in enumerate((text or "").split(END_OF_TEXT)):
        if k:
            ids.append(encoding.eot_token)
        for stretch in _stretches(part):
            ids += encoding.encode_ordinary(stretch)
    return np.array(ids, "<u4")
