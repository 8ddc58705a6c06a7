"""Token ids of whole texts under the byte-level vocabulary of 50,257 entries."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The vocabulary's split of text into parts that are encoded alone.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text that holds this string gets its id there, as the vocabulary says.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
#: The faster of the two encoders fails on about twice as much white space in one run.
LONGEST_GAP = 500_000


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder with the vocabulary's files: ``folder``, or the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def _encoding(folder: str) -> tiktoken.Encoding:
    lines = (line.split() for line in Path(folder, "byte_bpe_50k.tiktoken").read_bytes().splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={END_OF_TEXT: END_OF_TEXT_ID},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines})


@lru_cache(maxsize=2)
def _tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(folder, "byte_bpe_50k.json")))


def encode(text: str | None, folder: str, closing_id: int) -> np.ndarray:
    """The ids of a text, then ``closing_id``.  A null text is empty."""
    text = text or ""
    if len(text) >= LONGEST_GAP and any(gap.end() - gap.start() >= LONGEST_GAP for gap in re.finditer(r"\s+", text)):
        ids = _tokenizer(folder).encode(text, add_special_tokens=False).ids
    else:
        ids = _encoding(folder).encode(text, allowed_special="all")
    return np.array([*ids, closing_id], "<u4")
