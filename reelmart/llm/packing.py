"""Packing documents into training sequences by powers of two.

A document's tokens are cut into as many full sequences as fit, and the rest
into pieces whose lengths are the powers of two in its binary form.  Each piece
is a sequence of its own, so none crosses documents and none needs padding; a
training batch draws from one length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.tokens import encode, tokenizer_folder

#: Closes every document.
CLOSING_ID = 1


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Full sequences first, then the powers of two of the rest in falling order."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(longest.bit_length() - 1, -1, -1) if rest >> k & 1]


def _pieces(folder: str, longest: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array, strict=True):
                ids = encode(text, folder, CLOSING_ID)
                data, start = ids.tobytes(), 0
                for length in piece_lengths(len(ids), longest):
                    rows.append((doc_id, start, length, data[4 * start:4 * (start + length)], len(ids)))
                    start += length
                if len(rows) >= 5000:
                    yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])

    return run


def pack(docs: DataFrame, tokenizer_dir: str | None = None, longest: int = 2048) -> DataFrame:
    """One row per training sequence, of ``longest`` tokens (a power of two) at most.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_dir`` holds the vocabulary's files on every machine; it is
    the folder in the environment variable TOKENIZER_DIR unless given.  Returns
    ``doc_id, start`` (the document's tokens before), ``length, ids`` (unsigned
    32-bit little-endian), ``doc_tokens, sequence_id`` and ``offset`` (0).

    A null or empty text has one token, the closing one; a very long one has many
    full sequences.  Rows without an id and repeated rows are packed like others.
    An empty table gives an empty result.  Documents are cut where they lie:
    nothing is shuffled.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        _pieces(tokenizer_folder(tokenizer_dir), longest), "doc_id long, start long, length long, ids binary, doc_tokens long"
    ).withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Write sequences in one folder per length, for batches of equal lengths."""
    sequences.write.partitionBy("length").parquet(path)
