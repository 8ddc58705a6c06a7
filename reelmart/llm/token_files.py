"""Token ids in compact binary files that can be read from any position.

Ids lie in blocks of 1,024.  A block stores how far each id is above its least
one, packed at the width that nine tenths of them need; the few that need more
are listed as exceptions.  An index of block starts at the end of the file lets
a reader fetch any range of ids without the rest.

``token_blocks`` is a Spark data source: ``write_tokens`` writes documents in
ascending order of their ids, and ``read_tokens`` reads them back.

A file holds, in this order: blocks (least id, width, number of exceptions,
packed offsets, exception positions, exception offsets); the byte at which each
block starts and the last one ends; each document's id, whether it has one, and
where it ends; and the numbers of ids, blocks and documents.  All numbers are
little-endian.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from reelmart.llm.tokens import encode, tokenizer_folder

#: Ids in a block, and the share of them whose offsets fit the block's width.
BLOCK, FITTING = 1024, 0.9
#: Ids that a task holds at once, about.
HELD = 1 << 18
#: Closes every document.
CLOSING_ID = 2
#: Lists a folder's files in order; written last, so a folder without it is unfinished.
INDEX = "_index.json"

_HEADER = np.dtype([("least", "<u4"), ("width", "<u2"), ("exceptions", "<u2")])
_COUNTS = np.dtype([("ids", "<u8"), ("blocks", "<u8"), ("docs", "<u8")])


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks of ``ids``, each as bytes; the last one is filled up with its least id."""
    blocks = np.resize(ids, (-(-len(ids) // BLOCK), BLOCK)).astype("<u4")
    if rest := len(ids) % BLOCK:
        blocks[-1, rest:] = blocks[-1, :rest].min()
    least = blocks.min(axis=1)
    offsets = blocks - least[:, None]
    fitting = np.partition(offsets, int(FITTING * BLOCK), axis=1)[:, int(FITTING * BLOCK)]
    widths = np.ceil(np.log2(fitting.astype(float) + 1)).astype(int)
    packed: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        bits = np.unpackbits(offsets[rows].view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2, bitorder="little")
        low = np.packbits(bits[:, :, :width].reshape(len(rows), -1), axis=1, bitorder="little")
        large = offsets[rows] >> np.uint32(width) > 0 if width < 32 else np.zeros((len(rows), BLOCK), bool)
        for row, own, exceptional in zip(rows.tolist(), low, large, strict=True):
            at = np.flatnonzero(exceptional)
            header = np.array([(least[row], width, len(at))], _HEADER)
            packed[row] = b"".join((header.tobytes(), own.tobytes(), at.astype("<u2").tobytes(), offsets[row, at].tobytes()))
    return packed


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of blocks that start at these bytes of ``data``."""
    headers = np.array([np.frombuffer(data, _HEADER, 1, at)[0] for at in starts.tolist()], _HEADER)
    blocks = np.zeros((len(starts), BLOCK), "<u4")
    for width in np.unique(headers["width"]).tolist():
        rows = np.flatnonzero(headers["width"] == width)
        low = np.stack([np.frombuffer(data, np.uint8, width * BLOCK // 8, at + _HEADER.itemsize) for at in starts[rows].tolist()])
        bits = np.zeros((len(rows), BLOCK, 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(low, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
        blocks[rows] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    for row, (at, header) in enumerate(zip(starts.tolist(), headers, strict=True)):
        if n := int(header["exceptions"]):
            at += _HEADER.itemsize + int(header["width"]) * BLOCK // 8
            blocks[row, np.frombuffer(data, "<u2", n, at)] = np.frombuffer(data, "<u4", n, at + 2 * n)
    return (blocks + headers["least"][:, None]).ravel()


class TokenFile:
    """One file, open for reading: ``docs``, ``named``, ``ends`` and any range of ids."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        tail = file.size() - _COUNTS.itemsize
        ids, blocks, docs = np.frombuffer(file.read_at(_COUNTS.itemsize, tail), _COUNTS)[0].tolist()
        index = file.read_at(8 * (blocks + 1) + 17 * docs, tail - 8 * (blocks + 1) - 17 * docs)
        self.size, self._starts = ids, np.frombuffer(index, "<i8", blocks + 1)
        self.docs = np.frombuffer(index, "<i8", docs, 8 * (blocks + 1))
        self.ends = np.frombuffer(index, "<i8", docs, 8 * (blocks + 1 + docs))
        self.named = np.frombuffer(index, bool, docs, 8 * (blocks + 1 + 2 * docs))

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only their blocks are read."""
        if start >= stop:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK, -(-stop // BLOCK)
        begin, end = self._starts[first], self._starts[last]
        ids = unpack_blocks(self._file.read_at(int(end - begin), int(begin)), self._starts[first:last] - begin)
        return ids[start - first * BLOCK:stop - first * BLOCK]


@dataclass
class _Written(WriterCommitMessage):
    partition: int
    name: str
    ids: int


@dataclass
class _Part(InputPartition):
    name: str
    before: int


class _Writer(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        """One file per task.  A task that runs again writes another file, and the index lists only one."""
        partition = TaskContext.get().partitionId()
        name = f"tokens-{partition:06d}-{uuid.uuid4().hex}"
        storage, folder = fs.FileSystem.from_uri(self.folder)
        storage.create_dir(folder, recursive=True)
        docs, named, counts, sizes = [np.zeros(0, "<i8")], [np.zeros(0, bool)], [np.zeros(0, "<i8")], [0]
        held, waiting = [], 0
        with storage.open_output_stream(f"{folder}/{name}") as out:
            def flush(ids: np.ndarray) -> None:
                for block in pack_blocks(ids):
                    out.write(block)
                    sizes.append(len(block))

            for batch in iterator:
                docs.append(batch["doc_id"].fill_null(0).to_numpy(zero_copy_only=False))
                named.append(batch["doc_id"].is_valid().to_numpy(zero_copy_only=False))
                own = [np.frombuffer(ids.as_buffer(), "<u4") for ids in batch["ids"]]
                counts.append(np.array([len(ids) for ids in own], "<i8"))
                held, waiting = held + own, waiting + int(counts[-1].sum())
                if waiting >= HELD:
                    ids = np.concatenate(held)
                    whole = len(ids) // BLOCK * BLOCK
                    flush(ids[:whole])
                    held, waiting = [ids[whole:]], len(ids) - whole
            if waiting:
                flush(np.concatenate(held))
            ends = np.cumsum(np.concatenate(counts)).astype("<i8")
            total = int(ends[-1]) if len(ends) else 0
            for part in (np.cumsum(sizes).astype("<i8"), np.concatenate(docs).astype("<i8"), ends, np.concatenate(named),
                         np.array([(total, len(sizes) - 1, len(ends))], _COUNTS)):
                out.write(part.tobytes())
        return _Written(partition, name, total)

    def commit(self, messages: list[_Written | None]) -> None:
        files = sorted((m.partition, m.name, m.ids) for m in messages if m is not None)
        storage, folder = fs.FileSystem.from_uri(self.folder)
        storage.create_dir(folder, recursive=True)
        with storage.open_output_stream(f"{folder}/{INDEX}") as out:
            out.write(json.dumps([{"name": name, "ids": ids} for _, name, ids in files]).encode())


class _Reader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[_Part]:
        storage, folder = fs.FileSystem.from_uri(self.folder)
        with storage.open_input_stream(f"{folder}/{INDEX}") as index:
            files = json.loads(index.read())
        before = np.cumsum([0, *(f["ids"] for f in files)]).tolist()
        return [_Part(f["name"], at) for f, at in zip(files, before, strict=False)] or [_Part("", 0)]

    def read(self, partition: _Part) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        storage, folder = fs.FileSystem.from_uri(self.folder)
        with storage.open_input_file(f"{folder}/{partition.name}") as opened:
            file, first = TokenFile(opened), 0
            starts = np.concatenate(([0], file.ends[:-1]))
            while first < len(file.docs):
                last = max(first + 1, int(np.searchsorted(file.ends, starts[first] + HELD, "right")))
                ids = file.read(int(starts[first]), int(file.ends[last - 1]))
                at = (starts[first:last] - starts[first]).tolist()
                own = [ids[a:b].tobytes() for a, b in zip(at, [*at[1:], len(ids)], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.docs[first:last], mask=~file.named[first:last]), pa.array(starts[first:last] + partition.before),
                    pa.array(file.ends[first:last] - starts[first:last]), pa.array(own, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                first = last


class TokenBlocks(DataSource):
    """A folder of token files: ``doc_id, start`` (ids of all documents before), ``n_tokens`` and ``ids``."""

    @classmethod
    def name(cls) -> str:
        return "token_blocks"

    def schema(self) -> str:
        return "doc_id long, start long, n_tokens long, ids binary"

    def writer(self, schema, overwrite: bool) -> _Writer:
        return _Writer(self.options["path"])

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"])


def _encoded(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.iloc[a:a + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": [encode(t, folder, CLOSING_ID).tobytes() for t in part["text"].array]})

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_dir: str | None = None) -> None:
    """Write the token ids of all documents to a new folder, in ascending order of ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``path``
    is a folder that every machine reaches: a shared one, or a URI of HDFS, S3,
    GCS or Azure.  Every document ends with the closing id.

    A null or empty text has the closing id alone.  Rows without an id come
    first; repeated rows are all written.  Very long texts span many blocks.  An
    empty table gives a folder that reads back empty.
    """
    docs.sparkSession.dataSource.register(TokenBlocks)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (rows.orderBy("doc_id", F.xxhash64("text")).mapInPandas(_encoded(tokenizer_folder(tokenizer_dir)), "doc_id long, ids binary")
     .write.format(TokenBlocks.name()).mode("append").save(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder: ``doc_id, start, n_tokens, ids`` (unsigned 32-bit little-endian)."""
    spark.dataSource.register(TokenBlocks)
    return spark.read.format(TokenBlocks.name()).load(path)
