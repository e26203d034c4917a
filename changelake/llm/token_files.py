"""Token-id files in patched frame-of-reference blocks.

A shard file holds the ids of a run of documents, one after another, in blocks
of ``BLOCK`` ids. A block stores each id less the block's minimum in a bit width
that fits all but a chosen share of them; the ids that do not fit stand whole in
the block's exception list. Layout, all numbers little-endian:

    blocks     per block: packed values, then exceptions (uint16 place, uint32 id)
    index      per block: uint64 start in the file, uint32 minimum, uint16 exceptions, uint16 width
    documents  an Arrow stream of (doc, n_tokens)
    trailer    uint64 start of index, uint64 start of documents, uint64 ids in the file, b"PFORIDS1"

The last block is filled up with copies of its last id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.llm.scratch import saved
from changelake.llm.shared_files import create, open_file
from changelake.llm.text_kernel import chunks
from changelake.llm.token_encoder import encoder
from changelake.session import work_dir

BLOCK = 1024
#: Share of a block's ids, in percent, that the packed width must hold.
FITTING = 95
#: Blocks that are packed or unpacked at once.
_RUN = 256
_INDEX = np.dtype([("start", "<u8"), ("low", "<u4"), ("outliers", "<u2"), ("width", "<u2")])
_OUTLIER = np.dtype([("place", "<u2"), ("id", "<u4")])
_MAGIC = b"PFORIDS1"


def pack_blocks(ids: np.ndarray, start: int) -> tuple[bytes, np.ndarray]:
    """Bytes and index rows of whole blocks, the first of which begins at file offset `start`."""
    blocks = ids.reshape(-1, BLOCK)
    low = blocks.min(axis=1)
    rest = blocks - low[:, None]
    fitting = np.partition(rest, BLOCK * FITTING // 100, axis=1)[:, BLOCK * FITTING // 100]
    width = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(int)
    out = rest >= (np.uint64(1) << width.astype(np.uint64))[:, None]
    index = np.zeros(len(blocks), _INDEX)
    index["low"], index["width"], index["outliers"] = low, width, out.sum(axis=1)
    rest = np.where(out, 0, rest).astype("<u4")
    packed: list[bytes] = [b""] * len(blocks)
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        bits = np.unpackbits(rest[rows].view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2, bitorder="little", count=w)
        for k, line in zip(rows.tolist(), np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little"), strict=True):
            packed[k] = line.tobytes()
    for k in np.flatnonzero(index["outliers"]).tolist():
        places = np.flatnonzero(out[k])
        extra = np.zeros(len(places), _OUTLIER)
        extra["place"], extra["id"] = places, blocks[k][places]
        packed[k] += extra.tobytes()
    index["start"] = start + np.concatenate([[0], np.cumsum([len(x) for x in packed])[:-1]])
    return b"".join(packed), index


def unpack_blocks(data: bytes, index: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks, given their bytes and index rows."""
    begin = (index["start"] - index["start"][0]).astype(np.int64)
    raw, out = np.frombuffer(data, np.uint8), np.zeros((len(index), BLOCK), "<u4")
    for w in np.unique(index["width"]).tolist():
        rows = np.flatnonzero(index["width"] == w)
        if w:
            size = BLOCK * w // 8
            bits = np.unpackbits(raw[begin[rows][:, None] + np.arange(size)], axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
            whole = np.zeros((len(rows), BLOCK, 4), np.uint8)
            some = np.packbits(bits, axis=2, bitorder="little")
            whole[:, :, : some.shape[2]] = some
            out[rows] = whole.view("<u4")[:, :, 0]
    out += index["low"][:, None]
    for k in np.flatnonzero(index["outliers"]).tolist():
        at = begin[k] + BLOCK * int(index["width"][k]) // 8
        extra = np.frombuffer(data, _OUTLIER, int(index["outliers"][k]), at)
        out[k, extra["place"]] = extra["id"]
    return out.reshape(-1)


class _Writer:
    """Appends documents to a new shard file; memory holds one run of blocks."""

    def __init__(self, folder: str, name: str):
        self.path, self.file = create(folder, name)
        self.waiting: list[np.ndarray] = []
        self.count = self.total = self.at = 0
        self.index: list[np.ndarray] = []
        self.docs: list[pa.RecordBatch] = []

    def add(self, doc: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.docs.append(pa.RecordBatch.from_arrays([doc, pa.array(sizes, pa.int64())], names=["doc", "n_tokens"]))
        self.waiting.append(ids)
        self.count += len(ids)
        self.total += len(ids)
        if self.count >= BLOCK * _RUN:
            self._flush(self.count // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting)
        for k in range(0, n, BLOCK * _RUN):
            data, index = pack_blocks(ids[k : min(n, k + BLOCK * _RUN)], self.at)
            self.file.write(data)
            self.index.append(index)
            self.at += len(data)
        self.waiting, self.count = [ids[n:]], len(ids) - n

    def close(self) -> None:
        if self.count:
            last = np.concatenate(self.waiting)
            self.waiting = [np.concatenate([last, np.full(-len(last) % BLOCK, last[-1], last.dtype)])]
            self._flush(len(self.waiting[0]))
        index = np.concatenate([np.zeros(0, _INDEX), *self.index]).tobytes()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self.docs[0].schema) as out:
            for batch in self.docs:
                out.write_batch(batch)
        docs = sink.getvalue().to_pybytes()
        self.file.write(index + docs + np.array([self.at, self.at + len(index), self.total], "<u8").tobytes() + _MAGIC)
        self.file.close()


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int | None, by_word: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, write shard files below `folder`, and return their list: shard, path, n_docs, n_tokens.

    `tokenizer_json` is the text of a tokenizer file. Documents stand in ascending
    id order over the shards (null first; equal ids in a fixed order of their
    texts), each closed by `end_id`. A null or empty text gives the end id alone.
    `by_word` speeds up tokenizers none of whose tokens spans a word end. Other
    columns of `docs` are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, n = encoder(model.value, by_word).encode, None, 0
        shard = TaskContext.get().partitionId()
        for part in chunks(batches, "text", 1 << 21):
            writer = writer or _Writer(folder, f"shard-{shard:06d}")
            ids, ends = encode(part.column("text"))
            if end_id is not None:
                ids = np.insert(ids, ends[1:], end_id)
                ends = ends + np.arange(len(ends))
            writer.add(part.column("doc"), ids, np.diff(ends))
            n += part.num_rows
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [writer.path], "n_docs": [n], "n_tokens": [writer.total]})

    schema = "shard long, path string, n_docs long, n_tokens long"
    ordered = docs.repartitionByRange("doc").sortWithinPartitions("doc", F.xxhash64("text"))
    return saved(ordered.mapInArrow(run, schema), "token-shards")


def _documents(path: str) -> Iterator[tuple[object, int, np.ndarray]]:
    """(doc, first place in the file, ids) in file order; holds one run of blocks and one document."""
    with open_file(path) as file:
        size = file.size()
        file.seek(size - 32)
        tail = file.read(32)
        if tail[24:] != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        index_at, docs_at, total = np.frombuffer(tail[:24], "<u8").astype(int).tolist()
        file.seek(index_at)
        index = np.frombuffer(file.read(docs_at - index_at), _INDEX)
        docs = pa.ipc.open_stream(file.read(size - 32 - docs_at))
        ids, block, place = np.zeros(0, np.uint32), 0, 0
        for batch in docs:
            for doc, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                parts, have = [ids], len(ids)
                while have < n:
                    end = min(block + _RUN, len(index))
                    stop = int(index["start"][end]) if end < len(index) else index_at
                    file.seek(int(index["start"][block]))
                    more = unpack_blocks(file.read(stop - int(index["start"][block])), index[block:end])
                    parts.append(more[: total - block * BLOCK])
                    have, block = have + len(parts[-1]), end
                ids = np.concatenate(parts) if len(parts) > 1 else ids
                yield doc, place, ids[:n]
                ids, place = ids[n:], place + n


def _read(shards: DataFrame, kind: T.DataType, column: str, out: T.DataType, value) -> DataFrame:
    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField(column, out)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                rows: list[tuple] = []
                held = 0
                for doc, place, ids in _documents(path):
                    rows.append((doc, before + place, len(ids), value(ids)))
                    held += len(ids)
                    if held > 1 << 20:
                        yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*rows, strict=True), strict=True)))
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*rows, strict=True), strict=True)))

    # one row per shard file: the running total over them is small
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    files = shards.withColumn("before", F.coalesce(before, F.lit(0))).select("path", "before")
    # the list is tiny but its files are not: a stated number keeps Spark from merging their tasks into one
    files = files.repartitionByRange(max(1, shards.count()), "path")
    return files.mapInArrow(run, schema)


def read_tokens(shards: DataFrame, id_type: T.DataType | None = None) -> DataFrame:
    """Every document of the listed shard files: doc_id, start, n_tokens and its ids."""
    return _read(shards, id_type or T.LongType(), "ids", T.ArrayType(T.LongType()), lambda ids: ids.tolist())


def read_checksums(shards: DataFrame, id_type: T.DataType | None = None) -> DataFrame:
    """The same with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers, in place of the ids."""
    return _read(shards, id_type or T.LongType(), "ids_crc32", T.LongType(), lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def token_folder(spark) -> str:
    """A new folder for one run's shard files, in the store that the cluster shares."""
    return work_dir(spark, "token-files")
