"""Token ids as files: bit-shuffled, compressed and indexed.

A file is a Parquet table, which Spark writes and commits as a whole even if executors are lost. Each row is a
*chunk*: ids of whole documents in blocks of 65,536. A block is transposed into byte planes (all lowest bytes,
then all second bytes, ...) and each plane into bit planes, so that equal bits lie side by side; each byte plane
is compressed with zstandard on its own. The chunk's index has every document's id, place and number of ids.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerlens.llm.storage import shuffle_partitions
from wagerlens.llm.text_arrays import pieces, text_bytes
from wagerlens.llm.text_pieces import distinct_pieces, gather, piece_starts
from wagerlens.session import scratch_path

BLOCK_IDS = 1 << 16
END_ID = 0
CACHED_PIECES = 300_000  # what a task remembers; when full it starts afresh, which changes no result
SLICE_BYTES = 4 << 20


def pack_block(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes of up to 65,536 unsigned 32-bit ids, each bit-shuffled."""
    planes = np.ascontiguousarray(ids.astype("<u4")).view(np.uint8).reshape(-1, 4).T
    packer = zstandard.ZstdCompressor(level=1)
    return [packer.compress(np.packbits(np.unpackbits(np.ascontiguousarray(p)).reshape(-1, 8).T).tobytes()) for p in planes]


def unpack_block(planes: list[bytes], count: int) -> np.ndarray:
    """The ids of a packed block."""
    out = np.zeros((count, 4), np.uint8)
    for k, plane in enumerate(planes):
        bits = np.unpackbits(np.frombuffer(zstandard.ZstdDecompressor().decompress(plane), np.uint8))[:8 * count]
        out[:, k] = np.packbits(bits.reshape(8, count).T)
    return out.reshape(-1).view("<u4")


class _Encoder:
    """Ids of texts by the tokenizers library, which sees each different piece of text once."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, np.ndarray] = {}

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts joined, and where each text's ids start."""
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        found, number = distinct_pieces(data, starts)
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = [p for p in found if p not in self.known]
        for piece, encoding in zip(new, self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)):
            self.known[piece] = np.array(encoding.ids, np.uint32)
        ids = [self.known[p] for p in found]
        flat, begin = gather(np.concatenate(ids), np.concatenate([[0], np.cumsum([len(i) for i in ids])]), number)
        return flat, begin[np.searchsorted(starts, offsets)]


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> _Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return _Encoder(definition)


_CHUNK = ("part int, chunk int, first_id long, n_ids long, blocks array<array<binary>>, "
          "starts array<long>, doc_ids array<{id}>")


def _chunks(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk, written = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for piece in pieces(batch, size=SLICE_BYTES):
                ids, offsets = _encoder(definition).encode(*text_bytes(piece.column("text")))
                ids = np.insert(ids, offsets[1:], END_ID)
                offsets = offsets + np.arange(len(offsets))
                blocks = [pack_block(ids[a:a + BLOCK_IDS]) for a in range(0, len(ids), BLOCK_IDS)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([written]), pa.array([len(ids)]),
                     pa.array([blocks], pa.list_(pa.list_(pa.binary()))), pa.array([offsets[:-1]], pa.list_(pa.int64())),
                     pa.ListArray.from_arrays(pa.array([0, piece.num_rows], pa.int32()), piece.column("doc_id"))],
                    names=["part", "chunk", "first_id", "n_ids", "blocks", "starts", "doc_ids"])
                chunk, written = chunk + 1, written + len(ids)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids in ascending doc_id order, an end id after each document.

    A null or empty text has the end id alone. Rows with equal doc_id lie in order of their text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(docs), "doc_id").sortWithinPartitions(
        "doc_id", "text").mapInArrow(_chunks(definition), _CHUNK.format(id=docs.schema["doc_id"].dataType.simpleString())).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            count, first = row.column("n_ids")[0].as_py(), row.column("before")[0].as_py()
            blocks = row.column("blocks")[0].as_py()
            ids = np.concatenate([unpack_block(b, min(BLOCK_IDS, count - n * BLOCK_IDS)) for n, b in enumerate(blocks)])
            starts = np.append(row.column("starts").flatten().to_numpy(), count)
            data = memoryview(ids.tobytes())
            yield pa.RecordBatch.from_arrays(
                [row.column("doc_ids").flatten(), pa.array(first + starts[:-1]), pa.array(np.diff(starts)),
                 pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), starts[1:].tolist())], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.astype(np.int32)))],
                names=["doc_id", "start", "n_tokens", "ids_crc32", "token_ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, token_ids) of each document; ``start`` counts the ids of all before it."""
    chunks = spark.read.parquet(path)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("ids"))  # one row for each file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base"))
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    return chunks.join(F.broadcast(parts), "part").withColumn("before", F.col("base") + F.col("first_id")).select(
        "before", "n_ids", "blocks", "starts", "doc_ids").mapInArrow(
        _documents, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long, token_ids array<int>")


def document_token_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents table as token files and read back where each document lies."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_path)
    return read_token_files(spark, path).drop("token_ids")
