"""Token ids on disk as wavelet matrices: compressed, yet open to single look-ups.

Each row of a file is a shard: up to about a million ids of consecutive documents, stored as one
plane of bits per binary digit. Any id, the count of a token up to a place, and the place of its
k-th occurrence are found from the planes without decoding the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.llm.token_encoder import encoder, tokenizer_file
from searchlens.session import run_dir

SHARD_TOKENS = 1 << 20
FILE_SCHEMA = ("part int, first long, doc_ids array<long>, lengths array<long>, size long, "
               "zeros array<long>, planes array<binary>")


class WaveletMatrix:
    """A sequence of ids as bit planes, highest digit first.

    After each plane the sequence is parted: ids with a 0 there, then those with a 1.
    """

    def __init__(self, size: int, zeros: list[int], planes: list[bytes]):
        self.size, self.zeros, self.planes = size, zeros, planes
        self._ranks: list[np.ndarray | None] = [None] * len(planes)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        values = ids.astype(np.uint16 if not len(ids) or ids.max() < 1 << 16 else np.uint32)
        zeros, planes = [], []
        for digit in reversed(range(int(ids.max()).bit_length() if len(ids) else 0)):
            ones = (values >> digit & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            low = values[~ones]
            zeros.append(len(low))
            values = np.concatenate([low, values[ones]])
        return cls(len(ids), zeros, planes)

    def _ones(self, level: int, place: int) -> int:
        """Ones of a plane before a place."""
        if self._ranks[level] is None:
            counts = np.bitwise_count(np.frombuffer(self.planes[level], np.uint8))
            self._ranks[level] = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        whole, rest = divmod(place, 8)
        inside = (self.planes[level][whole] & ((1 << rest) - 1)).bit_count() if rest else 0
        return int(self._ranks[level][whole]) + inside

    def __getitem__(self, place: int) -> int:
        """The id at a place."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        value = 0
        for level, plane in enumerate(self.planes):
            bit, ones = plane[place >> 3] >> (place & 7) & 1, self._ones(level, place)
            place = self.zeros[level] + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, stop: int) -> tuple[int, int]:
        """Where the token's occurrences before ``stop`` lie after the last plane."""
        if token >> len(self.planes) or token < 0:
            return 0, 0
        start = 0
        for level in range(len(self.planes)):
            low, high = self._ones(level, start), self._ones(level, stop)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, stop = self.zeros[level] + low, self.zeros[level] + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, token: int, stop: int | None = None) -> int:
        """Occurrences of a token before ``stop`` (default: in all)."""
        start, end = self._range(token, self.size if stop is None else min(stop, self.size))
        return end - start

    def find(self, token: int, k: int) -> int:
        """The place of a token's k-th occurrence, from 0."""
        start, end = self._range(token, self.size)
        if not 0 <= k < end - start:
            raise IndexError(k)
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if self.count(token, middle + 1) <= k else (low, middle)
        return low

    def decode(self) -> np.ndarray:
        """All ids in order, as 32-bit integers."""
        values = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(np.frombuffer(self.planes[level], np.uint8), count=self.size, bitorder="little").astype(bool)
            before = np.empty_like(values)
            before[~ones] = values[:self.zeros[level]]
            before[ones] = values[self.zeros[level]:] | values.dtype.type(1 << (len(self.planes) - 1 - level))
            values = before
        return values.astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Write the ids of every row of ``docs(doc_id, text)``, each followed by ``end_id``, in ascending ``doc_id`` order.

    NULL and empty texts have the end id alone. Rows of one id lie side by side. A text longer than a
    shard has a shard of its own.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_json).encode, np.array([end_id], "<u4").tobytes()
        part, first = TaskContext.get().partitionId(), 0
        held: list[tuple[int, bytes]] = []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids for _, ids in held), "<u4"))
            return pa.RecordBatch.from_pylist([{
                "part": part, "first": first, "doc_ids": [doc for doc, _ in held], "lengths": [len(ids) // 4 for _, ids in held],
                "size": matrix.size, "zeros": matrix.zeros, "planes": matrix.planes}], schema=arrow_schema)

        size = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                if held and size + len(ids) // 4 > SHARD_TOKENS:
                    yield shard()
                    first, size = first + size, 0
                    held.clear()
                held.append((doc, ids))
                size += len(ids) // 4
        if held:
            yield shard()

    arrow_schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                              ("lengths", pa.list_(pa.int64())), ("size", pa.int64()), ("zeros", pa.list_(pa.int64())),
                              ("planes", pa.list_(pa.binary()))])
    docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        shards, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)``: the ids before each document in all files, and its own as little-endian 32-bit integers."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["size"], row["zeros"], row["planes"]).decode()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(len(ends), row["part"], np.int32)),
                     pa.array(starts + row["first"]), pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "part", "inside", "ids"])

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each task that wrote, so small enough to send to all; the ids stay where they are.
    sizes = files.groupBy("part").agg(F.sum("size").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return files.mapInArrow(decoded, "doc_id long, part int, inside long, ids binary").join(
        F.broadcast(sizes.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "ids")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer: str = "byte_bpe_50k", end_id: int = 2) -> DataFrame:
    """Write all ``documents`` as token files and describe what they hold, document by document."""
    path = run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer_file(f"{tokenizer}.json"), end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
