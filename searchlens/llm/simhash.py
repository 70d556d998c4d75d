"""Near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.columns import free_name
from searchlens.llm.components import connected_components
from searchlens.session import checkpointed

BITS = 64
HASH_SEED = 42
# Reference fingerprints whose distances every fingerprint carries.
PIVOTS = [random.Random(seed).getrandbits(BITS) - (1 << (BITS - 1)) for seed in range(12)]


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included (0 without words).

    A-Z count as a-z. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), "<u8")
    set_bits = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, fp)``: each row's fingerprint as a signed long."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(fps, pa.int64())], ["id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
                       ).mapInArrow(of_batches, "id long, fp long")


def _band(value: Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(value, low).bitwiseAND((1 << width) - 1)


def _block_keys(fp: Column, max_distance: int) -> Column:
    """Keys of which two fingerprints within ``max_distance`` bits share at least one.

    Of ``max_distance + 1`` bands one is equal in both; so is one band of the bits
    that remain. Each such pair of bands, with its place, makes a key.
    """
    n = max_distance + 1
    edges = [i * BITS // n for i in range(n + 1)]
    keys = []
    for i in range(n):
        low, width = edges[i], edges[i + 1] - edges[i]
        left = BITS - width
        below = fp.bitwiseAND((1 << low) - 1) if low else F.lit(0).cast("long")
        above = F.shiftleft(F.shiftrightunsigned(fp, low + width), low) if low + width < BITS else F.lit(0).cast("long")
        rest = below.bitwiseOR(above)
        for j in range(n):
            start, stop = j * left // n, (j + 1) * left // n
            keys.append(F.struct(F.lit(i * n + j).alias("place"), _band(fp, low, width).alias("band"),
                                 _band(rest, start, stop - start).alias("inner")))
    return F.array(*keys)


def close_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` between the ``node`` ids of distinct fingerprints ``fp`` within ``max_distance`` bits.

    The distances to the pivots are computed once per fingerprint. By the triangle
    inequality a pair can only be close if no pivot's distances differ by more than
    ``max_distance``; what passes is verified bit by bit. Rows meet on exact block keys.
    """
    table = distinct.select("node", "fp", *(F.bit_count(F.col("fp").bitwiseXOR(p)).cast("byte").alias(f"d{i}")
                                            for i, p in enumerate(PIVOTS)))
    keyed = table.withColumn("key", F.explode(_block_keys(F.col("fp"), max_distance)))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = F.col("a.fp") < F.col("b.fp")
    for i in range(len(PIVOTS)):
        near &= F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) <= max_distance
    near &= F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_distance
    return a.join(b, (F.col("a.key") == F.col("b.key")) & near).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def simhash_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Texts whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest id that links reach, its own included. NULL and
    wordless texts share fingerprint zero. Repeated ids count as rows of one document
    each; other columns are ignored, and an empty table gives an empty result.
    Equal fingerprints collapse to one row before any comparison, so a group of copies
    costs no more than one text.
    """
    fps = checkpointed(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = checkpointed(fps.groupBy("fp").agg(F.min("id").alias("node")))
    groups = connected_components(close_fingerprints(distinct, max_distance))
    labels = distinct.join(groups, "node", "left").select(
        "fp", F.coalesce("component_id", "node").alias("component_id"))
    return fps.join(labels, "fp").select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row of ``docs(doc_id, text)`` for each group of near-duplicates, with all its columns.

    That with the smallest id stays; NULL ids come last, and of one id the smallest hash of the text counts.
    Of rows with equal id and text any one stays.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.record_batch([*batch.columns[:2], pa.array(fps, pa.int64())], ["id", "text_hash", "fp"])

    text_hash = F.xxhash64("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), text_hash.alias("text_hash"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(of_batches, "id long, text_hash long, fp long")
    distinct = checkpointed(rows.groupBy("fp").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "text_hash")).alias("first")))
    # Fingerprints are the nodes: unlike ids, they are never NULL or shared.
    groups = connected_components(close_fingerprints(distinct.select(F.col("fp").alias("node"), "fp"), max_distance))
    name = free_name(docs, "row")
    chosen = distinct.join(groups, F.col("fp") == F.col("node"), "left").groupBy(F.coalesce("component_id", "fp")).agg(
        F.min("first").alias(name)).select(name)
    row = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").cast("long").alias("id"), text_hash.alias("text_hash"))
    return docs.withColumn(name, row).join(chosen, name, "left_semi").dropDuplicates([name]).select(docs.columns)


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: 3-word shingles, at most 3 differing bits."""
    return simhash_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
