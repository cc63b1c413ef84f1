"""Token files: every text as token ids, compressed document by document with a shared dictionary.

A token file folder holds three Parquet tables, so any file system that Spark
can write serves, and Spark's commit protocol keeps a lost task from leaving
half a file:

* ``dictionary``: the zstandard dictionary and its hash (one row),
* ``blocks``: runs of successive documents in ascending ``doc_id`` order. Each
  block has the documents' compressed ids in one ``payload``, the byte offset
  at which each ends, and the hash of the dictionary that decodes them,
* ``parts``: how many ids stand before each run of blocks.

Short documents compress badly alone; the dictionary, trained on ids of short
documents, gives each the benefit of a common past while it stays readable by
itself: a reader takes one slice of one payload.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .encoder import checksum, encoder
from .ordering import part_starts
from .textscan import blocks

#: About how many documents the dictionary is trained on, and the ids taken from the beginning of each.
SAMPLE_ROWS, SAMPLE_IDS = 2_000, 1_000
DICTIONARY_BYTES = 1 << 16
LEVEL = 3

BLOCKS = (
    "part int, block int, before long, first_id long, last_id long, dictionary string, "
    "doc_ids array<long>, n_tokens array<long>, ends array<long>, payload binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id``, ``text``; other columns are ignored) into token files in the new folder ``path``.

    ``tokenizer`` is a file of the ``tokenizers`` library; ``end_id`` closes
    each document. A null text is empty and a row that repeats is written
    again. Documents with a null ``doc_id`` come first.
    """
    docs = docs.select("doc_id", "text")
    dictionary = train_dictionary(docs, tokenizer, end_id)
    name = hashlib.sha256(dictionary).hexdigest()[:16] if dictionary else ""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pack = encoder(tokenizer, end_id).encode, _compressor(dictionary)
        part, number, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for run in blocks(batch):
                ids, first = encode(run.column("text"))
                frames = [pack.compress(ids[a:b].astype("<u4").tobytes()) for a, b in zip(first[:-1], first[1:])]
                doc_ids = run.column("doc_id").to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "part": part, "block": number, "before": before, "first_id": doc_ids[0], "last_id": doc_ids[-1],
                            "dictionary": name, "doc_ids": doc_ids, "n_tokens": np.diff(first).tolist(),
                            "ends": np.cumsum([len(x) for x in frames]).tolist(), "payload": b"".join(frames),
                        }
                    ],
                    schema=BLOCK_ARROW,
                )
                number, before = number + 1, before + len(ids)

    spark = docs.sparkSession
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, content binary").write.parquet(f"{path}/dictionary")
    docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, BLOCKS).write.parquet(f"{path}/blocks")
    sizes = spark.read.parquet(f"{path}/blocks").select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    part_starts(sizes, F.sum("n")).write.parquet(f"{path}/parts")


BLOCK_ARROW = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64())]
    + [("dictionary", pa.string())]
    + [(x, pa.list_(pa.int64())) for x in ("doc_ids", "n_tokens", "ends")]
    + [("payload", pa.binary())]
)


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A zstandard dictionary from the first ``SAMPLE_IDS`` ids of about ``SAMPLE_ROWS`` documents.

    The sample is taken by a hash of ``doc_id``, so a rerun trains the same
    dictionary. With too few ids there is none (empty bytes), and documents are
    compressed without.
    """
    written = docs.where(F.length("text") > 0)
    share = min(1.0, SAMPLE_ROWS / max(1, written.count()))
    taken = written.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in blocks(batch):
                ids, first = encoder(tokenizer, end_id).encode(run.column("text"))
                samples = [ids[a : min(b, a + SAMPLE_IDS)].astype("<u4").tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(samples, pa.binary())], names=["ids"])

    samples = sorted(bytes(row.ids) for row in taken.mapInArrow(serialise, "ids binary").collect())
    if len(samples) < 16 or sum(map(len, samples)) < 2 * DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    return row["dictionary"], bytes(row["content"])


def _documents(name: str, dictionary: bytes, blocks_of: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int, int, np.ndarray]]:
    """part, ids before it there, doc_id and ids of every document of some blocks."""
    unpack = _decompressor(dictionary)
    for batch in blocks_of:
        for row in batch.to_pylist():
            if row["dictionary"] != name:
                raise ValueError(f"block {row['block']} was written with dictionary {row['dictionary']}, not {name}")
            before, begin = row["before"], 0
            for doc_id, n, end in zip(row["doc_ids"], row["n_tokens"], row["ends"]):
                yield doc_id, row["part"], before, np.frombuffer(unpack.decompress(row["payload"][begin:end]), "<u4")
                before, begin = before + n, end


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    name, dictionary = _dictionary(spark, path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, part, before, len(ids), checksum(ids)) for doc_id, part, before, ids in _documents(name, dictionary, iter([batch]))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "before", "n_tokens", "ids_crc32"])

    found = spark.read.parquet(f"{path}/blocks").mapInArrow(read, "doc_id long, part int, before long, n_tokens long, ids_crc32 long")
    starts = spark.read.parquet(f"{path}/parts")
    return found.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def read_ids(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document: Spark skips the blocks that cannot hold it, and one slice of the payload is decoded."""
    near = spark.read.parquet(f"{path}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    at = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    begin = F.when(at > 1, F.element_at("ends", F.greatest(at - 1, F.lit(1)))).otherwise(0)
    frame = F.expr("substring(payload, cast(begin + 1 as int), cast(end - begin as int))")
    row = near.where(at > 0).withColumns({"begin": begin, "end": F.element_at("ends", F.greatest(at, F.lit(1)))}).select(frame.alias("frame")).first()
    return row and np.frombuffer(_decompressor(_dictionary(spark, path)[1]).decompress(bytes(row.frame)), "<u4").tolist()
