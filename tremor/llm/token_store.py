"""Store documents as entropy-coded token ids, and read them back in parallel.

The store is a folder of Parquet files, written and committed by Spark, so it works on any
file system Spark can write and survives retried tasks. One row is a segment of whole documents:

===============  ============================================================
shard, segment   order: segments follow one another within a shard, shards by number
doc_ids          little-endian signed 64-bit, ascending
lengths          number of ids of each document, little-endian unsigned 64-bit
symbols          the distinct ids of the segment, little-endian unsigned 32-bit
frequencies      their scaled frequencies (see ``rans``), same form
blocks           independent blocks: n_ids, payload, checkpoints, checksum
===============  ============================================================
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.llm import rans
from tremor.llm.tokens import encoder, read_tokenizer, text_slices, tokenizer_path
from tremor.session import new_work_dir, ship_package

BLOCK = pa.struct([("n_ids", pa.int64()), ("payload", pa.binary()), ("checkpoints", pa.binary()), ("checksum", pa.int64())])
SEGMENT = pa.schema([("shard", pa.int64()), ("segment", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.binary()),
                     ("lengths", pa.binary()), ("symbols", pa.binary()), ("frequencies", pa.binary()), ("blocks", pa.list_(BLOCK))])
SEGMENT_DDL = ("shard long, segment long, n_ids long, doc_ids binary, lengths binary, symbols binary, frequencies binary, "
               "blocks array<struct<n_ids: long, payload: binary, checkpoints: binary, checksum: long>>")
DOCUMENT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def _writer(definition: str, end_id: int, segment_ids: int):
    end = end_id.to_bytes(4, "little")

    def segment(number: int, doc_ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        symbols, frequencies = rans.frequency_table(ids)
        blocks = [vars(b) for b in rans.encode(ids, symbols, frequencies)]
        row = {"shard": TaskContext.get().partitionId(), "segment": number, "n_ids": len(ids),
               "doc_ids": np.array(doc_ids, "<i8").tobytes(),
               "lengths": np.array([len(t) // 4 for t in texts], "<u8").tobytes(),
               "symbols": symbols.astype("<u4").tobytes(), "frequencies": frequencies.astype("<u4").tobytes(), "blocks": blocks}
        return pa.RecordBatch.from_pylist([row], schema=SEGMENT)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode_batch
        number, size, held_ids, held = 0, 0, [], []
        for batch in batches:
            for doc_ids, texts in text_slices(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for doc_id, ids in zip(doc_ids, encode(texts)):
                    held_ids.append(doc_id)
                    held.append(ids + end)
                    size += len(held[-1]) // 4
                    if size >= segment_ids:
                        yield segment(number, held_ids, held)
                        number, size, held_ids, held = number + 1, 0, [], []
        if held:
            yield segment(number, held_ids, held)

    return write


def write_token_store(spark: SparkSession, documents: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      segment_ids: int = 1 << 21) -> None:
    """Encode all ``documents`` in ascending ``doc_id`` order into a new store at ``path``.

    Reads ``doc_id`` and ``text`` only. Every document ends with ``end_id``; a null or empty
    text is that id alone. Rows of equal ``doc_id`` are each stored, in any order. An empty
    table makes an empty store. A task holds one segment: ``segment_ids`` ids, or one longer text.
    """
    ship_package(spark)
    (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_writer(read_tokenizer(tokenizer), end_id, segment_ids), SEGMENT_DDL)
     .write.option("compression", "none").parquet(path))


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            ids = rans.decode([rans.Block(**b) for b in row["blocks"]], np.frombuffer(row["symbols"], "<u4"),
                              np.frombuffer(row["frequencies"], "<u4")).astype("<u4")
            ends = np.cumsum(np.frombuffer(row["lengths"], "<u8")).astype(np.int64)
            data = pa.Array.from_buffers(pa.large_binary(), len(ends),
                                         [None, pa.py_buffer(np.concatenate(([0], ends * 4)).tobytes()), pa.py_buffer(ids.tobytes())])
            starts = np.concatenate(([0], ends[:-1])) + row["start"]
            yield pa.record_batch([pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(starts), data.cast(pa.binary())],
                                  schema=DOCUMENT)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    Segments are decoded side by side; damaged ones raise an error. A first look at the small
    columns tells where each segment starts in the whole.
    """
    ship_package(spark)
    segments = spark.read.schema(SEGMENT_DDL).parquet(path)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))  # one row per written file
    shards = shards.select("shard", F.coalesce(F.sum("n_ids").over(before.orderBy("shard")), F.lit(0)).alias("shard_start"))
    within = F.coalesce(F.sum("n_ids").over(before.partitionBy("shard").orderBy("segment")), F.lit(0))
    starts = (segments.select("shard", "segment", within.alias("within")).join(shards, "shard")
              .select("shard", "segment", (F.col("shard_start") + F.col("within")).alias("start")))
    return (segments.drop("n_ids").join(starts, ["shard", "segment"])
            .mapInArrow(_read_segments, "doc_id long, start long, ids binary"))


def stored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all ``documents`` and list what the store holds, with the checksum of each document's ids."""
    path = f"{new_work_dir(spark, 'token-store')}/ids"
    write_token_store(spark, spark.read.parquet(f"{base_dir}/documents.parquet"), path, tokenizer_path("byte_bpe_50k.json"))
    return read_token_store(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                                F.crc32("ids").alias("ids_crc32"))
