"""Pack tokenised documents into training sequences of fixed length with little padding."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.llm.tokens import encoder, read_tokenizer, text_slices, tokenizer_path
from tremor.session import new_work_dir, ship_package

PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary, sealed boolean"
#: Low bits of a sequence id that number the sequences of one partition.
SEQUENCE_BITS = 36
#: So many neighbouring partitions merge their leftover windows together.
MERGED_PARTITIONS = 16


class OpenWindows:
    """A fixed number of partly filled windows; pieces go where they fit best."""

    def __init__(self, length: int, limit: int, first_id: int):
        self.length, self.limit, self.next_id = length, limit, first_id
        self.free: list[tuple[int, int]] = []  # (free ids, window), ascending
        self.pieces: dict[int, list[tuple]] = {}

    def place(self, piece: tuple, size: int) -> Iterator[tuple[int, list[tuple]]]:
        """Put a piece into the window it fills most; yields the windows this completes."""
        at = bisect_left(self.free, (size, -1))
        if at < len(self.free):
            free, window = self.free.pop(at)
        else:
            if len(self.free) == self.limit:
                yield self.close(0)  # none fits: the fullest window goes
            free, window = self.length, self.next_id
            self.next_id += 1
            self.pieces[window] = []
        self.pieces[window].append((piece, self.length - free))
        insort(self.free, (free - size, window))
        if self.free[0][0] == 0:
            yield self.close(0)

    def close(self, at: int) -> tuple[int, list[tuple]]:
        window = self.free.pop(at)[1]
        return window, self.pieces.pop(window)


def _packer(definition: str, length: int, end_id: int, open_windows: int):
    end = end_id.to_bytes(4, "little")

    def rows(windows, sealed: bool) -> pa.RecordBatch | None:
        flat = [(*piece[:3], window, offset, piece[3], sealed)
                for window, pieces in windows for piece, offset in pieces]
        if not flat:
            return None
        types = (pa.int64(),) * 5 + (pa.binary(), pa.bool_())
        names = ("doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids", "sealed")
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*flat), types)], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode_batch
        state = OpenWindows(length, open_windows, TaskContext.get().partitionId() << SEQUENCE_BITS)
        for batch in batches:
            for doc_ids, texts in text_slices(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                done = []
                for doc_id, ids in zip(doc_ids, encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        part = ids[start * 4:(start + length) * 4]
                        done += state.place((doc_id, start, total, part), len(part) // 4)
                if (out := rows(done, True)) is not None:
                    yield out
        if (out := rows([state.close(0) for _ in range(len(state.free))], False)) is not None:
            yield out

    return pack


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer: str, length: int = 2048,
                   end_id: int = 1, open_windows: int = 256) -> DataFrame:
    """Cut and place every document's ids into sequences of at most ``length`` ids.

    Each partition keeps ``open_windows`` partly filled windows. A document goes whole
    into the window it fills best (only documents over ``length`` are cut); when none has
    room, the fullest window is emitted. Windows still open at the end are merged: their
    pieces are laid end to end and cut at the sequence length, so that only one sequence of
    each merged group of partitions ends early.

    Reads ``doc_id`` and ``text``; further columns are ignored. A null or empty text is one
    end id. Equal rows are packed each. An empty table gives no rows.

    Returns one row per piece: ``doc_id``, ``start`` (its first id's place in the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids`` (little-endian
    unsigned 32-bit). The pieces are written once under the checkpoint folder, so a lost
    executor costs no second tokenisation.
    """
    ship_package(spark)
    path = new_work_dir(spark, "packed")
    (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(_packer(read_tokenizer(tokenizer), length, end_id, open_windows), PIECES)
     .write.mode("overwrite").option("compression", "zstd").partitionBy("sealed").parquet(path))
    pieces = (spark.read.schema(PIECES).parquet(path)
              .withColumn("length", (F.octet_length("ids") / 4).cast("long")))
    columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return (pieces.filter("sealed").select(columns)
            .unionByName(merge_leftovers(pieces.filter("not sealed"), length).select(columns)))


def merge_leftovers(pieces: DataFrame, length: int) -> DataFrame:
    """Lay the pieces of open windows end to end, cut at multiples of ``length``.

    A group holds the windows of a fixed number of partitions, so its size is bounded.
    """
    group = F.shiftright("sequence_id", SEQUENCE_BITS) / MERGED_PARTITIONS
    order = (Window.partitionBy("merged").orderBy("sequence_id", "offset")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (pieces.withColumn("merged", F.floor(group))
              .withColumn("until", F.sum("length").over(order))
              .withColumn("since", F.col("until") - F.col("length"))
              .withColumn("part", F.explode(F.sequence(F.floor(F.col("since") / length),
                                                       F.floor((F.col("until") - 1) / length)))))
    first = F.greatest("since", F.col("part") * length)
    last = F.least("until", (F.col("part") + 1) * length)
    skipped = first - F.col("since")
    # Sequence numbers of the merged windows start beyond those of the group's first partition.
    base = F.col("merged") * (MERGED_PARTITIONS << SEQUENCE_BITS) + (1 << (SEQUENCE_BITS - 1))
    return placed.select(
        "doc_id", (F.col("start") + skipped).alias("start"), (last - first).alias("length"), "doc_tokens",
        (base + F.col("part")).alias("sequence_id"), (first - F.col("part") * length).alias("offset"),
        F.substring("ids", (4 * skipped + 1).cast("int"), (4 * (last - first)).cast("int")).alias("ids"))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of the packed ``documents``, with the checksum of its ids."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    pieces = pack_documents(spark, documents, tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
