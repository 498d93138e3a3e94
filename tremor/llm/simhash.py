"""Near-duplicate documents by SimHash fingerprints, compared through pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators.components import connected_components
from tremor.session import new_work_dir, ship_package

#: Reference fingerprints: the distance to each is kept beside every fingerprint.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
#: A bucket with more distinct fingerprints is divided by finer keys.
LARGEST_BUCKET = 500


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash: a bit is 1 if it is set in over half the shingles' hashes.

    Words are what stands between ASCII white space, with A-Z in lower case. A text of
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255 * 256):
        bits = np.unpackbits(hashes[at:at + 255 * 256].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        whole = len(bits) // 255 * 255
        counts += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        counts += bits[whole:].sum(axis=0, dtype=np.uint8)  # under 256 rows: a byte holds the sum
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(spark: SparkSession, documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    ship_package(spark)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(compute, "doc_id long, fingerprint long"))


def _keyed(distinct: DataFrame, blocks: int, distance: int) -> DataFrame:
    """Keys of which two fingerprints within ``distance`` bits share at least one.

    Bits that differ lie in at most ``distance`` of the equal blocks, so some choice of that
    many blocks to leave out leaves equal keys.
    """
    width = 64 // blocks
    keys = []
    for number, left_out in enumerate(combinations(range(blocks), distance)):
        mask = sum(((1 << width) - 1) << (width * b) for b in range(blocks) if b not in left_out)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(number).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")))
    return distinct.withColumn("key", F.explode(F.array(*keys)))


def _local_links(bits: np.ndarray, nodes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``distance``: each node to the smallest it can reach here."""
    order = np.argsort(nodes)
    bits, nodes = bits[order], nodes[order]
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    near = np.ones((len(bits), len(bits)), bool)
    for column in table.T:  # a pair is discarded by its largest coordinate difference
        near &= np.abs(column[:, None] - column) <= distance
    left, right = np.nonzero(np.triu(near, 1))
    true = np.bitwise_count(bits[left] ^ bits[right]) <= distance
    left, right = left[true], right[true]
    label = np.arange(len(bits))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(bits))
    return nodes[linked], nodes[label[linked]]


def _links_in_buckets(buckets: DataFrame, distance: int) -> DataFrame:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, found = batch.column(0).offsets.to_numpy(), ([], [])
            members = batch.column(0).values
            bits = members.field("fingerprint").to_numpy().view(np.uint64)
            nodes = members.field("node").to_numpy()
            for start, end in zip(ends[:-1], ends[1:]):
                for side, part in zip(found, _local_links(bits[start:end], nodes[start:end], distance)):
                    side.append(part)
            yield pa.record_batch([pa.array(np.concatenate(side).astype(np.int64)) for side in found], names=["a", "b"])

    members = F.collect_list(F.struct("fingerprint", "node")).alias("members")
    return buckets.groupBy("key").agg(members).select("members").mapInArrow(link, "a long, b long")


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Equal fingerprints are first reduced to one node, so copies never make pairs. Nodes that
    share a key meet in buckets of bounded size; there, tables of distances to reference
    fingerprints discard pairs (by the triangle inequality no coordinate differs by more than
    the distance), and the survivors are verified. Members of crowded buckets get finer keys
    of 56 bits, under which at most 256 different fingerprints can meet.

    Reads ``doc_id`` and ``text``; a null text is empty. Returns one row per document:
    ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest ``doc_id`` of its
    group. A repeated row is returned each time. An empty table gives no rows.
    """
    path = new_work_dir(spark, "fingerprints")
    fingerprints(spark, documents, shingle_words).write.mode("overwrite").parquet(path)
    prints = spark.read.schema("doc_id long, fingerprint long").parquet(path)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))

    keyed = _keyed(distinct, 4, distance)
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    met = keyed.join(sizes, "key")
    crowded = met.filter(F.col("size") > LARGEST_BUCKET).select("fingerprint", "node").distinct()
    links = (_links_in_buckets(met.filter(F.col("size") <= LARGEST_BUCKET), distance)
             .unionByName(_links_in_buckets(_keyed(crowded, 16, distance), distance)))
    groups = (distinct.join(connected_components(spark, links), "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, as 16 hexadecimal digits, and near-duplicate group."""
    groups = near_duplicate_groups(spark, spark.read.parquet(f"{base_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
