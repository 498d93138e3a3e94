"""Remove passages that an earlier document already holds, word for word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremor.llm.recompression import MIX, mix, parse
from tremor.llm.tokens import text_slices
from tremor.session import new_work_dir, ship_package

#: Pairs are named so many times; symbols then span about three words.
LEVELS = 4
ANCHORS = "key long, region long, doc_id long, first long, windows long"
WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")
hash_word = partial(xxhash.xxh64_intdigest, seed=7)


def _hashed(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All words of the texts as hashes, and where each text starts (with the end at last)."""
    split = [(text or "").encode("utf-8", "replace").split() for text in texts]
    ends = np.cumsum([0, *map(len, split)])
    return np.fromiter((hash_word(w) for words in split for w in words), np.uint64, ends[-1]), ends


class Stretches:
    """Hashes of any stretch of consecutive words, from running sums."""

    def __init__(self, words: np.ndarray, factor: int = 0xD6E8FEB86659FD93):
        inverse = pow(factor, -1, 1 << 64)
        size = len(words) + 1
        powers = np.cumprod(np.full(size, factor, np.uint64), dtype=np.uint64)
        self.inverse = np.cumprod(np.full(size, inverse, np.uint64), dtype=np.uint64)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)))

    def __call__(self, since: np.ndarray, until: np.ndarray) -> np.ndarray:
        return mix((self.sums[until] - self.sums[since]) * self.inverse[since] + (until - since).astype(np.uint64))


def _lowest_in(order: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest value of ``order`` in each range [low, high), by minima over powers of two."""
    result = np.empty(len(low), order.dtype)
    size = high - low
    level, table, width = 0, order, 1
    while True:
        own = np.flatnonzero((size >= width) & (size < 2 * width))
        result[own] = np.minimum(table[low[own]], table[high[own] - width])
        if not (size >= 2 * width).any():
            return result
        table = np.minimum(table[:-width], table[width:])
        level, width = level + 1, 2 * width


def anchors(words: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """For every window of words, a symbol that its own words settle: equal windows choose alike.

    Neighbouring windows mostly choose the same symbol, and are returned as one range:
    text number, first window, number of windows, key (a hash of the settling words) and a
    hash of all words that the range covers.
    """
    sizes = np.diff(ends)
    counts = np.maximum(sizes - window + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(counts.sum()) + np.repeat(ends[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    if not len(at):
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    symbols = parse(words, ends[:-1], LEVELS)
    stretch = Stretches(words)
    low = np.searchsorted(symbols.since, at)
    high = np.searchsorted(symbols.until, at + window, "right")
    settled = high > low
    place = np.uint64(len(symbols.name).bit_length())
    order = mix(symbols.name) >> place << place | np.arange(len(symbols.name), dtype=np.uint64)
    # Windows that settle no symbol stand for themselves; those inside one long run are all alike.
    changes = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
    run = changes[np.searchsorted(changes, at, "right") - 1]
    last_run = changes[np.searchsorted(changes, at + window - 1, "right") - 1]
    chosen = -1 - np.where(run == last_run, run, at)
    chosen[settled] = _lowest_in(order, low[settled], high[settled]) & ((np.uint64(1) << place) - np.uint64(1))
    new = np.flatnonzero(np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1]))))
    size = np.diff(np.concatenate((new, [len(at)])))
    first, chosen = at[new], chosen[new]
    since, until = first.copy(), first + window
    held = chosen >= 0
    since[held], until[held] = symbols.since[chosen[held]], symbols.until[chosen[held]]
    return owner[new], first - ends[owner[new]], size, stretch(since, until), stretch(first, first + size + window - 1)


def _find_anchors(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in text_slices(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                owner, first, size, key, region = anchors(*_hashed(texts), window)
                yield pa.record_batch([pa.array(x) for x in (key.view(np.int64), region.view(np.int64),
                                                             np.array(ids, np.int64)[owner], first, size)],
                                      names=["key", "region", "doc_id", "first", "windows"])
    return find


def _hash_windows(window: int):
    """Both hashes of each window in the listed ranges of a text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, ranges in zip(*(c.to_pylist() for c in batch.columns)):
                words, _ = _hashed([text])
                at = np.unique(np.concatenate([np.arange(r["first"], r["first"] + r["windows"]) for r in ranges]))
                hashes = [Stretches(w)(at, at + window).view(np.int64) for w in (words, mix(words + MIX))]
                yield pa.record_batch([*map(pa.array, hashes), pa.array(np.full(len(at), doc_id)), pa.array(at)],
                                      names=["hash", "check", "doc_id", "first"])
    return find


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], ([], [])
            for text, ranges in zip(batch.column(1), batch.column(2)):
                text, ranges = text.as_py(), ranges.as_py()
                n, removed = len((text or "").encode("utf-8", "replace").split()), 0
                if ranges:
                    change = np.zeros(n + 1, np.int64)
                    for r in ranges:
                        change[r["first"]] += 1
                        change[r["first"] + r["windows"] + window - 1] -= 1
                    kept = np.cumsum(change[:-1]) == 0
                    removed = int(n - kept.sum())
                    text = "".join(compress(WORD.findall(text), kept))
                texts.append(text)
                counts[0].append(n)
                counts[1].append(removed)
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), *(pa.array(c, pa.int64()) for c in counts), batch.column(3)],
                                  names=["doc_id", "text", "n_words", "n_removed", "others"])
    return cut


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, window: int = 50, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also start in a document of smaller id.

    Words are what stands between ASCII white space. Recompression gives every window a symbol
    that its own words settle, so repeats meet under one key:

    1. Ranges of windows with the same words all around repeat as a whole; all but the first
       document lose them. Copies and shared passages end here, whatever their number.
    2. Where ranges under one key differ, one document per variant hashes its single windows,
       and the smallest id of each window keeps it.

    Windows are judged on the input. Reads ``doc_id`` and ``text``; a null text stays null and has no
    words. Returns ``doc_id``, ``text`` (kept words with the white space before them), ``n_words``,
    ``n_removed`` and the columns named in ``keep``, one row per row; a kept column called ``n_words`` or ``n_removed``
    stands in place of that number. ``doc_id`` must be unique.
    """
    ship_package(spark)
    quoted = ["`" + c.replace("`", "``") + "`" for c in keep]
    others = F.struct(F.lit(0).alias("none"), *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(quoted))).alias("others")
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), others)
    path = new_work_dir(spark, "passages")
    documents.select("doc_id", "text").mapInArrow(_find_anchors(window), ANCHORS).write.mode("overwrite").parquet(path)
    found = spark.read.schema(ANCHORS).parquet(path)

    variants = found.groupBy("key", "region").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    keys = variants.groupBy("key").agg(F.count("*").alias("variants"), F.min("first_doc").alias("low"), F.max("last_doc").alias("high"))
    shared = (variants.join(keys.filter("low < high"), "key")
              .select("key", "region", "first_doc", (F.col("variants") > 1).alias("differ")))
    ranges_path = new_work_dir(spark, "passage-ranges")
    (found.join(shared, ["key", "region"]).filter("doc_id > first_doc or differ")
     .select("doc_id", "first", "windows", (F.col("doc_id") > F.col("first_doc")).alias("repeated"))
     .write.mode("overwrite").parquet(ranges_path))
    ranges = spark.read.schema("doc_id long, first long, windows long, repeated boolean").parquet(ranges_path)

    span = F.collect_list(F.struct("first", "windows")).alias("ranges")
    single = (documents.join(ranges.filter("not repeated").groupBy("doc_id").agg(span), "doc_id").select("doc_id", "text", "ranges")
              .mapInArrow(_hash_windows(window), "hash long, check long, doc_id long, first long"))
    windows_path = new_work_dir(spark, "passage-windows")
    single.write.mode("overwrite").parquet(windows_path)
    single = spark.read.schema("hash long, check long, doc_id long, first long").parquet(windows_path)
    owners = (single.groupBy("hash", "check").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
              .filter("owner < last").drop("last"))
    later = (single.join(owners, ["hash", "check"]).filter("doc_id > owner")
             .select("doc_id", "first", F.lit(1).cast("long").alias("windows")))
    removed = ranges.filter("repeated").select("doc_id", "first", "windows").unionByName(later).groupBy("doc_id").agg(span)
    schema = (StructType().add("doc_id", "long").add("text", "string").add("n_words", "long").add("n_removed", "long")
              .add("others", documents.schema["others"].dataType))
    return (documents.join(removed, "doc_id", "left").select("doc_id", "text", "ranges", "others")
            .mapInArrow(_cut(window), schema)
            .select("doc_id", "text", *(c for c in ("n_words", "n_removed") if c not in keep),
                    *(F.col(f"others.kept_{i}").alias(c) for i, c in enumerate(keep))))


def kept_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document keeps, as the checksum of its kept words joined by single spaces."""
    kept = remove_repeated_passages(spark, spark.read.parquet(f"{base_dir}/documents.parquet"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
