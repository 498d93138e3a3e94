"""Allow or block web pages by a list of canonical URLs (host and start of path)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits set per listed URL, all within one 64-bit word of the filter.
BITS_PER_KEY = 4


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word(key: Column, words: int) -> Column:
    """The filter word of a key: the hash's upper half, modulo the number of words."""
    return F.pmod(F.shiftrightunsigned(F.xxhash64(key), 32), F.lit(words)).cast("int")


def _mask(key: Column) -> Column:
    """The key's bits within its word: the hash's lower bits, six for each."""
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"),
                                              F.shiftrightunsigned(F.xxhash64(key), 6 * i).bitwiseAND(F.lit(63)).cast("int")))
    return mask


def blocked_bloom_filter(keys: DataFrame, key: str, words: int) -> DataFrame:
    """One row with ``words``: the filter as an array of 64-bit words, of fixed size for any list."""
    filled = (keys.select(_word(F.col(key), words).alias("word"), _mask(F.col(key)).alias("mask"))
              .groupBy("word").agg(F.bit_or("mask").alias("mask")))
    by_word = F.map_from_entries(F.collect_list(F.struct("word", "mask")))
    return (filled.agg(by_word.alias("filled"))
            .select(F.transform(F.sequence(F.lit(0), F.lit(words - 1)),
                                lambda i: F.coalesce(F.col("filled")[i], F.lit(0).cast("long"))).alias("words")))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", filter_words: int = 4096) -> DataFrame:
    """Judge every page's ``url`` by the longest listed URL that covers it.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict``. A rule covers its
    host and all subdomains where the URL's path starts with the rule's. Every host suffix
    and listed path length of a page makes a possible key; a blocked Bloom filter of
    ``filter_words`` 64-bit words drops nearly all that are not listed, and an exact join
    removes the false positives. A longer list raises only the number of joined keys.

    Adds ``host``, ``path``, ``rule`` (``host`` and ``path`` of the rule, or null) and ``verdict``
    to ``page_id`` and ``url``. Other columns are left out, so that page bodies are not read.
    A null URL, or one without ``://``, has an empty host and path and gets ``default``, as does
    a page that no rule covers. Repeated pages are judged each. Repeated rules count once; of
    two verdicts for the same URL, ``block`` wins. Rules with a null part are ignored.
    """
    listed = (rules.select("host", "path", "verdict").dropna()
              .groupBy("host", "path").agg(F.max(F.struct(F.col("verdict") == "block", "verdict"))["verdict"].alias("verdict"))
              .select(F.concat("host", "path").alias("key"), "verdict",
                      F.length("path").alias("path_length")))
    words = blocked_bloom_filter(listed, "key", filter_words).scalar()
    # At most as many lengths as a URL has characters.
    lengths = F.array(*[F.lit(row[0]) for row in listed.select("path_length").distinct().collect()]).cast("array<int>")

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(lengths, lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(suffixes, lambda host: F.transform(
        fitting, lambda n: F.concat(host, F.substring(F.col("path"), F.lit(1), n)))))
    key = F.col("key")
    possible = F.get(words, _word(key, filter_words)).bitwiseAND(_mask(key)) == _mask(key)

    judged = (pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
              .withColumn("row", F.monotonically_increasing_id())
              .withColumn("key", F.explode(F.array_append(keys, F.lit(None))))  # the null keeps pages without a hit
              .filter(key.isNull() | possible)
              .join(listed, "key", "left"))
    best = F.max(F.when(F.col("verdict").isNotNull(),
                        F.struct(F.length("key"), -F.col("path_length"), F.col("key").alias("rule"), "verdict")))
    return (judged.groupBy("row", "page_id", "url", "host", "path").agg(best.alias("best"))
            .select("page_id", "url", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
