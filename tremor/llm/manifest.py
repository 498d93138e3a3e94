"""A Merkle manifest of a dataset: one root that vouches for every row, and a witness for each row.

Rows of a source are the leaves of a tree in which every three nodes in a row have one parent; the roots
of the sources are the leaves of one more tree. Leaves are appended in order to blocks of ``3**LEVELS``. Each
open subtree of a block holds the partial witnesses of its leaves, and a completed run of siblings extends
them by one step. The roots of the blocks, computed side by side, are then appended the same way, and so on.

A witness is text: one step for each level, bottom up, separated by ``/``. A step is what its parent's hash is taken
of, with ``.`` in the place of the own node. A witness is thus checked by putting a hash in and hashing.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tremor.llm.positions import with_positions
from tremor.session import new_work_dir, ship_package

RUN = 3
#: Levels that are built within one task.
LEVELS = 6
BLOCK = RUN**LEVELS


def row_hash(*values: Column) -> Column:
    """SHA-256 of a row in hexadecimal; no two different rows are written alike, and null differs from empty."""
    texts = [value.cast("string") for value in values]
    written = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def fold(digest: Column, witness: Column) -> Column:
    """The root that follows from a leaf's hash and its witness."""
    steps = F.filter(F.split(witness, "/"), lambda step: step != "")
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.replace(step, F.lit("."), node).cast("binary"), 256))


def witnesses(leaves: list[str], height: int) -> list[str]:
    """Append ``leaves`` one by one to a tree of ``height`` levels, and return the witness of each."""
    steps: list[list[str]] = [[] for _ in leaves]
    open_nodes: list[list[tuple[str, int]]] = [[] for _ in range(height + 1)]  # by level: hash and first leaf

    def complete(level: int, end: int) -> None:
        run = open_nodes[level]
        for i, (_, first) in enumerate(run):
            step = "".join(digest for digest, _ in run[:i]) + "." + "".join(digest for digest, _ in run[i + 1:])
            for leaf in range(first, run[i + 1][1] if i + 1 < len(run) else end):
                steps[leaf].append(step)
        parent = hashlib.sha256("".join(digest for digest, _ in run).encode()).hexdigest()
        open_nodes[level + 1].append((parent, run[0][1]))
        open_nodes[level] = []

    for number, leaf in enumerate(leaves):
        open_nodes[0].append((leaf, number))
        level = 0
        while level < height and len(open_nodes[level]) == RUN:
            complete(level, number + 1)
            level += 1
    for level in range(height):
        if open_nodes[level]:
            complete(level, len(leaves))
    return ["/".join(s) for s in steps]


def _append_block(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("position")
    total, height = int(nodes["total"].iloc[0]), 0
    while height < LEVELS and RUN**height < total:
        height += 1
    return nodes.assign(witness=witnesses(nodes["digest"].tolist(), height))


def _plant(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``position``, ``total``, ``digest`` and others) with ``witness`` and ``root`` of their tree."""
    schema = StructType([*nodes.schema, StructField("witness", StringType())])
    block = F.floor(F.col("position") / BLOCK)
    path = new_work_dir(spark, "witnesses")
    (nodes.groupBy("tree", block).applyInPandas(_append_block, schema)
     .write.mode("overwrite").parquet(path))
    nodes = spark.read.schema(schema).parquet(path)
    first = nodes.filter(F.col("position") % BLOCK == 0)
    roots = first.select("tree", block.alias("position"), F.ceil(F.col("total") / BLOCK).alias("total"),
                         fold(F.col("digest"), F.col("witness")).alias("digest"))
    if first.filter(F.col("total") > BLOCK).isEmpty():
        upper = roots.select("tree", "position", F.lit("").alias("upper"), F.col("digest").alias("root"))
    else:
        upper = _plant(spark, roots).select("tree", "position", F.col("witness").alias("upper"), "root")
    upper = upper.withColumnsRenamed({"tree": "upper_tree", "position": "upper_position"})
    same = F.col("tree").eqNullSafe(F.col("upper_tree")) & (block == F.col("upper_position"))
    return (nodes.join(upper, same).withColumn("witness", F.concat_ws("/", "witness", "upper"))
            .drop("upper_tree", "upper_position", "upper"))


def dataset_manifest(spark: SparkSession, documents: DataFrame, presented: Column | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot`` (of its source), ``root`` (of all) and ``witness`` of every document.

    A leaf covers ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; further columns are ignored. ``presented`` is
    the ``row_hash`` of another copy of the rows, to be checked against the manifest; it is returned as it is.

    Nulls in any column are values of their own, a null source is a source, and empty texts differ from null ones.
    Repeated rows are leaves of their own; rows that share a ``doc_id`` but differ are ordered by their hash, so the
    roots don't depend on the order of the table. An empty table gives no rows.
    """
    ship_package(spark)
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    path = new_work_dir(spark, "leaves")
    (documents.select(F.col("source").cast("string").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                      row_hash(*fields).alias("digest"), (presented if presented is not None else F.lit(None).cast("string")).alias("presented"))
     .write.mode("overwrite").parquet(path))
    leaves = spark.read.schema("tree string, doc_id long, digest string, presented string").parquet(path)
    leaves = _plant(spark, with_positions(spark, leaves, "tree", ["doc_id", "digest"]))
    sources = (leaves.filter("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest")))
    sources = _plant(spark, with_positions(spark, sources, "tree", ["source"]))
    sources = sources.select("source", F.col("witness").alias("upper"), F.col("root").alias("top"))
    return (leaves.join(sources, F.col("tree").eqNullSafe(F.col("source")))
            .select("doc_id", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"),
                    F.concat_ws("/", "witness", "upper").alias("witness"), "presented"))


def proof_hash(witness: Column) -> Column:
    """SHA-256 of all sibling hashes of a witness, from the bottom up and left to right."""
    return F.sha2(F.translate(witness, "./", "").cast("binary"), 256)
