"""Near-duplicate embeddings by sorted projection passes.

Each pass gives a vector the signs of its projections on random directions, concatenated to one number, and sorts
by it: vectors that point the same way mostly agree in the first signs and so stand close together. Every vector is
compared with at least the next ``WINDOW`` in order, and what is found joins groups across passes. Within a
group, links are then counted in full, so no window bounds the number of partners.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators.components import connected_components
from tremor.llm.positions import with_positions
from tremor.session import new_work_dir, ship_package

#: Following neighbours in order that every vector is compared with, and vectors that one task compares with them.
WINDOW, BLOCK = 512, 1024
SIGNS = 63
#: Angles within this of a limit are decided by the cosine itself.
MARGIN = 1e-6


def units(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1)[:, None]  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(1))[:, None]


def passes_needed(vectors: int, least_cosine: float, miss: float) -> int:
    """Passes after which two vectors of ``least_cosine`` have met in a window, but for a chance of ``miss``.

    They meet when they agree in as many signs as it takes to leave a window's worth of vectors.
    """
    agree = 1 - math.acos(least_cosine) / math.pi
    meet = agree ** max(0.0, math.log2(max(vectors, 1) / WINDOW))
    return 1 if meet >= 1 else max(1, math.ceil(math.log(miss) / math.log(1 - meet)))


def _by_length(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield from (rows for _, rows in batch.groupby(batch["embedding"].map(len)))


def _codes(passes: int):
    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _by_length(batches):
            size = len(rows["embedding"].iloc[0])
            directions = np.random.default_rng(size).standard_normal((size, passes * SIGNS))
            signs = (units(rows["embedding"]) @ directions > 0).reshape(len(rows), passes, SIGNS)
            codes = signs @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))
            yield pd.DataFrame({"node": np.repeat(rows["node"].to_numpy(), passes),
                                "series": np.tile(np.arange(passes) + size * passes, len(rows)), "code": codes.ravel()})
    return code


def _link_block(least_cosine: float):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        unit = units(rows["embedding"])
        near = unit @ unit.T >= least_cosine
        np.fill_diagonal(near, False)
        some = np.flatnonzero(near.any(1))
        near, node = near[np.ix_(some, some)], rows["node"].to_numpy()[some]
        lowest, before = np.arange(len(some)), None
        while before is None or (lowest != before).any():
            before = lowest
            lowest = np.minimum(lowest, np.where(near, lowest, len(some)).min(1, initial=len(some)))
            lowest = lowest[lowest]
        moved = lowest != np.arange(len(some))
        return pd.DataFrame({"a": node[moved], "b": node[lowest[moved]]})
    return link


def _add(components: pd.Series, rows: np.ndarray) -> pd.DataFrame:
    """The sum of ``rows`` for each of their ``components``."""
    codes, names = pd.factorize(components)
    order = np.argsort(codes, kind="stable")
    starts = np.searchsorted(codes[order], np.arange(len(names)))
    return pd.DataFrame({"component": names, "centre": list(np.add.reduceat(rows[order], starts))})


def _partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _by_length(batches):
        yield _add(rows["component"], units(rows["embedding"]))


def _mark_core(half: float):
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _by_length(batches):
            centre = np.stack(rows["centre"].to_numpy())
            length = np.sqrt((centre * centre).sum(1))
            cosine = (units(rows["embedding"]) * centre).sum(1) / np.where(length > 0, length, 1)
            core = (length > 0) & (np.arccos(cosine.clip(-1, 1)) < half - MARGIN)
            yield rows[["component", "node", "copies", "embedding"]].assign(core=core)
    return mark


def _count_links(least_cosine: float):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rim, members in zip(batch["rim"], batch["members"]):
                rim, members = pd.DataFrame(list(rim)), pd.DataFrame(list(members))
                near = units(rim["embedding"]) @ units(members["embedding"]).T >= least_cosine
                core = members["core"].to_numpy(bool)
                yield pd.DataFrame({"node": rim["node"], "links": near @ members["copies"].to_numpy()})
                yield pd.DataFrame({"node": members["node"][core], "links": (rim["copies"].to_numpy() @ near)[core]})
    return count


def _link_counts(spark: SparkSession, members: DataFrame, least_cosine: float) -> DataFrame:
    """``node`` and ``n_links`` of all ``members`` (``component``, ``node``, ``copies``, ``embedding``) of groups.

    Two vectors whose angles to their group's centre add up to less than the limit are near each other, so the core
    of a group needs no comparing. Only vectors outside it are compared, in blocks, with their whole group.
    """
    vector = dict(members.dtypes)["embedding"]
    sums = (members.select("component", "embedding").mapInPandas(_partial_sums, "component long, centre array<double>")
            .groupBy("component").applyInPandas(lambda rows: _add(rows["component"], np.stack(rows["centre"].to_numpy())),
                                                "component long, centre array<double>"))
    path = new_work_dir(spark, "vector-groups")
    schema = f"component long, node long, copies long, embedding {vector}, core boolean"
    (members.join(sums, "component").mapInPandas(_mark_core(math.acos(least_cosine) / 2), schema)
     .write.mode("overwrite").parquet(path))
    members = spark.read.schema(schema).parquet(path)
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.count_if(~F.col("core")).alias("n_rim"),
                                             F.sum(F.when(F.col("core"), F.col("copies"))).alias("core_copies"))
    loose = members.join(sizes.filter("n_rim > 0"), "component")
    row = F.collect_list(F.struct("node", "copies", "embedding", "core"))
    block = lambda n: F.pmod(F.xxhash64("node"), F.ceil(F.col(n) / BLOCK)).alias("block")
    rim = loose.filter(~F.col("core")).groupBy("component", block("n_rim")).agg(row.alias("rim")).drop("block")
    all_members = loose.groupBy("component", block("n")).agg(row.alias("members")).drop("block")
    compared = (rim.join(all_members, "component").select("rim", "members")
                .mapInPandas(_count_links(least_cosine), "node long, links long"))
    known = members.join(sizes, "component").select("node", F.when(F.col("core"), F.col("core_copies")).otherwise(0).alias("links"))
    return known.unionByName(compared).groupBy("node").agg((F.sum("links") - 1).alias("n_links"))


def near_duplicate_vectors(spark: SparkSession, embeddings: DataFrame, least_cosine: float = 0.95,
                           miss: float = 1e-3) -> DataFrame:
    """Every row's ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Vectors of at least ``least_cosine`` are linked; ``n_links`` counts the other rows linked directly, and
    ``component_id`` is the smallest ``vec_id`` reachable by links. One row of each group is ``kept``. The number of
    passes follows from the number of vectors, so that a pair at the limit is missed with a chance of ``miss`` at any size.

    Equal vectors are compared once, with the number of their copies. Rows without an id or a vector, zero vectors and
    those with null or non-finite components link with nothing, nor do vectors of different lengths. Rows that share
    an id are rows of their own. Further columns are ignored; an empty table gives no rows.
    """
    ship_package(spark)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    path = new_work_dir(spark, "distinct-vectors")
    (rows.filter(valid).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
     .write.mode("overwrite").parquet(path))
    nodes = spark.read.schema(f"embedding {dict(rows.dtypes)['embedding']}, node long, copies long").parquet(path)

    passes = passes_needed(nodes.count(), least_cosine, miss)
    codes = nodes.select("node", "embedding").mapInPandas(_codes(passes), "node long, series long, code long")
    block = F.floor(F.col("position") / BLOCK)
    before = F.floor((F.col("position") - WINDOW) / BLOCK)  # the block whose last vectors are compared with this one
    blocks = (with_positions(spark, codes, "series", ["code", "node"])
              .select("node", "series", F.explode(F.array_distinct(F.array(block, F.greatest(before, F.lit(0))))).alias("block")))
    links = (blocks.join(nodes.select("node", "embedding"), "node").groupBy("series", "block")
             .applyInPandas(_link_block(least_cosine), "a long, b long"))
    groups = connected_components(spark, links)
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    groups = groups.withColumnRenamed("node", "linked").checkpoint()

    members = nodes.join(groups, nodes["node"] == groups["linked"]).select("component", "node", "copies", "embedding")
    counts = _link_counts(spark, members, least_cosine).withColumnRenamed("node", "counted")
    linked = (nodes.join(groups, nodes["node"] == groups["linked"], "left").join(counts, nodes["node"] == counts["counted"], "left")
              .filter("copies > 1 OR linked IS NOT NULL")
              .select(F.col("embedding").alias("same"), F.coalesce("component", "node").alias("component"),
                      F.coalesce("n_links", F.col("copies") - 1).alias("n_links")))
    found = rows.join(linked, F.when(valid, F.col("embedding")) == F.col("same"), "left")
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicates among all ``embeddings``."""
    return near_duplicate_vectors(spark, spark.read.parquet(f"{base_dir}/embeddings.parquet"))
