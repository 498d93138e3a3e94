"""Approximate nearest neighbours by hierarchical navigable small-world graphs, one per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.session import new_work_dir, ship_package

#: Links of a vector on every level; its neighbours may add as many to the lowest.
LINKS = 16
#: Vectors of a shard on average; the size of a graph does not grow with the table.
SHARD_VECTORS = 6000
#: Queries that search a shard together.
QUERY_BLOCK = 500
INDEX = "shard int, vectors binary, members array<array<long>>, levels binary, links array<binary>"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of two matrices."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


def _link(vectors: np.ndarray, width: int) -> np.ndarray:
    """Flat neighbour array of one level, -1 where a vector has fewer than ``width`` neighbours.

    Vectors enter in order. Each links to near earlier ones, skipping those nearer to a
    neighbour it has already (so that links spread in all directions); then the nearest of
    those that linked to it fill its remaining places.
    """
    n = len(vectors)
    links = np.full((n, width), -1, np.int32)
    own = min(width, LINKS)
    used = np.zeros(n, int)
    near = np.full(n, np.inf)
    incoming: list[list[tuple[float, int]]] = [[] for _ in range(n)]
    for start in range(0, n, 512):
        block = vectors[start:start + 512]
        distance = _distances(block, vectors[:start + len(block)])
        distance[np.arange(len(block))[:, None] + start <= np.arange(start + len(block))] = np.inf
        size = min(4 * own, distance.shape[1])
        nearest = np.argpartition(distance, size - 1, axis=1)[:, :size]
        order = np.argsort(np.take_along_axis(distance, nearest, 1), axis=1)
        nearest = np.take_along_axis(nearest, order, 1)
        for i, candidates in enumerate(nearest):
            d = distance[i, candidates]
            candidates, d = candidates[np.isfinite(d)], d[np.isfinite(d)]
            if not len(candidates):
                continue
            between = _distances(vectors[candidates], vectors[candidates])
            open_, chosen = np.ones(len(candidates), bool), []
            for c in range(len(candidates)):
                if open_[c]:
                    chosen.append(c)
                    open_ &= between[c] >= d
                    if len(chosen) == own:
                        break
            node = start + i
            near[node], used[node] = d[0], len(chosen)
            links[node, :len(chosen)] = candidates[chosen]
            for c in chosen:
                incoming[candidates[c]].append((d[c], node))
    for node, others in enumerate(incoming):
        others = [other for _, other in sorted(others)[:width - used[node]]]
        links[node, used[node]:used[node] + len(others)] = others
    return links


def build_graph(vectors: np.ndarray, seed: int = 5) -> tuple[np.ndarray, list[np.ndarray]]:
    """Number of vectors on each level, and each level's flat neighbour array.

    Level ``l`` holds the first ``levels[l]`` vectors; each level has a ``LINKS``-th of the one below.
    Vectors come in an order without meaning, so that the first ones are a random choice.
    """
    levels = [len(vectors)]
    while levels[-1] > 4 * LINKS:
        levels.append(levels[-1] // LINKS)
    return np.array(levels, np.int32), [_link(vectors[:n], LINKS * (4 if level == 0 else 2)) for level, n in enumerate(levels)]


def search_graph(vectors: np.ndarray, links: list[np.ndarray], queries: np.ndarray, k: int, beam: int) -> np.ndarray:
    """For all queries at once, the places of the ``k`` nearest found (-1 where there are fewer)."""
    q = np.arange(len(queries))
    squares = (vectors * vectors).sum(1)
    best = np.zeros((len(queries), 1), np.int64)
    for level in range(len(links) - 1, -1, -1):
        n, width = len(links[level]), min(beam if level == 0 else 8, len(links[level]))
        seen = np.zeros((len(queries), n + 1), bool)
        seen[:, n] = True  # where neighbour -1 points
        seen[q[:, None], best] = True
        found = np.full((len(queries), width), n, np.int64)
        score = np.full((len(queries), width), np.inf)
        done = np.ones((len(queries), width), bool)
        size = min(width, best.shape[1])
        found[:, :size] = best[:, :size]
        score[:, :size] = squares[found[:, :size]] - 2 * np.einsum("qd,qkd->qk", queries, vectors[found[:, :size]])
        done[:, :size] = found[:, :size] == n
        while True:
            open_score = np.where(done, np.inf, score)
            at = open_score.argmin(1)
            active = np.flatnonzero(np.isfinite(open_score[q, at]))
            if not len(active):
                break
            done[active, at[active]] = True
            new = links[level][found[active, at[active]]].astype(np.int64)
            new[new < 0] = n
            new[seen[active[:, None], new]] = n
            seen[active[:, None], new] = True
            near = new.clip(max=n - 1)
            far = squares[near] - 2 * np.einsum("qd,qkd->qk", queries[active], vectors[near])
            far[new == n] = np.inf
            all_score = np.concatenate((score[active], far), 1)
            keep = np.argpartition(all_score, width - 1, axis=1)[:, :width]
            score[active] = np.take_along_axis(all_score, keep, 1)
            found[active] = np.take_along_axis(np.concatenate((found[active], new), 1), keep, 1)
            done[active] = np.take_along_axis(np.concatenate((done[active], new == n), 1), keep, 1)
        order = np.argsort(score, axis=1)
        best = np.take_along_axis(found, order, 1)
        missing = ~np.isfinite(np.take_along_axis(score, order, 1))
        best = np.where(missing, best[:, :1], best)  # the next level starts from what was found
    return np.where(missing, -1, best)[:, :k]


def _centred(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Vectors relative to the middle of their shard, in double precision: distances keep their digits wherever the vectors lie."""
    return vectors.astype(float) - centre


def _index_shard(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("order", kind="stable")
    vectors = np.stack(pdf["embedding"].to_numpy()).astype("<f4")
    levels, links = build_graph(_centred(vectors, vectors.mean(0, dtype=float)))
    return pd.DataFrame({"shard": [pdf["shard"].iloc[0]], "vectors": [vectors.tobytes()], "members": [[list(m) for m in pdf["members"]]],
                         "levels": [levels.astype("<i4").tobytes()], "links": [[x.astype("<i4").tobytes() for x in links]]})


def _search_shards(k: int, beam: int):
    """Search rows in order of their shard, where the index of a shard comes before its queries."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed = None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            starts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]]) if len(shards) else []
            for start, end in zip(starts, [*starts[1:], len(shards)]):
                if batch["vec_id"][start].as_py() is None:
                    row = batch.slice(start, 1).to_pylist()[0]
                    indexed, members, levels = row["shard"], row["members"], np.frombuffer(row["levels"], "<i4")
                    vectors = np.frombuffer(row["vectors"], "<f4").reshape(levels[0], -1)
                    links = [np.frombuffer(x, "<i4").reshape(n, -1) for x, n in zip(row["links"], levels)]
                    centre = vectors.mean(0, dtype=float)
                    centred = _centred(vectors, centre)
                    start += 1
                if indexed != shards[end - 1]:
                    continue  # no vector fell into this shard
                for first in range(start, end, QUERY_BLOCK):
                    block = batch.slice(first, min(QUERY_BLOCK, end - first))
                    queries = np.array(block["embedding"].to_pylist(), np.float32)
                    found = []
                    for query_id, query, places in zip(block["vec_id"].to_pylist(), queries,
                                                       search_graph(centred, links, _centred(queries, centre), k + 1, beam)):
                        places = places[places >= 0]
                        exact = np.sqrt(((vectors[places].astype(float) - query.astype(float))**2).sum(1))
                        own = [(d, m) for d, p in zip(exact.tolist(), places) for m in members[p] if m != query_id]
                        found += [(query_id, m, d) for d, m in sorted(own)[:k]]
                    columns = zip(*found) if found else [[]] * 3
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                          names=["query_id", "vec_id", "score"])
    return search


def valid_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of finite vectors that are not zero and have the usual number of components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
             .filter(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()))
    usual = valid.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return valid.filter(F.size("embedding") == (usual["size"] if usual else 0))


def nearest_neighbours(spark: SparkSession, embeddings: DataFrame, is_query, k: int = 10, beam: int = 128) -> DataFrame:
    """The ``k`` nearest other vectors of every row that ``is_query`` (a column of ``vec_id``) picks.

    Equal vectors share one node of a graph, which keeps their ``k + 1`` smallest ids: enough
    for any answer. Shards are built once and stored as flat arrays; every query
    searches every shard, and the nearest over all shards are returned. ``beam`` is the number of
    vectors kept while searching; more find more.

    Null, zero and non-finite vectors take no part. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the Euclidean distance; equal distances are ranked by ``vec_id``.
    """
    ship_package(spark)
    valid = valid_vectors(embeddings)
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (valid.withColumn("number", F.row_number().over(by_id)).filter(F.col("number") <= k + 1)
             .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("members")))
    nodes_path = new_work_dir(spark, "vectors")
    nodes.withColumn("order", F.xxhash64("embedding")).write.mode("overwrite").parquet(nodes_path)
    nodes = spark.read.schema("embedding array<float>, members array<long>, order long").parquet(nodes_path)
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))
    index_path = new_work_dir(spark, "vector-index")
    (nodes.withColumn("shard", F.pmod(F.shiftright("order", 20), F.lit(shards)).cast("int"))
     .groupBy("shard").applyInPandas(_index_shard, INDEX).write.mode("overwrite").parquet(index_path))
    index = spark.read.schema(INDEX).parquet(index_path)

    # Queries move to the shards in a shuffle: all copies together may be far larger than the queries, too large to broadcast.
    queries = (valid.filter(is_query(F.col("vec_id")))
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    found = (index.unionByName(queries, allowMissingColumns=True)
             .repartition("shard").sortWithinPartitions("shard", F.asc_nulls_first("vec_id"))
             .mapInArrow(_search_shards(k, beam), "query_id long, vec_id long, score double"))
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.withColumn("rank", ranked).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth of the ``embeddings``."""
    embeddings = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_neighbours(spark, embeddings, lambda vec_id: vec_id % 100 == 0)
