"""Approximate nearest neighbours: one navigable small-world graph per shard.

Vectors are dealt over shards of a fixed size. A shard's graph has levels: all
vectors at level 0, and a shrinking random subset at each level above. Nodes
link to diverse near neighbours on their level and to the nearest nodes one
level up, which keeps far groups connected. A search starts on the top level
and walks down, keeping a list of the best nodes; level 0 has the longest list.

Since a shard is small, the candidates for a node's links come from exact
similarities in blocks instead of one insertion after another. Graphs are
stored as flat arrays, one row per shard. Every query searches every shard,
block by block, and the shards' results are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartflow.llm.common import saved, whole_groups

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
LINKS = 16
#: The best nodes kept on the upper levels and on level 0.
BEAM_ABOVE, BEAM = 16, 128


@dataclass
class Graph:
    """``levels`` holds, from 0 up, the node numbers of a level and their links (-1: none)."""

    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]


def _nearest(vectors: np.ndarray, rows: np.ndarray, among: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` members of ``among`` most similar to each row (itself left out), best first."""
    n = min(n, len(among))
    found, similar = np.empty((len(rows), n), np.int32), np.empty((len(rows), n), np.float32)
    for start in range(0, len(rows), 512):
        part = rows[start:start + 512]
        sims = vectors[part] @ vectors[among].T
        sims[part[:, None] == among[None, :]] = -np.inf
        top = np.argpartition(-sims, n - 1, axis=1)[:, :n]
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(sims, top, 1), axis=1, kind="stable"), 1)
        found[start:start + 512], similar[start:start + 512] = among[top], np.take_along_axis(sims, top, 1)
    found[np.isneginf(similar)] = -1
    return found, similar


def _diverse(vectors: np.ndarray, near: np.ndarray, similar: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of each row's candidates: first those nearer to the row than to any chosen one, then the nearest."""
    out = np.full((len(near), n), -1, np.int32)
    for start in range(0, len(near), 256):
        ids, sims = near[start:start + 256], similar[start:start + 256]
        points = vectors[ids]
        between = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        for c in range(ids.shape[1]):
            hidden = ((between[:, c] > sims[:, c, None]) & chosen).any(axis=1)
            chosen[:, c] = ~hidden & (chosen.sum(axis=1) < n) & (ids[:, c] >= 0)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :n]
        out[start:start + 256, :order.shape[1]] = np.take_along_axis(ids, order, 1)
    return out


def build_graph(vectors: np.ndarray, seed: int = 0) -> Graph:
    """The graph over unit vectors (float32 rows)."""
    n = len(vectors)
    heights = (-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
    heights = np.minimum(heights, max(0, int(np.log(max(n, 1)) / np.log(LINKS)) - 1))
    levels = []
    for level in range(heights.max(initial=0) + 1):
        nodes = np.flatnonzero(heights >= level).astype(np.int32)
        near, similar = _nearest(vectors, nodes, nodes, 3 * LINKS)
        links = _diverse(vectors, near, similar, LINKS)
        back = np.full((len(nodes), LINKS), -1, np.int32)  # links work both ways, up to as many again
        source, target = np.repeat(nodes, links.shape[1]), links.ravel()
        source, target = source[target >= 0], np.searchsorted(nodes, target[target >= 0])
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        rank = np.arange(len(target)) - np.searchsorted(target, target)
        back[target[rank < LINKS], rank[rank < LINKS]] = source[rank < LINKS]
        above = np.flatnonzero(heights > level).astype(np.int32)
        up = _nearest(vectors, nodes, above, 4)[0] if len(above) else np.zeros((len(nodes), 0), np.int32)
        levels.append((nodes, np.concatenate([links, back, up], axis=1)))
    return Graph(vectors, levels)


def search_graph(graph: Graph, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The best nodes for each unit query, best first, with their similarities; -1 fills short rows."""
    n, q = len(graph.vectors), len(queries)
    rows = np.arange(q)[:, None]
    top = graph.levels[-1][0]
    sims = queries @ graph.vectors[top].T
    order = np.argsort(-sims, axis=1, kind="stable")[:, :BEAM_ABOVE]
    ids, sims = top[order], np.take_along_axis(sims, order, 1)
    for level in range(len(graph.levels) - 1, -1, -1):
        nodes, links = graph.levels[level]
        place = np.zeros(n, np.int32)
        place[nodes] = np.arange(len(nodes))
        keep = beam if level == 0 else BEAM_ABOVE
        seen = np.zeros((q, n + 1), bool)  # the last column stands for "no node"
        seen[:, n] = True
        seen[rows, ids] = True
        done = ids < 0
        while not done.all():
            step = np.argsort(np.where(done, np.inf, -sims), axis=1, kind="stable")[:, :4]
            fresh = ~np.take_along_axis(done, step, 1)
            np.put_along_axis(done, step, True, 1)
            picked = np.take_along_axis(ids, step, 1)
            near = np.where(fresh[:, :, None], links[place[picked]], -1).reshape(q, -1)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows, near]] = -1
            seen[rows, near] = True
            at, column = np.nonzero(near >= 0)
            new = np.full(near.shape, -np.inf, np.float32)
            new[at, column] = np.einsum("ij,ij->i", graph.vectors[near[at, column]], queries[at])
            ids, sims = np.concatenate([ids, near], 1), np.concatenate([sims, new], 1)
            done = np.concatenate([done, near < 0], 1)
            best = np.argsort(-sims, axis=1, kind="stable")[:, :keep]
            ids, sims, done = (np.take_along_axis(x, best, 1) for x in (ids, sims, done))
    return ids, sims


def _usable(vector: Column) -> Column:
    """True for vectors of finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_index(vectors: DataFrame, copies: int) -> DataFrame:
    """One row per shard (``dim, shard``) with its graph as flat arrays.

    Equal vectors are one node, which remembers its ``copies`` smallest ids:
    no query can need more of them.
    """
    n_shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)))

    def build(batches):
        for group in whole_groups(batches, ["dim", "shard"]):
            vectors, ids = _matrix(group["embedding"]), group["vec_id"].to_numpy()
            distinct, node = np.unique(vectors, axis=0, return_inverse=True)
            node = node.ravel()
            order = np.lexsort((ids, node))
            rank = np.arange(len(node)) - np.searchsorted(node[order], node[order])
            members = np.full((len(distinct), copies), -1, np.int64)
            members[node[order][rank < copies], rank[rank < copies]] = ids[order][rank < copies]
            graph = build_graph(_unit(distinct))
            yield pa.RecordBatch.from_pydict({
                "dim": group["dim"][:1].to_pylist(), "shard": group["shard"][:1].to_pylist(),
                "vectors": [distinct.tobytes()], "members": [members.tobytes()],
                "nodes": [[nodes.tobytes() for nodes, _ in graph.levels]],
                "links": [[links.astype(np.int32).tobytes() for _, links in graph.levels]]})

    return saved(dealt.repartition("dim", "shard").sortWithinPartitions("dim", "shard", "vec_id").mapInArrow(
        build, "dim long, shard long, vectors binary, members binary, nodes array<binary>, links array<binary>"), "graphs")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows found for each query row, by cosine in double precision.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the query
    rows. Returns ``query_id, rank, vec_id, score``, nearest first, ties to the
    smaller ``vec_id``. Rows without an id, and vectors that are null, all zero
    or hold a null or non-finite component, take no part. Vectors are compared
    with those of their own length only. Rows that share an id count once for each distinct vector.
    """
    clean = saved(vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
                  .select(F.col("vec_id").cast("long"), "embedding", F.size("embedding").cast("long").alias("dim"), is_query.alias("asks")),
                  "vectors")
    index = build_index(clean.drop("asks"), copies=k + 1)
    queries = clean.where("asks")
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def pack(batches):
        for group in whole_groups(batches, ["dim", "block"]):
            yield pa.RecordBatch.from_pydict({
                "dim": group["dim"][:1].to_pylist(), "block": group["block"][:1].to_pylist(),
                "query_ids": [group["vec_id"].to_numpy().tobytes()], "queries": [_matrix(group["embedding"]).tobytes()]})

    blocks = (queries.select("dim", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_blocks)).alias("block"), "vec_id", "embedding")
              .repartition("dim", "block").sortWithinPartitions("dim", "block", "vec_id")
              .mapInArrow(pack, "dim long, block long, query_ids binary, queries binary"))
    each_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block")
    work = index.select("*", each_block).join(blocks, ["dim", "block"]).repartition("dim", "block", "shard")

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                found = _search_shard({name: batch.column(name)[row].as_py() for name in batch.schema.names}, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])

    found = work.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search_shard(row: dict, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best ids of one shard, scored on the original vectors."""
    dim = row["dim"]
    vectors, queries = (np.frombuffer(row[x]).reshape(-1, dim) for x in ("vectors", "queries"))
    members = np.frombuffer(row["members"], np.int64).reshape(len(vectors), -1)
    levels = [(nodes := np.frombuffer(n, np.int32), np.frombuffer(x, np.int32).reshape(len(nodes), -1))
              for n, x in zip(row["nodes"], row["links"], strict=True)]
    ids, _ = search_graph(Graph(_unit(vectors), levels), _unit(queries))
    ids = ids[:, :4 * (k + 1)]
    dots = np.einsum("qcd,qd->qc", vectors[ids], queries)
    scores = dots / (np.linalg.norm(vectors, axis=1)[ids] * np.linalg.norm(queries, axis=1)[:, None])
    query_ids = np.frombuffer(row["query_ids"], np.int64)
    members = np.where(ids[:, :, None] >= 0, members[ids], -1)
    at, node, copy = np.nonzero((members >= 0) & (members != query_ids[:, None, None]))
    found, score = members[at, node, copy], scores[at, node]
    order = np.lexsort((found, -score, at))
    rank = np.arange(len(at)) - np.searchsorted(at, at[order])
    order = order[rank < k]
    return query_ids[at[order]], found[order], score[order]
