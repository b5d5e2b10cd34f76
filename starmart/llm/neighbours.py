"""Approximate nearest neighbours by cosine, over a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then indexed under one leaf. A query visits
leaves best-bin-first: a priority queue always opens the branch whose centre is nearest. How many
leaves to visit is calibrated on the sample, as the fewest that hold the wanted share of true
neighbours. Queries meet the vectors of a leaf in blocks of bounded size, so a leaf of any size,
such as that of a vector with very many copies, is spread over tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors that the tree is fitted on, on average at most.
SAMPLE = 20_000
BRANCHES = 8
#: A node with less than one in so many sampled vectors is not split further: the number of leaves, and
#: with it the visits of a query, does not grow with the sample.
LEAVES = 64
#: Share of true neighbours that the visited leaves must hold on the sample.
RECALL = 0.95
#: Vectors, and queries, that meet in one group.
BLOCK = 4096


@dataclass
class Node:
    """A tree node: unit centres of its children, or the number of a leaf."""

    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def grow(points: np.ndarray, leaves: list[Node], least: int) -> Node:
    """Split unit vectors by k-means again and again until nodes hold ``least`` or one direction only."""
    if len(points) > least and (points != points[0]).any():
        rng = np.random.default_rng(len(points))
        distinct = np.unique(points, axis=0)
        centres = distinct[rng.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
        for _ in range(10):
            nearest = (points @ centres.T).argmax(axis=1)
            sums = np.array([points[nearest == k].sum(axis=0) for k in range(len(centres))])
            lengths = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(lengths > 1e-12, sums / np.maximum(lengths, 1e-12), centres)
        nearest = (points @ centres.T).argmax(axis=1)
        used = np.unique(nearest)
        if len(used) > 1:
            return Node(centres[used], [grow(points[nearest == k], leaves, least) for k in used])
    leaves.append(Node(leaf=len(leaves)))
    return leaves[-1]


def assign(node: Node, points: np.ndarray) -> np.ndarray:
    """The leaf of each unit vector."""
    if node.centres is None:
        return np.full(len(points), node.leaf)
    nearest = (points @ node.centres.T).argmax(axis=1)
    out = np.empty(len(points), np.int64)
    for k, child in enumerate(node.children):
        if (mine := nearest == k).any():
            out[mine] = assign(child, points[mine])
    return out


def best_first(root: Node, query: np.ndarray) -> Iterator[int]:
    """All leaves, the most promising first."""
    queue, count = [(0.0, 0, root)], 1
    while queue:
        _, _, node = heapq.heappop(queue)
        if node.centres is None:
            yield node.leaf
            continue
        for away, child in zip((1 - node.centres @ query).tolist(), node.children, strict=True):
            heapq.heappush(queue, (away, count, child))
            count += 1


def calibrate(root: Node, points: np.ndarray, k: int) -> int:
    """Leaves to visit so that they hold ``RECALL`` of the true neighbours of sampled queries."""
    leaf_of = assign(root, points)
    ranks = []
    for q in range(0, len(points), max(1, len(points) // 300)):
        near = points @ points[q]
        near[q] = -2
        true = np.argpartition(-near, min(k, len(near) - 1))[:k]
        place = {leaf: i for i, leaf in enumerate(best_first(root, points[q]))}
        ranks += [place[leaf_of[t]] for t in true if t != q]
    return int(np.quantile(ranks, RECALL, method="higher")) + 1 if ranks else 1


def _usable(vector: Column, size: int) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0) & (F.size(vector) == size), F.lit(False))


def _nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query id, id and score of each query's k nearest of one block; ties go to smaller ids, so scores are computed alike for all."""
    lengths, own = np.sqrt((vectors * vectors).sum(axis=1)), np.sqrt((queries * queries).sum(axis=1))
    rough = _unit(queries) @ _unit(vectors).T
    rough[query_ids[:, None] == ids] = -2
    best = min(k, len(ids))
    worst = np.partition(rough, len(ids) - best, axis=1)[:, len(ids) - best]
    query, near = np.nonzero((rough >= worst[:, None] - 1e-9) & (rough > -1.5))
    scores = np.empty(len(near))
    for first in range(0, len(near), BLOCK):  # many vectors may tie
        q, v = query[first : first + BLOCK], near[first : first + BLOCK]
        scores[first : first + BLOCK] = (vectors[v] * queries[q]).sum(axis=1) / (lengths[v] * own[q])
    order = np.lexsort((ids[near], -scores, query))
    in_turn = query[order]
    order = order[np.arange(len(order)) - np.searchsorted(in_turn, in_turn) < k]
    return query_ids[query[order]], ids[near[order]], scores[order]


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and cosine ``score`` of up to ``k`` rows found for each query.

    ``queries`` is a condition that picks the query rows of ``vectors``. A row is no neighbour of
    one with its own id. Null or zero vectors, vectors with null or non-finite components or of
    another length than most, and rows with a null id take no part. Further columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"), F.coalesce(queries, F.lit(False)).alias("is_query")
    ).where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    found = "query_id long, vec_id long, score double"
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None or not common["size"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(_usable(F.col("embedding"), common["size"]))
    share = min(1.0, SAMPLE / common["count"])
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).orderBy("vec_id")
    points = np.asarray(sample.select("embedding").toArrow().column(0).combine_chunks().flatten()).reshape(-1, common["size"])
    points = _unit(points) if len(points) else np.eye(1, common["size"])
    leaves: list[Node] = []
    root = grow(points, leaves, max(len(points) // LEAVES, BRANCHES))
    visits = calibrate(root, points, k)
    tree = spark.sparkContext.broadcast(root)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.asarray(batch.column("embedding").flatten()).reshape(batch.num_rows, -1)
            leaf = assign(tree.value, _unit(points)) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int64())], [*batch.schema.names, "leaf"])

    placed = rows.mapInArrow(place, "vec_id long, embedding array<double>, is_query boolean, leaf long").checkpoint()
    held = {r.leaf: r["count"] for r in placed.groupBy("leaf").count().collect()}  # one number per leaf

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.asarray(batch.column("embedding").flatten()).reshape(batch.num_rows, -1)
            to_visit = []
            for point in _unit(points) if batch.num_rows else ():
                order, seen = [], 0
                for leaf in best_first(tree.value, point):
                    if len(order) >= visits and seen > k:
                        break
                    if leaf in held:
                        order.append(leaf)
                        seen += held[leaf]
                to_visit.append(order)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(to_visit, pa.list_(pa.int64()))], ["vec_id", "embedding", "leaves"])

    asked = placed.where("is_query").select("vec_id", "embedding").mapInArrow(visit, "vec_id long, embedding array<double>, leaves array<long>")
    asked = asked.select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
    sizes = spark.createDataFrame([(leaf, -(-n // BLOCK), n // (16 * BLOCK) + 1) for leaf, n in held.items()] or [(-1, 1, 1)], "leaf long, blocks int, parts int")

    def dealt(side: DataFrame, own: str, count: str, other: str, other_count: str, asks: bool) -> DataFrame:
        """One copy of each row for every block of the other side."""
        return side.join(sizes, "leaf").select(
            "leaf",
            F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other_count) - 1)).alias(other),
            "vec_id", "embedding", F.lit(asks).alias("asks"),
        )

    both = dealt(placed, "block", "blocks", "part", "parts", False).unionByName(dealt(asked, "part", "parts", "block", "blocks", True))

    def search(table: pa.Table) -> pa.Table:
        ids, asks = np.asarray(table.column("vec_id")), np.asarray(table.column("asks"))
        points = np.asarray(table.column("embedding").combine_chunks().flatten()).reshape(len(ids), -1)
        query_ids, queries, out = ids[asks], points[asks], [(ids[:0], ids[:0], np.zeros(0))]
        if not asks.all():
            for first in range(0, len(query_ids), 256):
                out.append(_nearest(queries[first : first + 256], query_ids[first : first + 256], points[~asks], ids[~asks], k))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    pairs = both.groupBy("leaf", "block", "part").applyInArrow(search, found)
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest rows of ``embeddings`` for every row whose id is divisible by 50."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
