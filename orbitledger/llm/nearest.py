"""Approximate nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample, then every vector is put into its leaf. A query walks
the tree best bin first: a priority queue holds the branches not yet taken, and the closest
one is opened next, so leaves come in order of promise. How many leaves a query visits is not
guessed: for some queries the true neighbours are found by comparing with every vector, and
visits are widened until those leaves would hold the asked-for share of them.

Equal vectors are kept once, with their smallest ids (no result needs more), so a vector that
a third of all rows share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitledger.sources.tables import write_snapshot


@dataclass(frozen=True)
class KMeansTree:
    """Centres of all nodes, their children (none: a leaf) and the number of each leaf."""

    centres: np.ndarray
    children: list[tuple[int, ...]]
    leaf: list[int]
    longest: float  # length of the longest vector, see _lifted

    @staticmethod
    def fit(sample: np.ndarray, longest: float, leaves: int, branches: int = 16) -> KMeansTree:
        points = _lifted(sample, longest)
        draws = np.random.default_rng(11)
        most = max(1, len(points) // max(1, leaves))
        centres, children, leaf, leaf_count = [], [], [], 0
        pending = [(None, np.arange(len(points)))]
        while pending:
            parent, rows = pending.pop()
            node = len(centres)
            centres.append(points[rows].mean(axis=0) if len(rows) else np.zeros(points.shape[1]))
            children.append(())
            leaf.append(-1)
            if parent is not None:
                children[parent] += (node,)
            groups = _k_means(points[rows], min(branches, -(-len(rows) // most)), draws) if len(rows) > most else None
            if groups is None or len(set(groups)) < 2:
                leaf[node] = leaf_count
                leaf_count += 1
            else:
                pending += [(node, rows[groups == g]) for g in np.unique(groups)]
        return KMeansTree(np.array(centres), children, leaf, longest)

    @property
    def leaves(self) -> int:
        return max(self.leaf) + 1

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the closest child is taken at every level."""
        points, at = _lifted(vectors, self.longest), np.zeros(len(vectors), dtype=np.int64)
        moving = [0] if self.children[0] else []
        while moving:
            node = moving.pop()
            rows, below = np.flatnonzero(at == node), np.array(self.children[node])
            at[rows] = below[_distances(points[rows], self.centres[below]).argmin(axis=1)]
            moving += [c for c in below.tolist() if self.children[c]]
        return np.array(self.leaf)[at]

    def visits(self, queries: np.ndarray, count: int) -> list[list[int]]:
        """For each query the first ``count`` leaves in best-bin-first order."""
        points = np.column_stack([queries, np.zeros(len(queries))])
        far = _distances(points, self.centres).tolist()
        found = []
        for distance in far:
            queue, order = [(0.0, 0)], []
            while queue and len(order) < count:
                node = heappop(queue)[1]
                while self.children[node]:  # down the closest branch; the others wait in the queue
                    closest = min(self.children[node], key=distance.__getitem__)
                    for child in self.children[node]:
                        if child != closest:
                            heappush(queue, (distance[child], child))
                    node = closest
                order.append(self.leaf[node])
            found.append(order)
        return found


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component makes all vectors equally long: largest inner product is then nearest point."""
    missing = longest**2 - np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(missing, 0))])


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _k_means(points: np.ndarray, k: int, draws: np.random.Generator, steps: int = 8) -> np.ndarray:
    centres = points[draws.choice(len(points), k, replace=False)]
    for _ in range(steps):
        group = _distances(points, centres).argmin(axis=1)
        size = np.bincount(group, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, group, points)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return _distances(points, centres).argmin(axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal size as rows of a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def usable(vector: Column) -> Column:
    """True for vectors that can be compared: not null, not all zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    leaf_rows: int = 128,
    sample_rows: int = 20_000,
    calibration_queries: int = 200,
    group_rows: int = 4096,
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for every row of ``queries``: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``embedding``. Nearness is the inner product in double
    precision; ties go to the smaller vec_id, and a query never finds its own id. Vectors that
    are not :func:`usable` and rows without an id take no part. Vectors of different lengths
    are searched apart. A query with fewer than ``k`` candidates gets all of them.

    The tree is fitted on ``sample_rows`` vectors at most; every vector is indexed.
    """
    known, asked = (t.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()) for t in (vectors, queries))
    length, found = F.size("embedding"), []
    sizes = [t.select(length.alias("size")).distinct() for t in (known, asked)]
    for (size,) in sizes[0].join(sizes[1], "size").collect() or [(0,)]:
        own = [t.where(length == size).select("vec_id", "embedding") for t in (known, asked)]
        found.append(_nearest_of_one_length(*own, k, recall, leaf_rows, sample_rows, calibration_queries, group_rows))
    return reduce(DataFrame.unionByName, found)


def _nearest_of_one_length(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float, leaf_rows: int, sample_rows: int,
    calibration_queries: int, group_rows: int,
) -> DataFrame:
    # Of equal vectors at most k others and the query itself can matter; Spark trims groups before the shuffle.
    first_ids = Window.partitionBy("embedding").orderBy("vec_id")
    needed = vectors.distinct().withColumn("_n", F.row_number().over(first_ids)).where(F.col("_n") <= k + 1)
    distinct = write_snapshot(
        needed.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct_vectors"
    )
    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding").distinct()

    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    total, longest = distinct.agg(F.count(F.lit(1)), F.max(F.sqrt(squares))).first()
    order = F.xxhash64("embedding")
    sample = _matrix(distinct.select("embedding", order.alias("o")).orderBy("o").limit(sample_rows).toArrow()["embedding"])
    tree = KMeansTree.fit(sample, longest or 0.0, leaves=min(-(-total // leaf_rows), len(sample) // 8) or 1)

    def leaf_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(tree.leaf_of(_matrix(batch)))

    indexed = write_snapshot(distinct.withColumn("leaf", F.arrow_udf(leaf_of, "bigint")("embedding")), "vector_index")
    # One row per leaf, at most sample_rows / 8.
    sizes = np.zeros(tree.leaves, dtype=np.int64)
    for row in indexed.groupBy("leaf").count().collect():
        sizes[row.leaf] = row["count"]
    drawn = _matrix(asked.select("embedding", order.alias("o")).orderBy("o").limit(calibration_queries).toArrow()["embedding"])
    visits = _calibrated_visits(indexed, tree, drawn, k, recall) if len(drawn) and total else 1
    return _search(indexed, asked, tree, sizes, visits, k, group_rows)


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest scores of each row, in no order."""
    if scores.shape[1] <= k:
        return np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _best_with_ties(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores and of all that equal the last of them."""
    if len(scores) <= k:
        return np.arange(len(scores))
    return np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])


def _calibrated_visits(indexed: DataFrame, tree: KMeansTree, queries: np.ndarray, k: int, recall: float) -> int:
    """Leaves to visit so that they hold the share ``recall`` of the true neighbours of ``queries``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, leaf = queries @ _matrix(batch.column("embedding")).T, batch.column("leaf").to_numpy()
            best = _top(scores, k)
            row = np.repeat(np.arange(len(queries)), best.shape[1])
            yield pa.RecordBatch.from_pydict({"query": row, "leaf": leaf[best.ravel()], "score": scores[row, best.ravel()]})

    found = indexed.select("embedding", "leaf").mapInArrow(compare, "query bigint, leaf bigint, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    true = found.withColumn("_n", place).where(F.col("_n") <= k).select("query", "leaf").collect()
    position = [{leaf: n for n, leaf in enumerate(order, 1)} for order in tree.visits(queries, tree.leaves)]
    needed = np.sort([position[r.query][r.leaf] for r in true])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])


def _search(
    indexed: DataFrame, asked: DataFrame, tree: KMeansTree, sizes: np.ndarray, visits: int, k: int, group_rows: int
) -> DataFrame:
    """Compare every query with all vectors of the leaves it visits.

    Neighbouring leaves share a group of about ``group_rows`` vectors; a larger leaf is dealt
    over several groups. A group that many queries visit is compared with them in blocks.
    """
    first_group = (np.cumsum(sizes) - sizes) // group_rows
    parts = np.maximum(-(-sizes // group_rows), 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, groups, leaves = [], [], []
            for row, order in enumerate(tree.visits(_matrix(batch.column("embedding")), visits)):
                own: dict[int, list[int]] = {}
                for leaf in order:
                    for part in range(parts[leaf]):
                        own.setdefault(int(first_group[leaf]) + part, []).append(leaf)
                rows += [row] * len(own)
                groups += own.keys()
                leaves += own.values()
            taken = batch.take(pa.array(rows, pa.int64()))
            visited = pa.array(leaves, pa.list_(pa.int64()))
            columns = [pa.array(groups, pa.int64()), taken.column("query_id"), taken.column("embedding"), visited]
            yield pa.RecordBatch.from_arrays(columns, names=["group", "query_id", "embedding", "leaves"])

    kinds = dict(asked.dtypes)
    schema = f"group bigint, query_id {kinds['query_id']}, embedding {kinds['embedding']}, leaves array<bigint>"
    sent = write_snapshot(asked.mapInArrow(send, schema), "vector_visits")
    # One row per group of vectors.
    blocks = sent.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / (4 * group_rows)).alias("blocks"))
    sent = sent.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks")).drop("blocks")

    def group_of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for leaf, draw in batches:
            leaf = leaf.to_numpy()
            yield pa.array(first_group[leaf] + draw.to_numpy() % parts[leaf])

    draw = F.shiftrightunsigned(F.xxhash64("embedding"), 1)
    held = indexed.withColumn("group", F.arrow_udf(group_of, "bigint")("leaf", draw)).join(blocks, "group")
    held = held.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).drop("blocks")

    def compare(questions: pa.Table, candidates: pa.Table) -> pa.Table:
        leaf, ids = candidates["leaf"].to_numpy(), candidates["ids"].to_pylist()
        vectors, asked_ids = _matrix(candidates["embedding"]), questions["query_id"].to_pylist()
        points, out = _matrix(questions["embedding"]), []
        for n, leaves in enumerate(questions["leaves"].to_pylist()):
            rows = np.flatnonzero(np.isin(leaf, leaves))
            scores = vectors[rows] @ points[n]
            # One more than k vectors, as the query's own row may be among them.
            best = _best_with_ties(scores, k + 1)
            near = sorted((-scores[b], i) for b in best for i in ids[rows[b]] if i != asked_ids[n])[:k]
            out += [(asked_ids[n], i, -s) for s, i in near]
        names, kinds = ("query_id", "vec_id", "score"), (questions["query_id"].type, candidates["ids"].type.value_type, pa.float64())
        return pa.table([pa.array([r[c] for r in out], kinds[c]) for c in range(3)], names=list(names))

    result = f"query_id {kinds['query_id']}, vec_id {kinds['query_id']}, score double"
    near = sent.groupBy("group", "block").cogroup(held.groupBy("group", "block")).applyInArrow(compare, result)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
