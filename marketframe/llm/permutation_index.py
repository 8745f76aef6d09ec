"""Approximate nearest neighbours with a permutation index.

Some vectors serve as pivots. A vector is represented by its nearest pivots in order: close vectors see the pivots in a
similar order. Each vector is posted in the inverted files of its first pivots; a query reads the files of its own first
pivots, ranks what it finds by the footrule distance between pivot orders, and computes true distances for the best.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most pivots (there is one per 64 vectors, at least one), and how many nearest ones represent a vector.
PIVOTS, ORDERED = 128, 40
#: Files that a vector is posted in and that a query reads; candidates per query and block that get a true distance.
POSTED, READ, RERANKED = 8, 24, 1280
#: About so many vectors, and queries, meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024


def _usable(vector: Column) -> Column:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).astype(np.float64).reshape(-1, width)


def _distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (vectors ** 2).sum(1)[:, None] - 2 * vectors @ others.T + (others ** 2).sum(1)[None, :]


def _pivot_orders(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """`vectors` (id, vector) with `pivots`, the numbers of their nearest pivots in order."""
    count = min(ORDERED, len(pivots))

    def order(batches):
        for batch in batches:
            near = np.argsort(_distances(_matrix(batch.column("vector"), pivots.shape[1]), pivots), axis=1, kind="stable")[:, :count]
            lists = pa.ListArray.from_arrays(np.arange(len(near) + 1, dtype=np.int32) * count, near.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), lists], ["id", "vector", "pivots"])

    return vectors.mapInArrow(order, "id long, vector array<double>, pivots array<int>")


def _search(width: int, pivots: int, neighbours: int):
    """Best neighbours of each query within one block of an inverted file."""
    def ranks(table: pa.Table) -> np.ndarray:
        lists = table.column("pivots").combine_chunks()
        count = len(lists.flatten()) // max(len(lists), 1)
        places = np.full((len(lists), pivots), count, np.int16)
        np.put_along_axis(places, np.asarray(lists.flatten()).reshape(-1, count), np.arange(count, dtype=np.int16)[None, :], 1)
        return places

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(vectors) and len(queries):
            vectors = vectors.sort_by("id")
            ids, data, places = np.asarray(vectors.column("id")), _matrix(vectors.column("vector").combine_chunks(), width), ranks(vectors)
            own, wanted, orders = np.asarray(queries.column("id")), _matrix(queries.column("vector").combine_chunks(), width), ranks(queries)
            for query, vector, order in zip(own, wanted, orders):
                footrule = np.abs(places - order).sum(1, dtype=np.int64) * len(ids) + np.arange(len(ids))  # ties to smaller ids
                near = np.argpartition(footrule, RERANKED)[:RERANKED] if len(ids) > RERANKED else np.arange(len(ids))
                near = near[ids[near] != query]
                score = np.sqrt(((data[near] - vector) ** 2).sum(1))
                best = np.lexsort((ids[near], score))[:neighbours]
                found.append((np.full(len(best), query), ids[near][best], score[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 10) -> DataFrame:
    """The nearest rows of `vectors` (vec_id, embedding) to those that `is_query` holds for: query_id, rank, vec_id, score.

    `score` is the Euclidean distance in double precision; ties go to the smaller vec_id. A query never finds its own
    vec_id; rows with the same vec_id count once. Vectors that are null, all zero, or hold nulls or values that aren't
    finite take no part. Between vectors of different lengths there is no distance, so each length is searched on its own,
    with its own pivots. Without usable vectors the result is empty.
    """
    usable = (vectors.where("vec_id IS NOT NULL").where(_usable(F.col("embedding")))
              .select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("query")))
    lengths = usable.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("total"), F.max("query").alias("asked")).where("asked").collect()
    if not lengths:
        return usable.selectExpr("id query_id", "0 rank", "id vec_id", "0D score").limit(0)
    return reduce(DataFrame.unionByName, [_neighbours_of_length(usable.where(F.size("vector") == r["width"]), r["total"], neighbours)
                                          for r in sorted(lengths)])


def _neighbours_of_length(usable: DataFrame, total: int, neighbours: int) -> DataFrame:
    """`nearest_neighbours` of `total` usable vectors (id, vector, query) that all have one length."""
    chosen = usable.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(min(max(total // 64, 1), PIVOTS)).collect()
    pivots = np.array([r["vector"] for r in chosen])
    width = pivots.shape[1]

    post = lambda table, count: _pivot_orders(table.select("id", "vector"), pivots).withColumn("pivot", F.explode(F.slice("pivots", 1, count)))
    posts, reads = post(usable, POSTED), post(usable.where("query"), READ)
    # a popular pivot's file is cut into blocks, so are its queries; every two blocks meet
    sizes = (posts.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("files"))
             .join(reads.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("asks")), "pivot"))
    sizes = F.broadcast(sizes)  # at most PIVOTS rows
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = posts.join(sizes, "pivot").withColumn("file", own("files")).withColumn("ask", each("asks"))
    right = reads.join(sizes, "pivot").withColumn("ask", own("asks")).withColumn("file", each("files"))
    keys, columns = ["pivot", "file", "ask"], ["pivot", "file", "ask", "id", "vector", "pivots"]
    found = (left.select(columns).groupBy(*keys).cogroup(right.select(columns).groupBy(*keys))
             .applyInArrow(_search(width, len(pivots), neighbours), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")  # a few rows from each block
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score"))
