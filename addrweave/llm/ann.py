"""Approximate nearest neighbours over learned partitions.

A sample of the vectors is linked to its nearest neighbours, and this graph is cut into parts of equal
size that keep neighbours together. A linear classifier learns to tell a vector's parts from the vector
alone. It puts every vector into its most probable part and sends each query to as many of the most
probable parts as the sample needed to find its own neighbours. What is found is ranked by exact cosines.

Parts and their queries are searched in blocks of bounded size, spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions._ship import by_value
from ..sources.tables import materialize

by_value(__name__)

#: Vectors that the parts are learned from, at most; linked neighbours of each; part of these that queries have to find.
SAMPLE_ROWS, LINKS, COVERED = 6_000, 10, 0.94
#: Rounds of moving vectors between parts, and steps of fitting the classifier.
MOVES, STEPS, RATE = 15, 200, 4.0
#: Vectors, and queries, in one block.
BLOCK_ROWS = 8_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _neighbours(units: np.ndarray, rows: int = 500) -> np.ndarray:
    """The LINKS nearest others of each unit vector, nearest first, for some rows at a time."""
    links = []
    for start in range(0, len(units), rows):
        likeness = units[start : start + rows] @ units.T
        likeness[np.arange(len(likeness)), np.arange(start, start + len(likeness))] = -2
        near = np.argpartition(-likeness, LINKS, axis=1)[:, :LINKS]
        links.append(np.take_along_axis(near, np.argsort(-np.take_along_axis(likeness, near, 1), axis=1), 1))
    return np.vstack(links)


def _balanced_parts(links: np.ndarray, parts: int) -> np.ndarray:
    """Part of each node of a graph (rows: neighbours), all of about one size, with few links between parts."""
    count = len(links)
    room = int(np.ceil(count / parts))
    part = np.arange(count) % parts
    for _ in range(MOVES):
        pull = np.zeros((count, parts))
        np.add.at(pull, (np.repeat(np.arange(count), links.shape[1]), part[links].ravel()), 1)
        np.add.at(pull, (links.ravel(), np.repeat(part, links.shape[1])), 1)
        pull[np.arange(count), part] += 0.5
        free = np.full(parts, room)
        # Those with most to lose choose first; a full part sends the next one to its second choice.
        for node in np.argsort(-pull.max(1), kind="stable"):
            part[node] = best = int(np.where(free > 0, pull[node], -1).argmax())
            free[best] -= 1
    return part


class PartRouter:
    """Linear classifier from vectors to parts, and the number of parts that a query needs."""

    def __init__(self, vectors: np.ndarray, parts: int, near: int):
        rows = np.hstack([_unit(vectors), np.ones((len(vectors), 1))])
        self.weights, self.probes = np.zeros((rows.shape[1], parts)), parts
        if parts == 1 or len(rows) <= LINKS:
            return
        links = _neighbours(rows[:, :-1])
        part = _balanced_parts(links, parts)
        # A vector belongs to its own part and to those of its neighbours.
        target = np.eye(parts)[part] / 2 + np.eye(parts)[part[links]].mean(1) / 2
        for _ in range(STEPS):
            chance = np.exp(rows @ self.weights)
            chance /= chance.sum(1, keepdims=True)
            self.weights += RATE * rows.T @ (target - chance) / len(rows)
        order = self.order(vectors)
        place = np.argsort(order, axis=1)
        self.probes = 1 + int(np.quantile(np.take_along_axis(place, order[links[:, :near], 0], 1), COVERED, method="higher"))

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, the most probable first."""
        rows = np.hstack([_unit(vectors), np.ones((len(vectors), 1))])
        return np.argsort(-(rows @ self.weights), axis=1, kind="stable")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1)


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, near: int) -> list[tuple[int, int, float]]:
    """(query, vector, cosine) of the ``near`` nearest vectors to each query, itself apart; ties to the smaller id."""
    likeness = _unit(queries) @ _unit(vectors).T
    likeness[query_ids[:, None] == ids] = -2
    least = -np.partition(-likeness, min(near, len(ids)) - 1, axis=1)[:, min(near, len(ids)) - 1]
    found = []
    for query, vector, row, bound in zip(query_ids.tolist(), queries, likeness, least):
        # Products of whole blocks round differently from row to row: these are measured again one by one.
        close = np.flatnonzero((row >= bound - 1e-9) & (row > -1.5))
        exact = (vectors[close] * vector).sum(1) / (np.sqrt((vectors[close] ** 2).sum(1)) * np.sqrt((vector**2).sum()))
        best = np.lexsort((ids[close], -exact))[:near]
        found += [(query, int(i), float(s)) for i, s in zip(ids[close][best], exact[best])]
    return found


def nearest_neighbours(vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", near: int = 5,
                       sample: int = SAMPLE_ROWS, block: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, key, score): the ``near`` nearest other rows of each row where ``is_query`` holds.

    ``score`` is the cosine in double precision; ties go to the smaller key. Vectors that are null, zero or
    of another length than most, or hold null or non-finite numbers, take no part. All candidates are
    returned if there are fewer than ``near``. The number of parts grows with the square root of the rows.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks")).where(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    size = usable.agg(F.count("*").alias("rows"), F.mode(F.size("v"), True).alias("length")).first()
    usable = usable.where(F.size("v") == F.lit(size.length))
    drawn = usable.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").toPandas()["v"]
    parts = int(np.ceil(np.sqrt(max(size.rows, 1)) / 16))
    router = PartRouter(np.array(drawn.tolist(), float).reshape(len(drawn), size.length or 1), parts, near)
    shared = spark.sparkContext.broadcast((router.weights, parts))

    @F.pandas_udf("array<int>")
    def order(batch: pd.Series) -> pd.Series:
        router = PartRouter.__new__(PartRouter)
        router.weights = shared.value[0]
        return pd.Series(list(router.order(np.array(batch.tolist(), float).reshape(len(batch), len(router.weights) - 1))), dtype=object)

    dealt = materialize(usable.withColumn("parts", order("v")), "parts")
    held = {r.part: (r.rows, r.asking) for r in dealt.groupBy(F.get("parts", F.lit(0)).alias("part")).agg(
        F.count("*").alias("rows"), F.count_if("asks").alias("asking")).collect()}
    # Where parts are so small that a query could miss candidates, it visits more of them.
    small = sorted(held.get(p, (0, 0))[0] for p in range(parts))
    probes = max(router.probes, next((i + 1 for i in range(parts) if sum(small[: i + 1]) > near), parts))
    blocks = F.array(*[F.lit(1 + held.get(p, (0, 0))[0] // block) for p in range(parts)])
    asking = 1 + sum(a for _, a in held.values()) // block

    def slot(number, salt: str):
        return F.pmod(F.xxhash64("id", F.lit(salt)), number).cast("int")

    every = lambda number: F.explode(F.sequence(F.lit(0), (number - 1).cast("int")))
    rows = (dealt.withColumn("part", F.get("parts", F.lit(0))).withColumn("rows", slot(F.get(blocks, F.col("part")), "row"))
            .withColumn("queries", every(F.lit(asking))).select("part", "rows", "queries", "id", "v"))
    queries = (dealt.where("asks").withColumn("queries", slot(F.lit(asking), "query"))
               .withColumn("part", F.explode(F.slice("parts", 1, probes))).withColumn("rows", every(F.get(blocks, F.col("part"))))
               .select("part", "rows", "queries", "id", "v"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            ids, matrix = held["id"].to_numpy(), _matrix(held["v"])
            for start in range(0, len(asked), 500):
                part = asked.slice(start, 500)
                found += _nearest(part["id"].to_numpy(), _matrix(part["v"]), ids, matrix, near)
        columns = list(zip(*found)) or [()] * 3
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    block_of = ["part", "rows", "queries"]
    found = queries.groupBy(*block_of).cogroup(rows.groupBy(*block_of)).applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= near).select("query_id", "rank", F.col("id").alias(key), "score")
