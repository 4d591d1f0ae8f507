"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

An embedding's code is one bit per dimension: its sign. A code is cut into
segments of 16 bits, and each segment has a table of its own. If two codes
differ in fewer than m * (r + 1) bits, at least one of their m segments differs
in r bits or fewer. So a search looks up all segment values within radius 0, then 1
and so on, verifies every code it meets, and stops once the k-th best distance lies
below that bound: nothing unseen can be nearer.

Spark deals codes and queries into blocks and searches each pair of blocks;
the best k of all blocks are the answer. Equal distances are ordered by id.
Null and empty vectors have no code: they find nothing and are not found. A
query does not find its own row; other rows with the same id or code count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = 16
INDEX_BLOCK = 65_536
QUERY_BLOCK = 16_384
FOUND = "query_id long, neighbour_id long, distance int"


def masks(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << bit for bit in bits) for bits in combinations(range(SEGMENT), radius)], np.uint16)


class MultiIndex:
    """Segment tables over a block of codes, given as rows of 16-bit segments."""

    def __init__(self, ids: np.ndarray, segments: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.segments = ids[order], segments[order]
        self.rows, self.ends = [], []
        for values in self.segments.T:
            self.rows.append(np.argsort(values, kind="stable"))
            self.ends.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << SEGMENT))]))

    def search(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of the nearest ``k`` codes, equal distances by id."""
        seen = np.zeros(len(self.ids), bool)
        near, far = np.array([], np.int64), np.array([], np.int64)
        for radius in range(SEGMENT + 1):
            flips = masks(radius)
            if len(flips) * len(self.rows) >= len(self.ids):
                new = np.flatnonzero(~seen)  # more values to look up than codes: look at the codes
            else:
                met = []
                for rows, ends, value in zip(self.rows, self.ends, code, strict=True):
                    values = (flips ^ value).astype(np.int64)
                    for v in values[ends[values + 1] > ends[values]]:
                        met.append(rows[ends[v]:ends[v + 1]])
                new = np.unique(np.concatenate(met)) if met else near[:0]
                new = new[~seen[new]]
            seen[new] = True
            distances = np.bitwise_count(self.segments[new] ^ code).sum(axis=1, dtype=np.int64)
            near, far = np.concatenate([near, new]), np.concatenate([far, distances])
            order = np.lexsort((near, far))[:k]
            near, far = near[order], far[order]
            if seen.all() or len(near) == k and (k == 0 or far[-1] < len(self.rows) * (radius + 1)):
                break
        return near, far


def sign_codes(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows (id, code): a bit per dimension, padded with zeros to whole segments of the longest vector."""
    chosen = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where(
        F.size("vector") > 0)
    width = -(-(chosen.agg(F.max(F.size("vector"))).first()[0] or 1) // SEGMENT) * SEGMENT

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            lengths = np.diff(lists.offsets.to_numpy())
            bits = np.zeros((batch.num_rows, width), np.uint8)
            row = np.repeat(np.arange(batch.num_rows), lengths)
            place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            bits[row, place] = lists.flatten().to_numpy(zero_copy_only=False) > 0  # a null or NaN sets no bit
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([code.tobytes() for code in np.packbits(bits, axis=1)], pa.binary())],
                ["id", "code"])

    return chosen.mapInArrow(encode, "id long, code binary")


def nearest_codes(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
                  vector_column: str = "embedding") -> DataFrame:
    """For every query row, its ``k`` nearest rows: query_id, rank (from 1), neighbour_id and distance.

    ``is_query`` is a condition on the column ``id``.
    """
    codes = sign_codes(vectors, id_column, vector_column).checkpoint()
    total, asked = codes.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    blocks, query_blocks = max(1, -(-total // INDEX_BLOCK)), max(1, -(-asked // QUERY_BLOCK))
    place = F.xxhash64("id", "code")
    index = codes.select("*", F.pmod(place, F.lit(blocks)).alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    queries = codes.where(is_query).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(place, F.lit(query_blocks)).cast("int").alias("query_block"))

    def search(_: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            joined = b"".join(table["code"].to_pylist())
            return (table["id"].to_numpy(), np.frombuffer(joined, np.uint16).reshape(table.num_rows, -1))

        found: list[tuple[np.ndarray, ...]] = []
        if left.num_rows and right.num_rows:
            known = left.filter(pa.compute.is_valid(left["id"]))
            index_of = MultiIndex(*unpack(known))
            asking = right.filter(pa.compute.is_valid(right["id"]))
            for query, code in zip(*unpack(asking), strict=True):
                near, far = index_of.search(code, k + 1)
                own = np.flatnonzero((index_of.ids[near] == query) & (far == 0))[:1]
                near, far = np.delete(near, own)[:k], np.delete(far, own)[:k]
                found.append((np.full(len(near), query), index_of.ids[near], far))
        columns = [np.concatenate(column) for column in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32())],
                        ["query_id", "neighbour_id", "distance"])

    met = index.groupBy("block", "query_block").cogroup(queries.groupBy("block", "query_block")).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")
