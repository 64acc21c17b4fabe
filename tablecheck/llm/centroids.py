"""Clustering of vectors around centroids, exact to the last digit.

Components become integers, so sums and distances carry no rounding error and the
result depends neither on the order of rows nor on how they are dealt out.

Vectors are stored in dictionary code.  The dimensions are cut into short blocks, and in
each portion of the table every block keeps its distinct subvectors once, with one code
per vector.  In each round the distance of a subvector to all centroids is computed once;
a vector's distance is the sum of what its codes point to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.storage import checkpointed

#: Dimensions in a block.
BLOCK = 2
#: Components at or beyond this size are refused: squared distances would leave 64 bits.
LARGEST = 2 ** 27


def distinct_rows(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``block`` and, for each row, its place among them."""
    code = np.zeros(len(block), "i8")
    for column in block.T:
        values, place = np.unique(column, return_inverse=True)
        code = np.unique(code * len(values) + place, return_inverse=True)[1]
    _, first = np.unique(code, return_index=True)
    return block[first], code


def _encoder(scale: int):
    """Turns portions of (id, vector) into rows of ids, codes, dictionary sizes and subvectors."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            components = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype("f8")
            vectors = np.floor(scale * components).astype("i4").reshape(batch.num_rows, -1)
            blocks = [distinct_rows(vectors[:, at:at + BLOCK]) for at in range(0, vectors.shape[1], BLOCK)]
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0)),
                pa.array([np.stack([code for _, code in blocks]).astype("i4").tobytes()]),
                pa.array([[len(entries) for entries, _ in blocks]], pa.list_(pa.int32())),
                pa.array([b"".join(entries.tobytes() for entries, _ in blocks)]),
            ], ["ids", "codes", "sizes", "subvectors"])
    return encode


def _portions(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]]:
    """The ids of each stored portion, and per block its subvectors and codes."""
    for batch in batches:
        for ids, codes, sizes, subvectors in zip(*batch.columns):
            values, blocks = np.frombuffer(subvectors.as_buffer(), "i4"), []
            for at, code, size in zip(range(0, width, BLOCK), np.frombuffer(codes.as_buffer(), "i4").reshape(len(sizes), -1), sizes.as_py()):
                entries, values = np.split(values, [size * min(BLOCK, width - at)])
                blocks.append((entries.reshape(size, -1).astype("i8"), code))
            yield ids.values, blocks


def _nearest(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
    total, at = 0, 0
    for entries, code in blocks:
        part = centroids[:, at:at + entries.shape[1]]
        total = total + ((entries[:, None, :] - part[None]) ** 2).sum(axis=2)[code]
        at += entries.shape[1]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


@dataclass
class Clustering:
    """Encoded vectors with the centroids found for them.

    ``inertia`` is the squared distance summed over each centroid's vectors.
    """

    encoded: DataFrame
    id_col: str
    id_type: str
    centroids: np.ndarray
    inertia: list[int]

    def members(self) -> DataFrame:
        """``id_col``, ``cluster`` and squared ``distance`` of every clustered vector."""
        centroids = self.centroids

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, blocks in _portions(batches, centroids.shape[1]):
                cluster, distance = _nearest(blocks, centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype("i4")), pa.array(distance)], ["id", "cluster", "distance"])

        found = self.encoded.mapInArrow(assign, f"id {self.id_type}, cluster int, distance long")
        return found.withColumnRenamed("id", self.id_col)


def _tally(encoded: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """For each centroid with vectors: their number, summed distance and summed components."""
    k, width = centroids.shape
    names = ["n", "inertia", *[f"sum{i}" for i in range(width)]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, len(names)), "i8")
        for _, blocks in _portions(batches, width):
            cluster, distance = _nearest(blocks, centroids)
            np.add.at(sums, (cluster, 1), distance)
            sums[:, 0] += np.bincount(cluster, minlength=k)
            at = 2
            for entries, code in blocks:  # how often each cluster uses each subvector, times the subvector
                uses = np.bincount(code * k + cluster, minlength=len(entries) * k).reshape(-1, k)
                sums[:, at:at + entries.shape[1]] += uses.T @ entries
                at += entries.shape[1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k, dtype="i4")), *map(pa.array, sums.T)], ["cluster", *names])

    parts = encoded.mapInArrow(count, ", ".join(["cluster int", *[f"{name} long" for name in names]]))
    rows = parts.groupBy("cluster").agg(*[F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in names]).collect()
    return {row.cluster: [int(x) for x in row[1:]] for row in rows if row.n}


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", width: int = 64,
                    k: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> Clustering:
    """Cluster the vectors of ``width`` components around ``k`` centroids.

    A component x counts as the integer floor(``scale`` * x).  The first centroids are the
    vectors whose ids, written after the seed, have the smallest SHA-256.  Each round
    assigns every vector to the nearest centroid and moves centroids to the rounded-down
    mean of their vectors; one without vectors stays where it is.

    Vectors of another width, with a null or non-finite component or with one of 2^27 or
    more after scaling are left out.  Repeated rows count each; with fewer vectors than
    ``k`` there are as many centroids as vectors, and without any the result is empty.
    """
    sized = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / scale))
    kept = vectors.where((F.size(vector_col) == width) & sized).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "id", "vector").limit(k).select("vector").collect()
    centroids = np.floor(scale * np.array([row.vector for row in first], "f8").reshape(-1, width)).astype("i8")

    id_type = kept.schema["id"].dataType.simpleString()
    encoded = checkpointed(kept.mapInArrow(_encoder(scale), f"ids array<{id_type}>, codes binary, sizes array<int>, subvectors binary"))
    for _ in range(rounds if len(centroids) else 0):
        centroids = centroids.copy()
        for cluster, (n, _, *sums) in _tally(encoded, centroids).items():
            centroids[cluster] = [total // n for total in sums]
    final = _tally(encoded, centroids) if len(centroids) else {}
    inertia = [final[cluster][1] if cluster in final else 0 for cluster in range(len(centroids))]
    return Clustering(encoded, id_col, id_type, centroids, inertia)
