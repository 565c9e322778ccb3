"""K-means over integer vectors with a table of distances to fixed pivots.

Each vector's distances to a few pivots are measured once and stored with it. By
the triangle inequality, a centroid is at least as far from a vector as their
distances to any pivot differ. Each round, that rules out most centroids without
looking at the vector's components; the others get exact integer distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.tables import new_work_dir, read_table

COMPONENTS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2
PIVOTS = 16
# Vectors handled at once.
BLOCK = 1024
# Larger components are cut to this, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(table: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Rows whose ``vector`` has so many components, all finite, as integers: the floor of 256 times each."""
    scaled = F.transform(F.col(vector), lambda x: F.floor(
        F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * SCALE))).cast("int"))
    finite = F.forall(F.col(vector), lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return table.where(F.coalesce((F.size(vector) == components) & finite, F.lit(False))).withColumn(vector, scaled)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in small batches, which bounds the memory for their distances."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            yield batch.slice(at, BLOCK)


def to_matrix(column: pa.ListArray, components: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, components).astype(np.int64)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of ``a`` and ``b``, one by one."""
    return ((a - b) ** 2).sum(-1)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, of equally near ones the first, and its squared distance."""
    apart = np.sqrt(squared(centroids[:, None], pivots[None]).astype(float))
    least = np.zeros((len(vectors), len(centroids)))
    for pivot in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, pivot, None] - apart[:, pivot]), out=least)
    # The most promising centroid is measured first; whatever must be farther is out.
    # The slack covers rounding in the stored distances.
    found = np.sqrt(squared(vectors, centroids[least.argmin(1)]).astype(float))
    row, centroid = np.nonzero(least <= found[:, None] + 1e-9 * (found + to_pivots.max(1))[:, None] + 1e-6)
    distance = np.full(least.shape, np.iinfo(np.int64).max)
    distance[row, centroid] = squared(vectors[row], centroids[centroid])
    best = distance.argmin(1)
    return best, distance[np.arange(len(vectors)), best]


def fitting(number: int) -> int | None:
    """The number if it fits 64 bits."""
    return number if number < 1 << 63 else None


def k_means(table: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS,
            clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Cluster the integer vectors of ``table`` (see ``whole_vectors``).

    Returns ``key``, ``cluster``, ``distance`` (squared, to the centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all; null beyond 64 bits) and ``centroid_sha256``, once per row. Rows
    with other vectors, and other columns, are left out. The first centroids are
    the vectors with the smallest hash of ``seed`` and key; a table with fewer
    rows has fewer clusters. Repeated rows count each time. A centroid becomes
    the floor of its vectors' mean; one without vectors stays.
    """
    spark = table.sparkSession
    path = new_work_dir(spark, "k-means")
    rows = whole_vectors(table.select(key, vector), vector, components)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = [r[0] for r in rows.orderBy(order, vector).select(vector).limit(clusters).collect()]
    centroids = np.array(first, np.int64).reshape(-1, components)
    pivots = centroids[:PIVOTS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            far = np.sqrt(squared(to_matrix(batch.column(vector), components)[:, None], pivots[None]).astype(float))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(far), pa.list_(pa.float64()))],
                                             [key, vector, "to_pivots"])

    key_type = table.schema[key].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"{key} {key_type}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    rows.mapInArrow(measure, f"{key} {key_type}, {vector} array<int>, to_pivots array<double>").write.parquet(f"{path}/table")
    stored = spark.read.parquet(f"{path}/table")

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = to_matrix(batch.column(vector), components)
        to_pivots = batch.column("to_pivots").flatten().to_numpy().reshape(len(vectors), -1)
        return vectors, *nearest(vectors, to_pivots, centroids, pivots)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each cluster's sum of each component, over one task; the last column counts vectors."""
        total = np.zeros((len(centroids), components + 1), object)
        for batch in blocks(batches):
            vectors, cluster, _ = assigned(batch)
            for c in np.unique(cluster):
                total[c] += np.append(vectors[cluster == c].sum(0), (cluster == c).sum()).astype(object)
        where = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(where[0], pa.int32()), pa.array(where[1], pa.int32()), pa.array(map(int, total.ravel()), pa.int64())],
            ["cluster", "component", "total"])

    for _ in range(rounds):
        # One row per cluster and component comes back, however many vectors there are.
        sums = np.zeros((len(centroids), components + 1), object)
        for r in stored.select(vector, "to_pivots").mapInArrow(add_up, "cluster int, component int, total long").groupBy(
                "cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
            sums[r[0], r[1]] = int(r[2])
        filled = sums[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = (sums[filled, :-1] // sums[filled, -1:]).astype(np.int64)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            _, cluster, distance = assigned(batch)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             [key, "cluster", "distance"])

    stored.mapInArrow(label, f"{key} {key_type}, cluster int, distance long").write.parquet(f"{path}/labels")
    labels = spark.read.parquet(f"{path}/labels")
    inertia = {r[0]: int(r[1]) for r in labels.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    total = sum(inertia.values())
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # One row per cluster.
    facts = spark.createDataFrame([(c, fitting(n), fitting(total), digest[c]) for c, n in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labels.join(F.broadcast(facts), "cluster").select(key, "cluster", "distance", *facts.columns[1:])


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings around 40 centroids."""
    return k_means(read_table(spark, data_dir, "embeddings"))
