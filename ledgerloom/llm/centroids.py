"""Clusters of vectors around centroids, with bounds tightened by geometry.

Lloyd's algorithm on integer vectors: assign every vector to the nearest
centroid, move the centroids, repeat.  After the first round most vectors need
no search.  Each keeps a lower bound on its distance to every centroid but its
own, and stays where it is while its own centroid is nearer than that.

Moving centroids loosen the bounds, but by less than they moved.  Seen from the
middle of a centroid's move, a cluster is a sphere, and a vector in direction
``w`` of the move comes nearer by no more than the move's length times
``cos(w)``.  In the plane through the move and the sphere's centre, the smallest
such angle follows from the sphere's radius.  A cluster that lies beside or
behind a move loses little or nothing.

Vectors whose bound leaves doubt are compared with all centroids, exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import stored

#: Relative room for rounding in distances and bounds.
ROOM = 1e-9


def largest_component(dimensions: int) -> float:
    """Scaled components must stay below this, so that distances fit 64 bits."""
    return 2.0**30 / math.sqrt(dimensions)


def float_safe(values: np.ndarray) -> bool:
    """Whether distances between such vectors are exact in 64-bit floats."""
    return not values.size or 4 * values.shape[1] * float(np.abs(values).max()) ** 2 < 2.0**53


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: float) -> DataFrame:
    """(id, vector): each component times ``scale``, rounded down.  Leaves out
    vectors of another length, and those with missing, non-finite or too large
    components."""
    source = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.fill_null(pc.equal(pc.list_value_length(batch.column("vector")), dimensions), False)
            rows = batch.filter(fits)
            values = rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            with np.errstate(invalid="ignore", over="ignore"):
                scaled = np.floor(values * scale)
                good = (np.abs(scaled) < largest_component(dimensions)).all(axis=1)  # false for NaN, so for NULL too
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").filter(pa.array(good)), _lists(scaled[good].astype(np.int32))], ["id", "vector"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, vector array<int>")


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(matrix).reshape(-1)))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Integer vectors in a type whose products are exact."""
    values = column.flatten().to_numpy().reshape(-1, dimensions)
    return values.astype(np.float64 if float_safe(values) else np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid."""
    kind = vectors.dtype if float_safe(centroids) else np.int64
    a, b = vectors.astype(kind, copy=False), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def nearer_at_most(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """By how much, at most, a centroid moving from ``old`` to ``new`` comes
    nearer to any point of the sphere."""
    move = (new - old).astype(float)
    length = math.sqrt(move @ move)
    if length == 0:
        return 0.0
    seen = centre - (old + new) / 2
    distance = math.sqrt(seen @ seen)
    if distance <= radius:
        return length
    along = (seen @ move) / length / distance
    beside = math.sqrt(max(0.0, 1 - along * along))
    # The angle to the centre less the angle that the radius spans.
    sine = radius / distance
    cosine = math.sqrt(1 - sine * sine)
    if along >= cosine:  # the sphere lies across the move's own line
        return length
    return length * max(0.0, along * cosine + beside * sine)


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, by how much the bounds of its vectors loosen when the
    centroids move; its own centroid does not count."""
    k = len(old)
    return np.array([max((nearer_at_most(old[i], radii[i], old[j], new[j]) for j in range(k) if j != i), default=0.0) for i in range(k)])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, loose: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Each vector with its nearest centroid, squared distance and lower bound
    on the distance to the others.  ``loose`` is None in the first round."""
    for batch in batches:
        vectors = _matrix(batch.column("vector"), centroids.shape[1])
        n = len(vectors)
        if loose is None:
            cluster, distance, bound = np.zeros(n, np.int32), np.zeros(n, np.int64), np.zeros(n)
            doubt = np.arange(n)
        else:
            cluster = batch.column("cluster").to_numpy().copy()
            bound = batch.column("bound").to_numpy() - loose[cluster]
            off = vectors.astype(np.int64) - centroids[cluster]
            distance = (off * off).sum(axis=1)
            doubt = np.flatnonzero(np.sqrt(distance) * (1 + ROOM) + ROOM >= bound)
        if len(doubt):
            each = squared_distances(vectors[doubt], centroids)
            nearest = each.argmin(axis=1)  # the smaller number where distances tie
            cluster[doubt], distance[doubt] = nearest, each[np.arange(len(doubt)), nearest]
            if len(centroids) > 1:
                each[np.arange(len(doubt)), nearest] = np.iinfo(np.int64).max
                bound[doubt] = np.sqrt(each.min(axis=1)) * (1 - ROOM)
            else:
                bound[doubt] = np.inf
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("vector"), pa.array(cluster), pa.array(distance), pa.array(bound), pa.array(np.isin(np.arange(n), doubt))],
            ["id", "vector", "cluster", "distance", "bound", "searched"])


def _sums(batches: Iterator[pa.RecordBatch], k: int, dimensions: int) -> Iterator[pa.RecordBatch]:
    """One row per cluster and task: component sums, then the number of
    vectors; and the largest squared distance."""
    totals, far = np.zeros((k, dimensions + 1), np.int64), np.zeros(k, np.int64)
    for batch in batches:
        cluster = batch.column("cluster").to_numpy()
        vectors = _matrix(batch.column("vector"), dimensions).astype(np.int64)
        order = np.argsort(cluster, kind="stable")
        own, first = np.unique(cluster[order], return_index=True)
        if len(own):
            totals[own, :-1] += np.add.reduceat(vectors[order], first, axis=0)
            totals[own, -1] += np.diff(np.append(first, len(order)))
            far[own] = np.maximum(far[own], np.maximum.reduceat(batch.column("distance").to_numpy()[order], first))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(k, dtype=np.int32)), _lists(totals), pa.array(far)], ["cluster", "totals", "far"])


def _moved(assigned: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids moved to the mean of their vectors, rounded down, and the
    radius of each cluster around its old centroid."""
    k, dimensions = centroids.shape
    parts = assigned.select("vector", "cluster", "distance").mapInArrow(
        lambda b: _sums(b, k, dimensions), "cluster int, totals array<bigint>, far bigint")
    sums = parts.select("cluster", "far", F.posexplode("totals").alias("at", "total")).groupBy("cluster", "at").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.max("far").alias("far"))
    total, radii = {}, np.zeros(k)
    for cluster, at, value, far in sums.collect():  # k * (dimensions + 1) rows
        total[cluster, at], radii[cluster] = int(value), math.sqrt(far) * (1 + ROOM)
    moved = centroids.copy()
    for i in range(k):
        if total.get((i, dimensions)):
            moved[i] = [total[i, d] // total[i, dimensions] for d in range(dimensions)]
    return moved, radii


def assign_to_centroids(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: float = 64.0, seed: int = 1,
                        id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The vectors with their clusters, and the final centroids.

    Returns id, ``vector`` (see ``whole_vectors``), ``cluster``, ``distance``
    (squared), ``bound``, and ``searched``: whether the last assignment had to
    compare the vector with all centroids.  Centroids start as the vectors whose
    ``seed:id`` has the smallest SHA-256 (a missing id comes last) and move
    ``rounds`` times.  Equal distances go to the smaller number; a centroid
    without vectors stays.  Repeated rows are vectors of their own.  With fewer
    vectors than ``clusters``, each starts one.  Other columns are not read.
    """
    whole = stored(whole_vectors(vectors, id_column, vector_column, dimensions, scale), "vectors")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(place.asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    kind = whole.schema["id"].dataType.simpleString()
    state, loose = whole, None
    for left in range(rounds if len(centroids) else 0, -1, -1):
        state = stored(state.mapInArrow(lambda b, c=centroids, w=loose: _assigned(b, c, w) if len(c) else iter(()), (
            f"id {kind}, vector array<int>, cluster int, distance bigint, bound double, searched boolean")), "assigned")
        if left:
            moved, radii = _moved(state, centroids)
            centroids, loose = moved, loosening(centroids, moved, radii)
    return state.withColumnRenamed("id", id_column), centroids


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every vector of ``embeddings``, with the
    sums of distances and a digest of the cluster's centroid."""
    assigned, centroids = assign_to_centroids(spark.read.parquet(f"{folder}/embeddings.parquet"))
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    named = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())], "cluster int, centroid string")
    sums = inertia.join(named, "cluster").crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia")))
    return assigned.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
