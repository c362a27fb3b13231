"""Near-duplicate vectors by p-stable hashing, confirmed by exact cosine.

Random projections of the normalised vector, cut into steps, place it in one bucket of each of several tables.  Vectors
with a cosine of 0.98 are 0.2 apart and share at least one bucket with a probability of 99.9%; unrelated ones rarely do.

* Equal vectors count as one with a multiplicity, so copies are never compared with each other.
* Only buckets with two members or more take vectors along, and a large bucket is compared in blocks by many tasks.
* A pair counts in the first table that brings it together, so links are summed without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from laptrace.llm.components import connected_components
from laptrace.llm.near_duplicates import spanning_forest
from laptrace.llm.tables import written

LEAST_COSINE = 0.98
TABLES = 36
PROJECTIONS = 10
STEP = 1.0
BLOCK = 1500  # members of a bucket that one task compares with as many others


def usable_vector(values: list | np.ndarray | None) -> np.ndarray | None:
    """The vector in double precision, or None if it is null, empty, zero or has null or non-finite components."""
    if values is None or not len(values):
        return None
    vector = np.array(values, np.float64)  # null components become NaN
    return vector if np.isfinite(vector).all() and vector.any() else None


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """A 32-bit code for each vector and table, from its steps along the table's random directions."""
    rng = np.random.default_rng(vectors.shape[1])
    directions, shifts = rng.standard_normal((vectors.shape[1], TABLES * PROJECTIONS)), rng.random(TABLES * PROJECTIONS)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    steps = np.floor(unit @ directions / STEP + shifts).astype(np.int64).reshape(-1, TABLES, PROJECTIONS)
    return ((steps * rng.integers(1, 1 << 40, PROJECTIONS)).sum(axis=2) % 2147483647).astype(np.int32)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [(i, v, k) for i, e, k in zip(*(c.to_pylist() for c in batch.columns)) if (v := usable_vector(e)) is not None]
        by_size: dict[int, list] = {}
        for row in kept:
            by_size.setdefault(len(row[1]), []).append(row)
        for rows in by_size.values():
            vectors = np.stack([v for _, v, _ in rows])
            data = [v.tobytes() for v in vectors]
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _, _ in rows], pa.int64()), pa.array([k for _, _, k in rows], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(d) for d in data], pa.binary()), pa.array(data, pa.binary()),
                pa.array([c.tobytes() for c in bucket_codes(vectors)], pa.binary()),
            ], ["vec_id", "label", "digest", "vector", "codes"])


def _links(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, codes: np.ndarray, part: np.ndarray, table: int):
    """Weighted link counts and joining edges among a group's vectors that no earlier table has brought together."""
    norms = np.linalg.norm(vectors, axis=1)
    a, b = np.nonzero(np.triu(vectors @ vectors.T >= (LEAST_COSINE - 1e-9) * np.outer(norms, norms), 1))
    if len(np.unique(part)) > 1:  # a block pair leaves pairs within one part to that part's own group
        across = part[a] != part[b]
        a, b = a[across], b[across]
    new = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
    a, b = a[new], b[new]
    exact = (vectors[a] * vectors[b]).sum(axis=1) / (norms[a] * norms[b]) >= LEAST_COSINE
    a, b = a[exact], b[exact]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    return links.astype(np.int64), a, b


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive by group; every group is complete before it is compared."""

    def result(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = np.stack([table[c].to_numpy() for c in ("bucket", "low", "high")])
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        ids, copies, part, number = (table[c].to_numpy() for c in ("id", "copies", "part", "table"))
        vectors, codes = table["vector"].to_pylist(), table["codes"].to_pylist()
        out: list[np.ndarray] = []
        for a, b in zip(starts, np.append(starts[1:], len(ids))):
            if b - a < 2 or len({len(v) for v in vectors[a:b]}) > 1:
                continue
            own = ids[a:b]
            links, x, y = _links(own, copies[a:b], np.frombuffer(b"".join(vectors[a:b])).reshape(b - a, -1),
                                 np.frombuffer(b"".join(codes[a:b]), np.int32).reshape(b - a, -1), part[a:b], int(number[a]))
            linked = np.flatnonzero(links)
            if len(linked):
                kept = spanning_forest(x, y, np.ones(len(x)), len(own))
                out.append(np.stack([own[linked], own[linked], links[linked]]))
                out.append(np.stack([own[x[kept]], own[y[kept]], np.zeros(len(kept), np.int64)]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], ["a", "b", "links"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*waiting, batch])
        last = [table[c][-1].as_py() for c in ("bucket", "low", "high")]
        open_rows = np.all([table[c].to_numpy() == v for c, v in zip(("bucket", "low", "high"), last)], axis=0)
        first_open = int(np.argmax(open_rows))
        if first_open:
            yield from result(table.slice(0, first_open))
        waiting = table.slice(first_open).to_batches()
    if waiting:
        yield from result(pa.Table.from_batches(waiting))


def vector_duplicates(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """Link vectors of equal label whose cosine is 0.98 or more.

    Takes ``vec_id``, ``embedding`` (array of numbers) and ``label``; other columns are ignored.  Returns one row per input
    row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (least ``vec_id`` reachable) and ``kept``
    (true for that vector).  Rows without label, and vectors that are null, empty, zero or have null or non-finite
    components, link with nothing, as do vectors of different length.  Repeated rows are vectors of their own and link.
    """
    rows = vectors.where("label is not null and vec_id is not null").select("vec_id", "embedding", F.col("label").cast("long"))
    hashed = written(spark, rows.mapInArrow(_hashed, "vec_id long, label long, digest binary, vector binary, codes binary"), "vectors")
    classes = hashed.groupBy("label", "digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    firsts = hashed.select("label", "digest", F.col("vec_id").alias("id"), "vector", "codes").join(
        classes, ["label", "digest", "id"]).dropDuplicates(["label", "digest"])
    firsts = written(spark, firsts, "distinct-vectors")

    table = F.explode(F.sequence(F.lit(0), F.lit(TABLES - 1)))
    places = firsts.select("id", "label", "codes", table.alias("table")).select(
        "id", "table", F.xxhash64("label", "table", F.expr("substring(codes, 4 * table + 1, 4)")).alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / BLOCK).cast("long")
    dealt = places.join(shared, "bucket").withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("id"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("bucket", "id", "table", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    compared = dealt.join(firsts.select("id", "copies", "vector", "codes"), "id").repartition("bucket", "low", "high").sortWithinPartitions(
        "bucket", "low", "high").mapInArrow(_compare, "a long, b long, links long")
    found = written(spark, compared, "vector-links")

    groups = connected_components(spark, found.where("a != b").select("a", "b"))
    links = found.where("links > 0").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    named = classes.join(links, "id", "left").join(groups, "id", "left").select(
        "label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    # A row without usable vector has no digest and so no group.
    ids = hashed.select(F.col("vec_id"), "label", "digest").join(named, ["label", "digest"]).select("vec_id", "n_links", "component")
    rest = vectors.select("vec_id").exceptAll(ids.select("vec_id")).select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return ids.union(rest).select("vec_id", "n_links", F.col("component").alias("component_id"),
                                  F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))
