"""Near-duplicate documents by MinHash signatures, confirmed on full shingle sets.

1. Texts with equal shingle sets form one class; only one document of each class goes on.
2. Each of several tables deals the classes by three signature values at once.  One value alone would bring together all
   documents that share a frequent phrase, and their pairs grow with the square of the corpus.  All documents with three
   common values are compared by their signatures; where they are many, block by block in many tasks.
3. The likely pairs join documents into wide groups.  A maximum spanning forest joins the same documents with few pairs, and
   these are checked on the documents' full sets first, which settles most groups.
4. Estimates decide nothing else: in a wide group that the confirmed links leave in several parts, all documents of different
   parts are compared on their full sets.
5. Confirmed links join documents into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from laptrace.llm.components import connected_components
from laptrace.llm.shingles import shingle_sets, word_hashes
from laptrace.llm.tables import only_listed, written
from laptrace.llm.words import map_texts, offsets

SIMILARITY_PERCENT = 75
HASHES = 96
TABLE_VALUES = 3  # signature values that documents have in common in a table; a pair at the threshold meets in none once in 42 million times
BLOCK = 500  # members of a group that one task compares with as many others
EDGES_AT_ONCE = 1_000_000
# A pair at the threshold agrees on 75% of 96 values with a standard deviation of 4.4%; less than this is out by 4.5 of them.
LEAST_AGREEMENT = 0.55

FACTORS = np.random.default_rng(17).integers(0, 1 << 63, (HASHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least 32-bit value of the set under each of ``HASHES`` hash functions."""
    least = [(FACTORS * shingles[n:n + 4096]).min(axis=1) for n in range(0, len(shingles), 4096)]
    return (np.minimum.reduce(least) >> np.uint64(32)).astype(">u4")


def table_places(values: np.ndarray) -> np.ndarray:
    """For each signature, its place in every table: a hash of the table's number and its values."""
    values = values.astype(np.uint64).reshape(len(values), HASHES // TABLE_VALUES, TABLE_VALUES)
    places = np.arange(values.shape[1], dtype=np.uint64)
    for n in range(TABLE_VALUES):
        places = (places ^ values[:, :, n]) * np.uint64(0x9E3779B97F4A7C15)
        places = places ^ places >> np.uint64(29)
    return places.view(np.int64)


def spanning_forest(a: np.ndarray, b: np.ndarray, weight: np.ndarray, nodes: int) -> np.ndarray:
    """Positions of the edges of a maximum spanning forest: every component takes its best edge, round by round."""
    order = np.argsort(-weight, kind="stable")
    a, b = a[order], b[order]
    label, live, chosen = np.arange(nodes), np.arange(len(a)), np.zeros(len(a), bool)
    while len(live := live[label[a[live]] != label[b[live]]]):
        best = np.full(nodes, len(a))
        np.minimum.at(best, label[a[live]], live)
        np.minimum.at(best, label[b[live]], live)
        own = np.flatnonzero(best < len(a))
        pick = best[own]
        chosen[pick] = True
        parent = np.arange(nodes)
        parent[own] = label[a[pick]] + label[b[pick]] - own
        mutual = own[(parent[parent[own]] == own) & (own < parent[own])]
        parent[mutual] = mutual
        while (parent != parent[parent]).any():
            parent = parent[parent]
        label = parent[label]
    return order[chosen]


def in_blocks(members: DataFrame) -> DataFrame:
    """Deal the members of every ``bucket`` so that each two of them meet in one ``group`` of about two blocks at most.

    Two members of equal ``part`` also meet in the groups of other parts, where ``across`` is true and they are left out.
    """
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("parts"), F.count("*").alias("size"))
    dealt = members.join(sizes.where("size > 1"), "bucket").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumn("group", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))).withColumn(
        "across", F.col("part") != F.col("other")).drop("bucket", "parts", "size", "other")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that arrive in the order of ``group``, in tables that cut no group."""
    rest: pa.Table | None = None
    for batch in batches:
        if len(batch):
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            groups = table["group"].to_numpy()
            last = int(np.searchsorted(groups, groups[-1]))
            if last:
                yield table.slice(0, last)
            rest = table.slice(last)
    if rest is not None:
        yield rest


def _pairs(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    a, b = ids[a], ids[b]
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A maximum spanning forest of the likely pairs of every group."""
    for table in whole_groups(batches):
        group, part, ids = (table[c].to_numpy() for c in ("group", "part", "doc_id"))
        across = table["across"].to_numpy()
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, HASHES)
        kept, found, size = np.zeros((3, 0)), [], 0

        def thinned() -> np.ndarray:
            edges = np.concatenate([kept, *found], axis=1)
            return edges[:, spanning_forest(edges[0].astype(np.int64), edges[1].astype(np.int64), edges[2], len(ids))]

        at, step = np.arange(len(ids)), 1
        while len(at := at[:np.searchsorted(at, len(ids) - step)]) and len(at := at[group[at] == group[at + step]]):
            own = at[~across[at] | (part[at] != part[at + step])]
            # Eight equal bytes are counted at once; no byte of the sum overflows.
            equal = (marks[own] == marks[own + step]).view(np.uint64).sum(axis=1, dtype=np.uint64)
            agree = (equal * np.uint64(0x0101010101010101) >> np.uint64(56)) / HASHES
            likely = agree >= LEAST_AGREEMENT
            found.append(np.stack([own[likely], own[likely] + step, agree[likely]]))
            size += int(likely.sum())
            if size > EDGES_AT_ONCE:
                kept, found, size = thinned(), [], 0
            step += 1
        a, b, _ = thinned()
        yield _pairs(ids, a.astype(np.int64), b.astype(np.int64))


def candidate_pairs(classes: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` that join the same class representatives as all likely pairs."""
    places = classes.select("doc_id", F.explode("places").alias("bucket"))
    compared = in_blocks(places).join(classes.select("doc_id", "marks"), "doc_id").repartition("group").sortWithinPartitions("group")
    return compared.mapInArrow(_likely_pairs, "a long, b long").distinct()


def _sets(docs: DataFrame) -> DataFrame:
    def work(slices: Iterator) -> Iterator[dict]:
        table = word_hashes()
        for ids, texts in slices:
            yield {"id": ids, "shingles": [s.tobytes() for s in shingle_sets(table, texts)]}

    return map_texts(docs, work, "id long, shingles binary")


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are similar enough."""
    for batch in batches:
        good = []
        for left, right in zip(batch["left"], batch["right"]):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
            both = np.sort(np.concatenate([x, y]))
            shared = int((both[1:] == both[:-1]).sum())
            good.append(100 * shared >= SIMILARITY_PERCENT * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def confirmed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole texts share enough shingles."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    return both.select("a", "b", "left", "right").mapInArrow(_common, "a long, b long")


def joining_links(sets: list[np.ndarray], label: np.ndarray, part: np.ndarray, across: bool) -> list[tuple[int, int]]:
    """Links between sets of different labels, found on the full sets; those that join what is joined already are left out."""
    sizes = np.array([len(s) for s in sets])
    starts = offsets(sizes)
    distinct, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    own, label, found = np.zeros(len(distinct), bool), label.copy(), []
    for n in range(len(sets) - 1):
        open_to = label[n + 1:] != label[n]
        if across:
            open_to &= part[n + 1:] != part[n]
        if not open_to.any():
            continue
        mine = shingles[starts[n]:starts[n + 1]]
        own[mine] = True
        shared = np.add.reduceat(own[shingles[starts[n + 1]:]], starts[n + 1:-1] - starts[n + 1], dtype=np.int64)
        own[mine] = False
        near = open_to & (100 * shared >= SIMILARITY_PERCENT * (sizes[n] + sizes[n + 1:] - shared))
        at = np.flatnonzero(near) + n + 1
        others, first = np.unique(label[at], return_index=True)
        found += [(n, int(k)) for k in at[first]]
        label[np.isin(label, others)] = label[n]
    return found


def _links_between_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches):
        group, part, ids, label = (table[c].to_numpy() for c in ("group", "part", "doc_id", "label"))
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        for a, b in zip(starts, np.append(starts[1:], len(ids))):
            sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["shingles"].slice(a, b - a)]
            across = bool(table["across"].slice(a, b - a).to_numpy().any())
            if links := joining_links(sets, label[a:b], part[a:b], across):
                yield _pairs(ids[a:b], *np.array(links).T)


def remaining_links(spark: SparkSession, pairs: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that join what the confirmed ones leave apart within the groups that the likely pairs span."""
    joined = connected_components(spark, links).select(F.col("id").alias("doc_id"), F.col("component").alias("label"))
    wide = connected_components(spark, pairs).select(F.col("id").alias("doc_id"), F.col("component").alias("bucket"))
    wide = wide.union(wide.select("bucket", "bucket").distinct())  # the least id of a group has no row of its own
    members = wide.join(joined, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    apart = members.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"))
    # The only pair of a group of two has been checked.
    members = written(spark, members.join(apart.where("low != high and n > 2").select("bucket"), "bucket"), "parted-groups")
    compared = in_blocks(members).join(sets.withColumnRenamed("id", "doc_id"), "doc_id").repartition("group").sortWithinPartitions("group")
    return compared.mapInArrow(_links_between_parts, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of 0.75 or more, directly or through others.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the least ``doc_id`` of its group) and ``kept`` (true for that document).  Null, empty and blank
    texts have no shingles and stay alone.  Rows that share a ``doc_id`` count as one document.  A null ``doc_id`` never
    stands for a group; alone, its ``component_id`` is null and it is kept.
    """

    def work(slices: Iterator) -> Iterator[dict]:
        table = word_hashes()
        for ids, texts in slices:
            sets = shingle_sets(table, texts)
            values = np.array([signature(s) if len(s) else np.zeros(HASHES, ">u4") for s in sets])
            yield {"doc_id": ids, "n_shingles": [len(s) for s in sets],
                   "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                   "places": list(table_places(values)), "marks": [m.tobytes() for m in (values & 255).astype(np.uint8)]}

    signed = written(spark, map_texts(docs, work, "doc_id long, n_shingles long, digest binary, places array<long>, marks binary"),
                     "signatures")
    classes = written(spark, signed.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("places").alias("places"), F.first("marks").alias("marks")), "distinct-texts")
    pairs = written(spark, candidate_pairs(classes), "candidate-pairs")
    # Only the texts of documents in a pair are moved.
    ends = written(spark, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "pair-ends")
    sets = written(spark, _sets(only_listed(docs.select("doc_id", "text"), ends)), "shingle-sets")
    links = written(spark, confirmed_links(pairs, sets), "confirmed-links")
    groups = connected_components(spark, links.union(remaining_links(spark, pairs, links, sets)))
    members = signed.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    named = members.join(groups, members["first_id"] == groups["id"], "left").select(
        "digest", F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
