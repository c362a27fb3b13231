"""Pack token pieces into as few fixed-size sequences as possible, by minimum bin slack.

Each sequence starts with the longest piece left.  A subset-sum search over the lengths still available, with the sums
reached so far as the bits of one integer, finds the combination that fills the rest best; those pieces are then removed.
Only lengths matter, and there are at most ``capacity`` of them, so the search works on counts per length and uses a
combination as often as the counts allow.  Its plan is small whatever the number of documents; Spark numbers the pieces
of each length and looks their places up in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from laptrace.llm.bpe import TextEncoder, load_tokenizer
from laptrace.llm.tables import written
from laptrace.llm.words import map_texts, offsets

SEQUENCE_TOKENS = 2048
END_ID = 0
NUMBERED_TOGETHER = 20_000  # pieces of one length that a task numbers at a time


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths (with how many of each) whose sum comes closest to ``room`` without passing it."""
    reached, steps, within = 1, [], (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:  # lots of 1, 2, 4, ... pieces reach every number of them
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << length * take & within
            left, take = left - take, take * 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def packing_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths, each with the number of sequences that use it; every piece is placed."""
    counts, plan = dict(counts), []
    while counts:
        first = max(counts)
        rest = {x: n - (x == first) for x, n in counts.items() if n > (x == first)}
        chosen = fullest(rest, capacity - first)
        chosen[first] = chosen.get(first, 0) + 1
        times = min(counts[x] // n for x, n in chosen.items())
        plan.append((times, chosen))
        for x, n in chosen.items():
            counts[x] -= n * times
            if not counts[x]:
                del counts[x]
    return plan


def places(plan: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """For each length, rows (first piece number, first sequence, pieces a sequence, offset), by first piece number."""
    rows: dict[int, list] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, chosen in plan:
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.setdefault(length, []).append((used.get(length, 0), sequence, n, offset))
            used[length] = used.get(length, 0) + n * times
            offset += length * n
        sequence += times
    return {length: np.array(own, np.int64) for length, own in rows.items()}


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of whole texts: each document's ids and the end id, cut only where they exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids_crc32`` (of its ids as
    little-endian 32-bit integers).  A null or empty text is one piece that holds the end id.
    """

    def work(slices: Iterator) -> Iterator[dict]:
        encoder = TextEncoder(load_tokenizer(tokenizer_file))
        for docs, texts in slices:
            ids, sizes, _ = encoder.encode(texts)
            rows, end, first = [], np.array([END_ID], "<u4"), offsets(sizes)
            for doc, a, b in zip(docs, first[:-1], first[1:]):
                own = np.concatenate([ids[a:b], end])
                rows += [(doc, n, start, min(capacity, len(own) - start), zlib.crc32(own[start:start + capacity].tobytes()))
                         for n, start in enumerate(range(0, len(own), capacity))]
            yield dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows)))

    return map_texts(docs, work, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``; offsets in a sequence leave no gaps.

    Rows of equal content are placed one by one like all others, and other columns pass through.  A length that is null,
    below 1 or above ``capacity`` raises ``ValueError``; an empty table gives an empty result.
    """
    pieces = written(spark, pieces, "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` lengths
    if any(x is None or not 1 <= x <= capacity for x in counts):
        raise ValueError(f"pieces must have lengths from 1 to {capacity}")
    where = places(packing_plan(counts, capacity))

    # Pieces of one length are numbered in lots, so that a frequent length is spread over many tasks.
    lots = max(1, -(-max(counts.values(), default=0) // NUMBERED_TOGETHER))
    lot = F.pmod(F.xxhash64(*pieces.columns), F.lit(lots))
    before = Window.partitionBy("length").orderBy("_lot").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_lot", lot)
    first = pieces.groupBy("length", "_lot").count().select(
        "length", "_lot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    order = Window.partitionBy("length", "_lot").orderBy(*[c for c in pieces.columns if c not in ("length", "_lot")])
    numbered = pieces.withColumn("_number", F.row_number().over(order) - 1).join(first, ["length", "_lot"]).withColumn(
        "_number", F.col("_number") + F.col("_first")).drop("_lot", "_first")

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for size, at in length.groupby(length).indices.items():
            rows, own = where[size], number.to_numpy()[at]
            first, sequence, each, offset = rows[np.searchsorted(rows[:, 0], own, "right") - 1].T
            out[at, 0] = sequence + (own - first) // each
            out[at, 1] = offset + (own - first) % each * size
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = numbered.withColumn("_place", place("length", "_number"))
    return placed.select(*[c for c in pieces.columns if c != "_lot"], "_place.sequence_id", "_place.offset")
