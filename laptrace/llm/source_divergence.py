"""How the vocabulary of each source of documents departs from the other sources and from its language as a whole.

Terms are runs of letters and non-ASCII characters.  One translate table lowers A-Z and blanks every separator of a text's
UTF-8 bytes in a single pass; splitting and counting the rest gives each document's terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from laptrace.llm.tables import written

TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
PARTS = 1_000_000_000  # shares are whole parts of a billion
PRIOR = 5  # added to every count
TASK_TERMS = 300_000  # distinct terms that a task gathers before it passes its counts on
BLOCK_CELLS = 20_000  # counts compared in one task at a time
CHUNK_CELLS = 2_000_000

COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("docs", pa.int64()), ("n", pa.int64())])
PAIRS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def document_terms(text: str) -> Counter:
    """How often each term occurs in the text."""
    return Counter(text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split())


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: documents with the term, and occurrences; several rows where a task passes them on early."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def gathered() -> Iterator[pa.RecordBatch]:
        for (lang, source), (docs, counts) in groups.items():
            terms = pa.array(list(counts), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([
                pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms,
                pa.array(map(docs.__getitem__, counts), pa.int64()), pa.array(counts.values(), pa.int64())], schema=COUNTS)
        groups.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            own = document_terms(text.as_py())
            docs, counts = groups.setdefault((lang, source), (Counter(), Counter()))
            docs.update(own.keys())
            counts.update(own)
        if sum(len(counts) for _, counts in groups.values()) > TASK_TERMS:
            yield from gathered()
    yield from gathered()


def _share(count: str | Column, total: str, terms: str) -> Column:
    """The smoothed share of a term in whole parts, without rounding."""
    count = F.col(count) if isinstance(count, str) else count
    top = (count + PRIOR).cast("decimal(28,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return F.call_function("div", top, (F.col(total) + PRIOR * F.col(terms)).cast("decimal(28,0)")) + 1


def _pair_sums(key: tuple, cells: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences of every two sources over one block of terms; a source without a term has its ``absent`` share."""
    names = sources["source"].to_pylist()
    absent = sources["absent"].to_numpy().astype(np.int64)
    row = {name: n for n, name in enumerate(names)}
    at = np.fromiter((row[name] for name in cells["source"].to_pylist()), np.int64, len(cells))
    term = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    share = cells["share"].to_numpy().astype(np.int64)
    order = np.argsort(term, kind="stable")
    at, term, share = at[order], term[order], share[order]
    sums = np.zeros((len(names), len(names)), np.int64)
    terms, width = (int(term[-1]) + 1 if len(term) else 0), max(CHUNK_CELLS // max(len(names), 1), 1)
    for first in range(0, terms, width):
        start, end = np.searchsorted(term, [first, first + width])
        shares = np.repeat(absent[:, None], min(width, terms - first), axis=1)
        shares[at[start:end], term[start:end] - first] = share[start:end]
        for n in range(len(names)):
            sums[n] += np.abs(shares - shares[n]).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    sources = pa.array(names, pa.string())
    return pa.Table.from_arrays([pa.repeat(key[0].as_py(), len(one)).cast(pa.string()), sources.take(pa.array(one)),
                                 sources.take(pa.array(other)), pa.array(sums[one, other])], schema=PAIRS)


def source_divergence(spark: SparkSession, docs: DataFrame, documents: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets every source of a language apart, largest first.

    A language keeps the terms found in at least ``documents`` of its documents.  A term's share in a group is its count
    plus a prior of 5 over the counts of all kept terms with theirs, in parts of a billion.  Part ``pair`` gives for each
    other source of the language the sum of all differences between shares, part ``term`` the ``top`` terms that the
    source uses more than its language does.  Ties go to the smaller item.

    Null text, language and source count as empty; each row is a document.  Sources without terms are compared as well, and
    an empty table gives no rows.  All sums are exact whole numbers.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    per_term = Window.partitionBy("lang", "term")
    cells = docs.mapInArrow(_term_counts, "lang string, source string, term string, docs long, n long").repartition("lang", "term")
    cells = cells.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    cells = cells.withColumn("docs", F.sum("docs").over(per_term)).withColumn("lang_n", F.sum("n").over(per_term))
    cells = written(spark, cells.where(F.col("docs") >= documents).drop("docs"), "kept-terms")

    terms = cells.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(terms, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = written(spark, groups.fillna(0), "sources")

    cells = cells.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))
    excess = F.col("share") - _share("lang_n", "lang_total", "terms")
    words = cells.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value")).where("value > 0")

    blocks = 1 + cells.count() // BLOCK_CELLS
    cells = cells.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "source", "term", "share")
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms")).otherwise(0)
    sources = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "source",
                            absent.alias("absent"))
    pairs = cells.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInArrow(
        _pair_sums, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(words.withColumn("rank", rank).where(F.col("rank") <= top))
