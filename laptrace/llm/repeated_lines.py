"""Lines that many documents share, kept in the first of them only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from laptrace.llm.tables import join_busy_keys, written

SPACES = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """What lines are compared by: no spaces at either end, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)


def _without(lines: Column, gone: Column) -> Column:
    """The array without the elements at the sorted positions ``gone``: the runs between them, end to end."""
    def run(n: Column) -> Column:
        start = F.coalesce(F.get(gone, n - 1), F.lit(-1)) + 1
        return F.slice(lines, start + 1, F.coalesce(F.get(gone, n), F.size(lines)) - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), run))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, documents: int = 2, shortest: int = 10) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines`` before and ``n_dropped``, one row per input row.

    A line is repeated if at least ``documents`` documents hold its key and the key has ``shortest`` characters or more.
    The document with the least id keeps all its copies of such a line, all others lose theirs.

    Null and empty texts are one empty line.  Rows without an id stay whole and count for nothing; rows that share an id
    are one document.  Only digests of lines are grouped; texts move once, to meet the positions of their lost lines.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
    lines = docs.where("doc_id is not null").select("doc_id", "mark", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= shortest)
    lines = written(spark, lines.select("doc_id", "mark", "pos", F.unhex(F.md5("key")).alias("key")), "lines")

    holders = lines.groupBy("key").agg(F.count_distinct("doc_id").alias("holders"), F.min("doc_id").alias("keeper"),
                                       F.count("*").alias("copies"))
    repeated = written(spark, holders.where(F.col("holders") >= documents), "repeated-lines")
    lost = join_busy_keys(lines, repeated, "key", "copies").where("doc_id != keeper")
    lost = lost.groupBy("doc_id", "mark").agg(F.sort_array(F.collect_set("pos")).alias("gone"))

    found = docs.join(lost, ["doc_id", "mark"], "left").select(
        "doc_id", F.split("text", "\n").alias("lines"), F.coalesce("gone", F.array().cast("array<int>")).alias("gone"))
    return found.select("doc_id", F.array_join(_without(F.col("lines"), F.col("gone")), "\n").alias("text"),
                        F.size("lines").cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_dropped"))
