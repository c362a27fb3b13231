"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from laptrace.session import scratch_path

FILTER_BITS = 1 << 26
BUSY_KEYS = 1000


def written(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """The frame as a Parquet table in shared storage: computed once, and readable after executors are lost."""
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _by_list(docs: DataFrame, ids: DataFrame, listed: bool) -> DataFrame:
    """The documents whose ``doc_id`` may be in the list (every listed one and few others), or those that are surely not.

    It looks ids up in a bitmap of ``FILTER_BITS`` hashed ids, whose size does not grow with the list.  Rows that it rules out need no
    join with the list, so their texts stay where they are.
    """
    own_bits, own_bucket = (f"{kind}_beside_{'_'.join(docs.columns)}" for kind in ("bits", "bucket"))  # names that no column has
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    bits = ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias(own_bucket)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias(own_bits))
    at = F.bitmap_bit_position(bit).cast("int")
    byte = F.conv(F.hex(F.substring(own_bits, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))
    return docs.join(F.broadcast(bits), F.bitmap_bucket_number(bit) == F.col(own_bucket), "left").where(found == listed).select(*docs.columns)


def only_listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in the list."""
    return _by_list(docs, ids, True).join(ids, "doc_id", "left_semi")


def without_listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in the list."""
    return _by_list(docs, ids, False).union(_by_list(docs, ids, True).join(ids, "doc_id", "left_anti").select(*docs.columns))


def largest(frame: DataFrame, value: Column, most: int) -> DataFrame:
    """The rows of the largest positive values: whole bands, each an eighth of a doubling wide, of ``most`` rows together.

    Only the sizes of the bands reach the driver, never each partition's best rows.
    """
    band = F.floor(8 * F.log2(value))
    total, least = 0, None
    for row in frame.groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["band"]
    return frame.where(band >= least) if least is not None else frame.limit(0)


def join_busy_keys(rows: DataFrame, keyed: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join with a table of one row per key, where a few keys may hold most rows.

    ``count`` tells how many rows each key has.  Keys with more than one in ``BUSY_KEYS`` of these rows are fewer than
    ``BUSY_KEYS``, so they are broadcast and their rows stay in place; the rows of all other keys are shuffled.
    """
    total = keyed.agg(F.sum(count)).first()[0] or 0
    is_busy = F.col(count) * BUSY_KEYS > total
    busy = keyed.where(is_busy)
    quiet = rows.join(F.broadcast(busy.select(key)), key, "left_anti")
    return rows.join(F.broadcast(busy), key).unionByName(quiet.join(keyed.where(~is_busy), key))
