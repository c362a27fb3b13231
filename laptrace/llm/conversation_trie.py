"""The tree of shared beginnings of conversations, and what sharing them saves.

Turns are hashed in blocks of fixed length, each digest covering the conversation from its start.  Conversations are grouped
by these block digests first.  Only where the members of a group go different ways within the next block are its single
turns compared; everywhere else the nodes between two block ends follow from the block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from laptrace.llm.tables import join_busy_keys, written

BLOCK_TURNS = 4
LOT_BITS = 12  # ids that end at a node are joined in lots of at most 4,096
BATCH_NODES = 10_000
NOTHING = hashlib.sha256().hexdigest()

STEP = pa.struct([("depth", pa.int32()), ("node", pa.binary()), ("words", pa.list_(pa.int64()))])
BLOCKS = pa.schema([("conv_id", pa.int64()), ("turns", pa.int32()), ("depth", pa.int32()), ("node", pa.binary()),
                    ("words", pa.list_(pa.int64())), ("next", pa.binary()), ("inner", pa.list_(STEP))])
BLOCKS_SQL = ("conv_id long, turns int, depth int, node binary, words array<long>, next binary, "
              "inner array<struct<depth:int,node:binary,words:array<long>>>")
SHARES = pa.schema([("node", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()),
                    ("n_convs", pa.int64()), ("words", pa.list_(pa.int64())), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                    ("saved_tokens", pa.int64()), ("ends", pa.bool_())])
SHARES_SQL = ("node binary, conv_id long, depth int, parent_conv_id long, n_convs long, words array<long>, n_children long, "
              "n_leaves long, saved_tokens long, ends boolean")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of each turn's digest of role and text and its number of words, in turn order.

    A null turn comes first, null role and text count as empty, and turns with the same number come in the order of their
    digests.  Repeated rows are repeated turns.  Rows without a conversation are left out.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("words"))
    gathered = conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block end of each conversation, with the digests of the turns up to the next one."""
    for batch in batches:
        rows = []
        for conv, turns in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist()):
            digest = hashlib.md5()
            nodes, words = [digest.digest()], [0]
            for turn in turns or []:
                digest.update(turn["digest"])
                nodes.append(digest.digest())
                words.append(turn["words"])
            for at in range(0, len(nodes), BLOCK_TURNS):
                end = at + BLOCK_TURNS
                rows.append({"conv_id": conv, "turns": len(nodes) - 1, "depth": at, "node": nodes[at],
                             "words": words[max(at - BLOCK_TURNS + 1, 0):at + 1], "next": nodes[end] if end < len(nodes) else None,
                             "inner": [{"depth": n, "node": nodes[n], "words": words[n:n + 1]} for n in range(at + 1, min(end, len(nodes)))]})
        yield pa.RecordBatch.from_pylist(rows, schema=BLOCKS)


def _with_members(spark: SparkSession, rows: DataFrame, *more) -> DataFrame:
    """The rows of all nodes with several members, each with the members' number, least id and largest length."""
    members = rows.groupBy("node").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("owner"), F.max("turns").alias("longest"),
                                       F.min("depth").alias("level"), *more)
    return join_busy_keys(rows, written(spark, members.where("n_convs > 1 or level = 0").drop("level"), "node-members"), "node", "n_convs")


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each conversation adds to the nodes on its path, and the finished nodes that it has alone.

    A conversation owns the nodes whose least member it is: all those from some depth on.  Every node below a given one is
    owned by exactly one of its members, so sums over the members are sums over the subtree.
    """
    for batch in batches:
        rows = []
        for conv, turns, path in zip(*(batch[name].to_pylist() for name in ("conv_id", "turns", "path"))):
            last, alone = path[-1], path[-1]["depth"] + 1
            owned = next((n for n, node in enumerate(path) if node["owner"] == conv), len(path))
            first = path[owned]["depth"] if owned < len(path) else alone
            leaf = int(first <= turns and (alone <= turns or last["longest"] == turns))
            saved = 0
            for n in range(len(path) - 1, -1, -1):
                node, before = path[n], path[n - 1] if n else None
                span = node["words"][-(node["depth"] - before["depth"]):] if n else [0]
                own = n >= owned
                saved += (node["n_convs"] - 1) * span[-1] if own else 0
                rows.append({"node": node["node"], "n_children": int(first <= node["depth"] + 1 <= turns), "n_leaves": leaf,
                             "saved_tokens": saved, "ends": node["depth"] == turns, "conv_id": conv} | ({
                                 "depth": node["depth"], "parent_conv_id": before and before["owner"],
                                 "n_convs": node["n_convs"], "words": span} if own else {}))
                saved += (node["n_convs"] - 1) * sum(span[:-1]) if own else 0
            rows += [{"conv_id": conv, "depth": depth, "parent_conv_id": last["owner"] if depth == alone else conv, "n_convs": 1,
                      "n_children": int(depth < turns), "n_leaves": 1, "saved_tokens": 0, "ends": depth == turns}
                     for depth in range(alone, turns + 1)]
        yield pa.RecordBatch.from_pylist(rows, schema=SHARES)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lots of ids, which come in order; only one lot is held at a time."""
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    lots = (lot for batch in batches for lot in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()))
    rows = []
    for node, own in groupby(lots, itemgetter(0)):
        digest = hashlib.sha256(next(own)[1].encode())
        for _, ids in own:
            digest.update(b"," + ids.encode())
        rows.append({"node": node, "ends_sha256": digest.hexdigest()})
        if len(rows) == BATCH_NODES:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema=schema)


def conversation_trie(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, from ``conv_id`` and ``turns`` as ``ordered_turns`` gives them.

    ``conv_id`` is the least member, ``depth`` the number of turns, ``parent_conv_id`` the parent's ``conv_id``, ``n_convs`` the
    members and ``n_children`` the longer beginnings next to it.  ``n_leaves`` counts the childless nodes of the subtree, and
    ``saved_tokens`` the words that its members need not repeat.  ``ends_sha256`` is the digest of the comma-joined ids of
    the conversations that end here, in numeric order.

    The root stands for no turns at all; conversations without turns end there.  No conversations give no rows.  A task holds
    the digests of one conversation at a time, never its texts, and never the members of a node.
    """
    blocks = written(spark, conversations.select("conv_id", "turns").mapInArrow(_blocks, BLOCKS_SQL), "conversation-blocks")
    ways = F.min("next").alias("least"), F.max("next").alias("most"), F.count("next").alias("going_on")
    grouped = written(spark, _with_members(spark, blocks, *ways), "shared-blocks")
    parting = grouped.where("n_convs > 1 and (going_on < n_convs or least != most)")
    turns = written(spark, parting.select("conv_id", "turns", F.inline("inner")), "parting-turns")
    member = "conv_id", "turns", "depth", "node", "words", "n_convs", "owner", "longest"
    shared = grouped.select(*member).union(_with_members(spark, turns).select(*member))

    paths = shared.groupBy("conv_id", "turns").agg(F.sort_array(F.collect_list(F.struct(*member[2:]))).alias("path"))
    shares = written(spark, paths.mapInArrow(_shares, SHARES_SQL), "node-shares")
    alone = shares.where("node is null").withColumn(
        "ends_sha256", F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NOTHING))

    lots = shares.where("ends and node is not null").groupBy("node", F.shiftright("conv_id", LOT_BITS).alias("lot")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = lots.repartition("node").sortWithinPartitions("node", "lot").select("node", "ids").mapInArrow(
        _digests, "node binary, ends_sha256 string")

    own = [F.max(F.when(F.col("depth").isNotNull(), F.col(name))).alias(name) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "words")]
    nodes = shares.where("node is not null").groupBy("node").agg(
        *own, *(F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens"))).join(ends, "node", "left")
    up = F.size("words") - 1 - F.col("step")
    nodes = nodes.withColumn("step", F.explode(F.sequence(F.lit(0), F.size("words") - 1)))
    later = F.aggregate(F.slice("words", F.col("step") + 1, up), F.lit(0).cast("long"), lambda total, words: total + words)
    nodes = nodes.select(
        "conv_id", (F.col("depth") - up).alias("depth"),
        F.when(F.col("step") == 0, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(up == 0, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * later).alias("saved_tokens"),
        F.when(up == 0, F.coalesce("ends_sha256", F.lit(NOTHING))).otherwise(NOTHING).alias("ends_sha256"))
    columns = "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    return nodes.unionByName(alone.select(*columns)).select("conv_id", F.col("depth").cast("long").alias("depth"), *columns[2:])
