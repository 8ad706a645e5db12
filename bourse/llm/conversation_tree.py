"""The tree of common beginnings of conversations.

A node stands for a sequence of first turns, and all conversations that begin so are its members. The tree is built from
its deepest level upwards. At each level, conversations that end there join the nodes that survived from below, equal
sequences become one node, and its last turn is cut off to give the level above. Counts are summed on the way, before
rows are sent to other tasks, so a beginning that very many conversations share is no burden.

Turns that a conversation shares with no different one can't meet others. Their nodes come straight from its own row, and
there are as many levels to climb as the longest beginning that two different conversations share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from bourse.llm.tables import kept

_KEY_BYTES = 16
_NODE = ("key", "parent", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")


def as_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id with its ``turns``, a list of (role, text), from rows of conv_id, turn, role and text.

    Turns are in order of their number, null first, and then of role and text. A null role or text is empty. Repeated rows
    are turns of their own; rows with a null conv_id are left out.
    """
    own = F.struct("turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    return (turns.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(own)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda turn: F.struct(turn.role, turn.text)).alias("turns")))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key of each conversation's every beginning, and the bytes of text up to there."""
    for batch in batches:
        for part in range(0, len(batch), 500):
            rows = batch.slice(part, 500)
            paths, sums = [], []
            for turns in rows["turns"].to_pylist():
                path, key, own = [], b"", [0]
                for turn in turns or []:
                    role, text = [((turn or {}).get(name) or "").encode() for name in ("role", "text")]
                    key = blake2b(b"%b%d:%b%b" % (key, len(role), role, text), digest_size=_KEY_BYTES).digest()
                    path.append(key)
                    own.append(own[-1] + len(text))
                paths.append(path)
                sums.append(own)
            yield pa.RecordBatch.from_arrays(
                [rows["conv_id"], pa.array(paths, pa.list_(pa.binary())), pa.array(sums, pa.list_(pa.int64()))],
                names=["conv_id", "path", "bytes"])


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key of the ids that belong to it; rows come in order and pass through one by one."""
    last, digest = None, None
    for batch in batches:
        found = []
        for key, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
            if key == last:
                digest.update(b",%d" % conv_id)
                continue
            if digest:
                found.append((last, digest.hexdigest()))
            last, digest = key, sha256(b"%d" % conv_id)
        yield _digest_rows(found)
    if digest:
        yield _digest_rows([(last, digest.hexdigest())])


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([key for key, _ in rows], pa.binary()),
                                       pa.array([text for _, text in rows], pa.string())], names=["key", "ends_sha256"])


def _key(depth: Column | int) -> Column:
    """The key of the beginning with so many turns; the root's is empty."""
    at = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(at > 0, F.get("path", at - 1)).otherwise(F.lit(b""))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes and ends_sha256.

    ``conversations`` has conv_id (whole number, each once) and ``turns``, a list of structs with role and text. A null
    list is empty, and so is a null turn, role or text. Rows with a null conv_id are left out; other columns are ignored.

    A node is its depth and its smallest member, whose first ``depth`` turns it stands for. The root has depth 0 and all
    conversations; an empty table has no nodes. ``n_leaves`` counts childless nodes from here down. ``saved_bytes`` is
    what storing each node's last turn once saves from here down, in UTF-8 bytes of text. ``ends_sha256`` is the SHA-256
    in hex of the ids of the members that end here, in order and joined by commas.
    """
    paths = kept(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"), "turns")
                 .mapInArrow(_paths, "conv_id bigint, path array<binary>, bytes array<bigint>")
                 .withColumn("key", _key(F.size("path"))), "paths")
    digests = (paths.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
               .mapInArrow(_end_digests, "key binary, ends_sha256 string"))
    # equal conversations are one from here on
    ended = kept(paths.groupBy("key").agg(F.min(F.struct("conv_id", "path", "bytes")).alias("own"),
                                          F.count("*").alias("n_convs"))
                 .select("key", "own.*", "n_convs").join(digests, "key"), "ended")
    beginnings = ended.select("key", F.posexplode("path").alias("place", "beginning"))
    common = kept(beginnings.groupBy("beginning").count().filter("count > 1").select("beginning"), "common")
    meets = beginnings.join(common, "beginning").groupBy("key").agg((F.max("place") + 1).alias("meets"))
    ended = kept(ended.join(meets, "key", "left").withColumn("meets", F.coalesce("meets", F.lit(0))), "meeting")

    alone = _own_nodes(ended)
    deepest = ended.agg(F.max("meets")).first()[0]
    levels, below = [alone], None
    for depth in range(deepest if deepest is not None else -1, -1, -1):
        below = kept(_level(ended.filter(F.col("meets") == depth), below, depth), "level")
        levels.append(below.select(*_NODE))
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.union(level)
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")


def _saved(depth: Column) -> Column:
    """Bytes saved below ``depth`` where all members go on together to their end."""
    return (F.col("n_convs") - 1) * (F.element_at("bytes", -1) - F.get("bytes", depth))


def _own_nodes(ended: DataFrame) -> DataFrame:
    """Nodes beyond the last turn that a conversation shares with a different one."""
    own = ended.filter(F.size("path") > F.col("meets")).withColumn(
        "depth", F.explode(F.sequence(F.col("meets") + 1, F.size("path"))))
    last = F.col("depth") == F.size("path")
    return own.select(
        _key(F.col("depth")).alias("key"), _key(F.col("depth") - 1).alias("parent"), "conv_id",
        F.col("depth").cast("long").alias("depth"), "n_convs", F.when(last, 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), _saved(F.col("depth") - 1).alias("saved_bytes"),
        F.when(last, F.col("ends_sha256")).otherwise(sha256().hexdigest()).alias("ends_sha256"))


def _level(joining: DataFrame, below: DataFrame | None, depth: int) -> DataFrame:
    """The nodes of one level, from conversations that join here and the nodes of the level below."""
    ends = F.size("path") == depth
    rows = joining.select(
        "conv_id", "path", "bytes", "n_convs", F.when(ends, 0).otherwise(1).cast("long").alias("n_children"),
        F.when(ends, 0).otherwise(1).cast("long").alias("n_leaves"), _saved(F.lit(depth)).alias("saved_bytes"),
        F.when(ends, F.col("ends_sha256")).alias("ends_sha256"))
    if below is not None:
        rows = rows.unionByName(below.select("conv_id", "path", "bytes", "n_convs", F.lit(1).cast("long").alias("n_children"),
                                             "n_leaves", "saved_bytes", F.lit(None).cast("string").alias("ends_sha256")))
    # the rows keep only the turns down to this level
    rows = rows.withColumns({"path": F.slice("path", 1, depth), "bytes": F.slice("bytes", 1, depth + 1)})
    last = F.element_at("bytes", -1) - (F.get("bytes", F.lit(depth - 1)) if depth else F.element_at("bytes", -1))
    return (rows.withColumn("key", _key(depth)).groupBy("key").agg(
        F.min(F.struct("conv_id", "path", "bytes")).alias("own"), F.max("ends_sha256").alias("ends_sha256"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes")])
        .select("key", "own.*", "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_bytes",
                F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
        .withColumns({"saved_bytes": F.col("saved_bytes") + (F.col("n_convs") - 1) * last,
                      "depth": F.lit(depth).cast("long"),
                      "parent": _key(depth - 1) if depth else F.lit(None).cast("binary")}))
