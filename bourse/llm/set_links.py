"""Group documents whose sets of word shingles overlap, given buckets that bring likely partners together.

A caller names each set's buckets. Every bucket gives star-shaped candidate pairs from its members to two centres, so
candidates grow with the documents and not with the square of a group. What stars can't tell is looked up afterwards: in
a bucket that still holds several groups, members of different groups are compared too. Both steps first compare parity
sketches, whose differing bits never outnumber the differing shingles. In a short sketch all large sets look alike, so
pairs that pass are compared by sketches that grow with the sets, and what is left is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from bourse.llm.components import connected_components
from bourse.llm.tables import kept
from bourse.llm.words import SPACED_WORDS, mix, ngram_hashes, word_hashes

#: Words of 64 bits in the sketch that goes with each set.
SKETCH_WORDS = 8
#: Members whose buckets are sorted together by a task, and those that a range of buckets gets on average.
DEALT_MEMBERS, RANGE_MEMBERS = 2_000_000, 250_000
#: Most document ids that are sent to every task, about 100 MB.
BROADCAST_IDS = 4_000_000
#: Members of a large bucket that are compared at a time.
BLOCK_MEMBERS = 1000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words has its whole sequence as one shingle."""
    for _, hashes, bounds in word_hashes(texts, SPACED_WORDS):
        for start, end in zip(bounds[:-1], bounds[1:]):
            own = hashes[start:end]
            yield np.unique(ngram_hashes(own, max(1, min(size, len(own)))))


def parity_sketch(own: np.ndarray, words: int) -> np.ndarray:
    """Deal hashes to 64 slots a word; a bit tells whether its slot got an odd number of them."""
    slots = (mix(own) % np.uint64(64 * words)).astype(np.int64)
    return np.packbits((np.bincount(slots, minlength=64 * words) & 1).astype(np.uint8)).view(np.uint64)


def _wide_sketch(own: np.ndarray) -> np.ndarray:
    """A sketch with at least a bit for every two hashes; its length is a power of two."""
    return parity_sketch(own, max(SKETCH_WORDS, 1 << (len(own) // 128).bit_length()))


def _folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch of the same hashes with fewer words."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def most_differing(both_sizes, percent: int):
    """How many members two sets of these sizes together may differ in if they overlap by ``percent`` of their union."""
    return both_sizes * (100 - percent) // (100 + percent)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.zeros(0, np.uint64), *rows]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(values))


def _sketched(buckets_of: Callable[[list[np.ndarray]], list[np.ndarray]], size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 1000):
                rows = batch.slice(part, 1000)
                sets = list(shingle_sets(rows["text"], size))
                some = iter(buckets_of([own for own in sets if len(own)]))
                none = np.zeros(0, np.uint64)
                wide = [_wide_sketch(own) if len(own) else none for own in sets]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array([len(own) for own in sets], pa.int64()),
                     _lists([np.array([own.sum(), mix(own).sum()]) if len(own) else none for own in sets]),
                     _lists([_folded(own, SKETCH_WORDS) if len(own) else none for own in wide]), _lists(wide),
                     _lists([next(some) if len(own) else none for own in sets])],
                    names=["doc_id", "n_shingles", "set_key", "sketch", "wide", "buckets"])
    return run


def _overlapping(size: int, percent: int):
    """Pairs whose texts' shingle sets overlap enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows, linked = batch.slice(part, 500), []
                for one, other in zip(shingle_sets(rows["of_a"], size), shingle_sets(rows["of_b"], size)):
                    both = len(np.intersect1d(one, other, assume_unique=True))
                    linked.append(100 * both >= percent * (len(one) + len(other) - both))
                yield rows.select(["a", "b"]).filter(pa.array(linked))
    return run


def overlap_groups(docs: DataFrame, buckets_of: Callable[[list[np.ndarray]], list[np.ndarray]], shingle_words: int,
                   percent: int) -> DataFrame:
    """One row per distinct doc_id: n_shingles and component_id, the smallest id that links lead to.

    ``docs`` has doc_id (whole number) and text. ``buckets_of`` gives an array of 64-bit buckets for each of some
    non-empty sets of hashes; only sets that share a bucket are ever compared. Words end at ASCII white space and compare
    with A-Z in lower case. Two documents are linked if their distinct shingles overlap by at least ``percent`` of their
    union. Documents without words, null texts included, are alone. Rows with a null doc_id get no group and are left out;
    rows that repeat a doc_id count once, with the text that sorts first.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    sketches = kept(docs.mapInArrow(
        _sketched(buckets_of, shingle_words), "doc_id bigint, n_shingles bigint, set_key array<bigint>, "
        "sketch array<bigint>, wide array<bigint>, buckets array<bigint>"), "sketches")
    if sketches.groupBy("doc_id").count().filter("count > 1").limit(1).count():
        docs = docs.groupBy("doc_id").agg(F.min("text").alias("text"))
        return overlap_groups(docs, buckets_of, shingle_words, percent)

    # documents with equal sets: the smallest id stands for all of them
    classes = kept(sketches.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "classes")
    stand_ins = sketches.join(classes.select("doc_id").hint(_way(classes)), "doc_id", "left_semi")
    total = sketches.agg(F.sum(F.size("buckets"))).first()[0] or 0
    members = _shared_buckets(stand_ins, 1 + total // RANGE_MEMBERS)
    sketched = kept(stand_ins.select("doc_id", "n_shingles", "sketch", "wide"), "stand-ins")
    links = _confirmed(docs, _stars(members, sketched, percent), sketched, shingle_words, percent)
    groups = connected_components(links)
    more = _confirmed(docs, _between_groups(members, sketched, groups, percent), sketched, shingle_words, percent)
    if more.limit(1).count():
        groups = connected_components(links.union(more))
    roots = (classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("set_key", F.coalesce("component", "doc_id").alias("component")))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(roots, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, which packs better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _values(rows: pa.ChunkedArray) -> np.ndarray:
    parts = [np.frombuffer(row.as_buffer(), np.uint8).reshape(8, -1).T for row in rows]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, 8), np.uint8), *parts])).view(np.int64).ravel()


def _dealt(ranges: int):
    """Deal members of many sets to ranges of buckets.

    Members that meet here already are ``met``. For each bucket only one row more goes to its range: its ``lone`` member
    or, if members have met, just the ``bucket``. So the rows that a bucket sends don't grow with its members.
    """
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], dtype=np.uint64)

    def rows(kind: str, buckets: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        cuts = [0, *np.searchsorted(buckets, edges).tolist(), len(buckets)]
        some = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _, _ in some], pa.int32()), pa.array([kind] * len(some), pa.string()),
             pa.array([_planes(buckets[a:b]) for _, a, b in some], pa.binary()),
             pa.array([_planes(ids[a:b]) for _, a, b in some], pa.binary())], names=["range", "kind", "buckets", "ids"])

    def deal(ids: list[np.ndarray], buckets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        ids, buckets = np.concatenate(ids), np.concatenate(buckets).view(np.uint64)
        order = np.argsort(buckets, kind="stable")
        ids, buckets = ids[order], buckets[order]
        first = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        counts = np.diff(np.append(first, len(buckets)))
        yield from rows("lone", buckets[first[counts == 1]], ids[first[counts == 1]])
        yield from rows("bucket", buckets[first[counts > 1]], ids[:0])
        met = np.flatnonzero(np.repeat(counts > 1, counts))
        for at in range(0, len(met), DEALT_MEMBERS // 10):
            some = met[at:at + DEALT_MEMBERS // 10]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(ids[some[0]]) % ranges], pa.int32()), pa.array(["met"]),
                 pa.array([_planes(buckets[some])], pa.binary()), pa.array([_planes(ids[some])], pa.binary())],
                names=["range", "kind", "buckets", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, buckets, size = [], [], 0
        for batch in batches:
            lengths = batch["buckets"].value_lengths().to_numpy()
            ids.append(np.repeat(batch["doc_id"].to_numpy(), lengths))
            buckets.append(batch["buckets"].flatten().to_numpy())
            size += len(ids[-1])
            if size >= DEALT_MEMBERS:
                yield from deal(ids, buckets)
                ids, buckets, size = [], [], 0
        if size:
            yield from deal(ids, buckets)
    return run


def _meeting(dealt: pa.Table) -> pa.Table:
    """The members of one range of buckets that aren't alone."""
    parts = {kind: dealt.filter(pc.equal(dealt["kind"], kind)) for kind in ("met", "lone", "bucket")}
    buckets, ids = _values(parts["lone"]["buckets"]), _values(parts["lone"]["ids"])
    every, counts = np.unique(np.append(buckets, _values(parts["bucket"]["buckets"])), return_counts=True)
    some = counts[np.searchsorted(every, buckets)] > 1
    return pa.table({"bucket": np.append(buckets[some], _values(parts["met"]["buckets"])),
                     "doc_id": np.append(ids[some], _values(parts["met"]["ids"]))})


def _way(ids: DataFrame) -> str:
    """How to join few columns of these rows: sent to every task unless there are too many."""
    return "broadcast" if ids.count() <= BROADCAST_IDS else "merge"


def _shared_buckets(stand_ins: DataFrame, ranges: int) -> DataFrame:
    """(bucket, doc_id, size) of buckets with several members; of buckets with the same ones, one."""
    places = kept(stand_ins.select("doc_id", "buckets").mapInArrow(
        _dealt(ranges), "range int, kind string, buckets binary, ids binary")
        .groupBy("range").applyInArrow(_meeting, "bucket bigint, doc_id bigint"), "places")
    who = F.xxhash64("doc_id")
    shared = (places.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(who).alias("who"),
                                           F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
              .groupBy("size", "who", "least", "most").agg(F.min("bucket").alias("bucket")))
    return kept(places.join(kept(shared.select("bucket", "size"), "shared"), "bucket"), "members")


def _may_link(a: str, b: str, percent: int) -> Column:
    bits = F.aggregate(F.zip_with(f"{a}.sketch", f"{b}.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                       lambda total, own: total + own)
    return bits * (100 + percent) <= (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) * (100 - percent)


def _stars(members: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """Pairs of each bucket's members with its two centres: its best-connected member and its smallest."""
    # a text from which others were made shares more buckets, and larger ones, than any of its variants
    reach = members.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    centres = (members.join(kept(reach, "reach"), "doc_id").groupBy("bucket")
               .agg(F.max(F.struct("reach", -F.col("doc_id"))).alias("top"), F.min("doc_id").alias("least"))
               .select("bucket", F.explode(F.array_distinct(F.array(-F.col("top.col2"), "least"))).alias("centre")))
    pairs = (members.select("bucket", "doc_id").join(kept(centres, "centres"), "bucket").filter("doc_id != centre")
             .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct())
    left, right = (sketched.select(F.col("doc_id").alias(name), F.struct("n_shingles", "sketch").alias(f"of_{name}"))
                   for name in "ab")
    return kept(kept(pairs, "pairs").join(left, "a").join(right, "b").filter(_may_link("of_a", "of_b", percent))
                .select("a", "b"), "stars")


def _between_groups(members: DataFrame, sketched: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups that share a bucket and may be linked.

    One side are the members outside the bucket's largest group. Both sides of a large bucket are cut into blocks, and
    each pair of blocks is a row of its own.
    """
    placed = kept(members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                  .withColumn("component", F.coalesce("component", "doc_id")), "placed")
    sizes = (placed.groupBy("bucket", "component").count().groupBy("bucket")
             .agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("every"))
             .filter("every > main.count")
             .select("bucket", F.col("main.component").alias("main"),
                     F.ceil(F.col("every") / BLOCK_MEMBERS).alias("columns"),
                     F.ceil((F.col("every") - F.col("main.count")) / BLOCK_MEMBERS).alias("rows")))
    mixed = kept(placed.join(kept(sizes, "mixed"), "bucket"), "mixed-members").join(sketched.drop("wide"), "doc_id").withColumn(
        "own", F.struct("doc_id", "component", "n_shingles", "sketch"))

    def side(name: str, blocks: str, others: str) -> DataFrame:
        return mixed.filter("component != main" if name == "outside" else "true").select(
            "bucket", F.pmod(F.xxhash64("doc_id"), F.col(blocks)).alias(blocks),
            F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(others), F.lit(name).alias("side"), "own")

    units = (side("outside", "rows", "columns").unionByName(side("all", "columns", "rows"))
             .groupBy("bucket", "rows", "columns").agg(
                 *[F.collect_list(F.when(F.col("side") == name, F.col("own"))).alias(name) for name in ("outside", "all")]))
    return kept(units.select("outside", "all").mapInArrow(_near_pairs(percent), "a bigint, b bigint").distinct(), "between")


def _near_pairs(percent: int):
    """For each row, pairs from different groups whose sketches differ by no more than linked sets may."""
    def columns(members: pa.ListScalar) -> tuple[np.ndarray, ...]:
        doc_id, component, size, sketch = members.values.flatten()
        return (doc_id.to_numpy(), component.to_numpy(), size.to_numpy(),
                sketch.flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for outside, every in zip(batch["outside"], batch["all"]):
                ids, groups, sizes, sketches = columns(outside)
                other_ids, other_groups, other_sizes, other_sketches = columns(every)
                bits = np.zeros((len(ids), len(other_ids)), np.int64)
                for word in range(SKETCH_WORDS):
                    bits += np.bitwise_count(sketches[:, word, None] ^ other_sketches[:, word])
                near = (bits <= most_differing(sizes[:, None] + other_sizes, percent)) & (groups[:, None] != other_groups)
                a, b = np.nonzero(near)
                found.append(np.sort(np.stack([ids[a], other_ids[b]]), axis=0))
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return run


def _alike(percent: int):
    """Pairs whose wide sketches, folded to the shorter one, differ by no more than linked sets may."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = most_differing(batch["size_a"].to_numpy() + batch["size_b"].to_numpy(), percent)
            near = []
            for one, other, allowed in zip(batch["of_a"], batch["of_b"], most):
                one, other = (own.values.to_numpy().view(np.uint64) for own in (one, other))
                words = min(len(one), len(other))
                near.append(np.bitwise_count(_folded(one, words) ^ _folded(other, words)).sum() <= allowed)
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
    return run


def _confirmed(docs: DataFrame, pairs: DataFrame, sketched: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""
    for name in "ab":
        pairs = pairs.join(sketched.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"size_{name}"),
                                           F.col("wide").alias(f"of_{name}")), name)
    pairs = kept(pairs.select("a", "b", "size_a", "size_b", "of_a", "of_b").mapInArrow(
        _alike(percent), "a bigint, b bigint"), "alike")
    wanted = kept(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    # texts move only if there are too many ids to send to them
    texts = kept(docs.join(wanted.hint(_way(wanted)), "doc_id", "left_semi"), "texts")
    # each pair takes one text along to the other; packed texts are smaller than their shingles' hashes
    way = _way(pairs)
    moved = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("of_b")).join(pairs.hint(way), "b")
    fixed = texts.join(pairs.select(F.col("a").alias("doc_id")).distinct().hint(way), "doc_id", "left_semi").select(
        F.col("doc_id").alias("a"), F.col("text").alias("of_a"))
    return kept(moved.join(fixed.hint("merge"), "a").select("a", "b", "of_a", "of_b").mapInArrow(
        _overlapping(shingle_words, percent), "a bigint, b bigint"), "links")
