"""Pack tokenised documents into training sequences of one length with little padding.

Documents longer than a sequence are cut into full sequences and a rest. The histogram of piece lengths, which has a
fixed size at any number of documents, goes into a cutting-stock program; its patterns are then dealt to the ranked
pieces of each length by arithmetic on their ranks, so no task ever handles more than its own rows.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from bourse.llm.cutting_stock import fill_bins
from bourse.llm.tables import kept, read_table
from bourse.llm.tokens import TextEncoder, read_vocabulary

END_ID = 1
#: Lengths are planned in this many steps per sequence.
LENGTH_STEPS = 256
#: Pieces of one length that are ranked in one task, about.
RANKED_ROWS = 100_000

_encoders: dict[int, TextEncoder] = {}


def _encoder(vocabulary: bytes) -> TextEncoder:
    """One encoder for each Python worker."""
    key = zlib.crc32(vocabulary)
    if key not in _encoders:
        _encoders[key] = TextEncoder(vocabulary)
    return _encoders[key]


def token_pieces(docs: DataFrame, capacity: int, vocabulary: bytes) -> DataFrame:
    """doc_id, start, length, ids_crc32, doc_tokens of each document's pieces of at most ``capacity`` tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, owners = [], []
            for k, ids in enumerate(_encoder(shared.value).encode(batch["text"])):
                ids = np.append(ids, END_ID).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                    owners.append(k)
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owners, pa.int64())), *map(pa.array, columns)],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def pack(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of a document with its place: sequence_id and offset.

    ``docs`` has doc_id and text. A document is its token ids followed by id 1, so a null or empty text is that one
    id. Every id lies in exactly one piece and sequences are filled from offset 0 without gaps. Repeated rows are
    packed as often as they occur, and a null doc_id is kept. ``tokenizer_dir`` holds the vocabulary.
    """
    pieces = kept(token_pieces(docs, capacity, read_vocabulary(tokenizer_dir)), "pieces")
    step = -(-capacity // LENGTH_STEPS)
    pieces = pieces.withColumn("size", F.ceil(F.col("length") / step).cast("int"))

    # rank the pieces of each size: parts of bounded length are ranked on their own and then lined up
    sizes = pieces.groupBy("size").agg(F.count("*").alias("n"))
    demand = np.zeros(capacity // step, np.int64)
    for row in sizes.collect():
        demand[row["size"] - 1] = row["n"]
    parts = F.element_at(F.array([F.lit(int(n) // RANKED_ROWS + 1) for n in demand]), F.col("size"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), parts))
    before = (pieces.groupBy("size", "part").agg(F.count("*").alias("n"))
              .select("size", "part", (F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n"))
                      .alias("before")))
    order = Window.partitionBy("size", "part").orderBy("doc_id", "start")
    ranked = (pieces.withColumn("rank", F.row_number().over(order) - 1).join(before, ["size", "part"])
              .withColumn("rank", F.col("rank") + F.col("before")))

    plan = docs.sparkSession.createDataFrame(
        _deal(demand), "size int, first_rank bigint, end_rank bigint, each bigint, first_sequence bigint")
    placed = (ranked.join(F.broadcast(plan), "size").filter("rank >= first_rank and rank < end_rank")
              .withColumn("sequence_id", F.expr("first_sequence + (rank - first_rank) div each")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        (F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"))


def _deal(demand: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each size go to which sequences, ``each`` at a time."""
    rows, ranks, sequence = [], np.zeros(len(demand), np.int64), 0
    for pattern, count in fill_bins(demand):
        for k in np.flatnonzero(pattern):
            each = int(pattern[k])
            rows.append((int(k) + 1, int(ranks[k]), int(ranks[k]) + each * count, each, sequence))
            ranks[k] += each * count
        sequence += count
    return rows


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"))
