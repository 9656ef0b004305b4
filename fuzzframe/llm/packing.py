"""Pack token ids into sequences of one length: bounded-space best fit, then a merge of what stays open.

Each partition keeps ``open_windows`` windows open.  A document first fills
whole windows of its own; its rest goes where the least room stays after it.
If it fits nowhere, the fullest window is closed and a new one begins.  The
windows that a partition leaves open are laid end to end over all partitions
and cut into sequences, so that only the last of these has much padding.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuzzframe.llm.text_pieces import release_cache, token_ids, tokenizer_path
from fuzzframe.operators.ordering import running_sums
from fuzzframe.session import materialize
from fuzzframe.sources.tables import read_table

SEQUENCE_IDS = 2048
OPEN_WINDOWS = 64
END_ID = 1
TOKENIZER = "byte_bpe_50k.json"

_PIECES = "doc_id long, start long, length long, doc_tokens long, window long, offset long, open boolean, ids binary"


class WindowPacker:
    """Places pieces in at most ``open_windows`` windows of ``size`` ids; ``closed`` gathers what is finished.

    A placed piece is ``(window, offset, length, item)``.
    """

    def __init__(self, size: int, open_windows: int):
        self.size, self.open_windows = size, open_windows
        self.room: list[tuple[int, int]] = []  # (free ids, window), in ascending order
        self.held: dict[int, list[tuple]] = {}
        self.closed: list[tuple] = []
        self.windows = 0

    def add(self, length: int, item: object) -> None:
        """Place one piece of 1 to ``size`` ids."""
        at = bisect.bisect_left(self.room, (length, -1))
        if at < len(self.room):
            free, window = self.room.pop(at)
        else:
            if len(self.room) == self.open_windows:
                self.closed += self.held.pop(self.room.pop(0)[1])
            free, window = self.size, self.windows
            self.held[window] = []
            self.windows += 1
        self.held[window].append((window, self.size - free, length, item))
        if free == length:
            self.closed += self.held.pop(window)
        else:
            bisect.insort(self.room, (free - length, window))

    def take_closed(self) -> list[tuple]:
        done, self.closed = self.closed, []
        return done

    def take_open(self) -> list[tuple]:
        left = [piece for pieces in self.held.values() for piece in pieces]
        self.room, self.held = [], {}
        return left


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = END_ID, size: int = SEQUENCE_IDS, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack the ids of every text, each closed by ``end_id``, into sequences of at most ``size`` ids.

    Returns one row per piece: the document's id, ``start`` and ``length`` of the
    piece among the document's ids, ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence, and ``ids`` as little-endian unsigned 32-bit integers.  A null or
    empty text gives the end id alone.  Repeated rows are packed each on its own, a
    null id stays null, other columns are ignored, and an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = token_ids(tokenizer), WindowPacker(size, open_windows)
        end = np.array([end_id], "<u4").tobytes()
        first = (TaskContext.get().partitionId() + 1) << 32

        def rows(placed: list[tuple], still_open: bool) -> pa.RecordBatch:
            pieces = [(doc, start, length, total, first + window, offset, still_open, ids)
                      for window, offset, length, (doc, start, total, ids) in placed]
            columns = list(zip(*pieces)) or [[]] * 8
            kinds = [pa.int64()] * 6 + [pa.bool_(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        names = ["doc_id", "start", "length", "doc_tokens", "window", "offset", "open", "ids"]
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, size):
                        piece = ids[4 * start:4 * (start + size)]
                        packer.add(len(piece) // 4, (doc, start, total, piece))
                yield rows(packer.take_closed(), False)
        yield rows(packer.take_open(), True)
        release_cache()

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = materialize(chosen.mapInArrow(pack, _PIECES), "packed_pieces")
    left = pieces.where("open")
    fills = left.groupBy("window").agg(F.sum("length").alias("fill"))
    laid = running_sums(fills, [], "window", ["fill"], descending=False, written=True,
                        bucket=F.shiftright("window", 32)).select("window", (F.col("cum_fill") - F.col("fill")).alias("at"))
    spread = (left.join(laid, "window").withColumn("at", F.col("at") + F.col("offset"))
              .withColumn("sequence_id", F.explode(F.sequence(F.expr(f"at div {size}"),
                                                              F.expr(f"(at + length - 1) div {size}"))))
              .withColumn("skip", F.greatest(F.lit(0), F.col("sequence_id") * size - F.col("at")))
              .withColumn("kept", F.least(F.col("length"), (F.col("sequence_id") + 1) * size - F.col("at")) - F.col("skip")))
    merged = spread.select(
        "doc_id", (F.col("start") + F.col("skip")).alias("start"), F.col("kept").alias("length"), "doc_tokens", "sequence_id",
        (F.col("at") + F.col("skip") - F.col("sequence_id") * size).alias("offset"),
        F.substring("ids", (4 * F.col("skip") + 1).cast("int"), (4 * F.col("kept")).cast("int")).alias("ids"))
    whole = pieces.where("not open").select("doc_id", "start", "length", "doc_tokens",
                                            F.col("window").alias("sequence_id"), "offset", "ids")
    return whole.unionByName(merged)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 ids and describe each piece by its place and checksum."""
    return describe_pieces(pack_documents(read_table(spark, base_dir, "documents"), tokenizer_path(TOKENIZER)))


def describe_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces without their ids, but with the CRC-32 of these."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
