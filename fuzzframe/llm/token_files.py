"""Write the token ids of a corpus as compressed, checksummed blocks in document order, and read them back.

The files are Parquet, so that any store Spark can reach holds them and a lost
task leaves nothing half written.  Each row is one block of whole documents:
their ids and lengths, and the payload of ``range_coder.encode_block``.
``part`` and ``block`` number the blocks in ascending order of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuzzframe.llm.range_coder import decode_block, encode_block
from fuzzframe.llm.text_pieces import token_ids, tokenizer_path
from fuzzframe.session import run_folder
from fuzzframe.sources.tables import read_table

BLOCK_IDS = 1 << 21
END_ID = 1
TOKENIZER = "word_bpe_49k.json"

_BLOCKS = "part int, block int, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Encode every text, closed by ``end_id``, and write the ids to ``path`` in ascending order of ``id_col``.

    A null or empty text gives the end id alone.  Rows with a null id come first;
    repeated ids are all kept, ordered by text.  Other columns are ignored.  An
    empty table gives files without blocks.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = token_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        part, block = TaskContext.get().partitionId(), 0
        names, texts, size = [], [], 0

        def row() -> pa.RecordBatch:
            data = b"".join(texts)
            values = [part, block, len(data) // 4, names, [len(t) // 4 for t in texts],
                      encode_block(np.frombuffer(data, "<u4"))]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                              names=["part", "block", "n_ids", "doc_ids", "lengths", "payload"])

        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                piece = batch.slice(begin, 500)
                for name, ids in zip(piece.column(0).to_pylist(), encoder.encode(piece.column(1).to_pylist())):
                    names.append(name)
                    texts.append(ids + end)
                    size += len(ids) + 4
                    if size >= 4 * block_ids:
                        yield row()
                        names, texts, size, block = [], [], 0, block + 1
        if names:
            yield row()

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, _BLOCKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  A damaged block raises an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, names, lengths, payload = (batch.column(c)[row] for c in range(4))
                ids = decode_block(payload.as_py()).astype("<u4", copy=False)
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                cuts = np.append(0, 4 * ends).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes),
                     pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(cuts), pa.py_buffer(ids.tobytes())])],
                    names=["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(_BLOCKS).parquet(path)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = sizes.join(parts, "part").select("part", "block", (F.col("part_start") + F.coalesce(
        F.sum("n_ids").over(before.partitionBy("part").orderBy("block")), F.lit(0))).alias("start"))
    return (blocks.join(starts, ["part", "block"]).select("start", "doc_ids", "lengths", "payload")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of all documents as token files, read these back and list each document's place and checksum."""
    path = run_folder(spark, "token_files")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_path(TOKENIZER))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
