"""Documents packed into compressed blocks, and exchanges between blocks and shards.

Several operators ask a question about every piece of every text ("which is the
first document that holds this passage?"). One row per piece would cost far more
than the text itself. Here texts are written once as blocks in the shared folder;
each block sends one packed request per shard, with repeated pieces listed once,
and gets one packed answer back; the texts themselves are never shuffled. A passage found in a third of all documents
therefore reaches its shard once per block, not once per document.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.textops import arrow_text, free_memory
from cohortlens.session import run_dir

#: Bytes of text in a block. A task needs some 50 times as much memory. Requests grow with
#: the square of the number of blocks, so raise this for very large tables and executors.
BLOCK_BYTES = 6 << 20

#: Counters of a frequency sketch; with 8 bytes each this bounds what is sent around.
SKETCH_SLOTS = 1 << 18
_SKETCH_PARTS = 16


def squeeze(array: np.ndarray | bytes, level: int = 1) -> bytes:
    """The bytes of an array, compressed, after their length."""
    raw = array if isinstance(array, bytes) else np.ascontiguousarray(array).tobytes()
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", compression_level=level).compress(raw, asbytes=True)


def expand(packed: bytes, dtype: str = "u1") -> np.ndarray:
    raw = pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)
    return np.frombuffer(raw, dtype)


def save(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def save_buckets(df: DataFrame, key: str, job: str, path: str | None = None) -> DataFrame:
    """Like ``save``, in buckets of ``key``: rows that meet this table by the key come to it, and it stays put.

    Spark keeps buckets only for tables of its catalog. The entry is dropped again at once;
    the files remain, as those of any table with a path of its own.
    """
    spark = df.sparkSession
    name = f"{job}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path or run_dir(spark, job)).format("parquet").saveAsTable(name)
    saved = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return saved


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns used, under fixed names; rows without an id take no part."""
    return (docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
            .where(F.col("id").isNotNull()))


def write_blocks(docs: DataFrame, id_col: str, text_col: str, one_space: bool = False,
                 block_bytes: int = BLOCK_BYTES, *, path: str | None = None,
                 form: Callable | None = None, columns: str = "sizes text") -> DataFrame:
    """Blocks (block, ids, sizes, text) of all documents, saved in the shared folder.

    ``one_space`` joins the words of each text by single spaces. ``form(sizes, text)`` may
    return other binary ``columns``, in their order, to be kept in place of sizes and text.
    """
    names = ["ids", *columns.split()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        texts: list[bytes] = []
        size = 0

        def row():
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            text = b"".join(texts)
            values = [np.array(ids, np.int64), *(form(sizes, text) if form else (sizes, text))]
            return pa.record_batch({c: pa.array([squeeze(x)], pa.binary()) for c, x in zip(names, values)})

        for batch in batches:
            data, offsets = arrow_text(batch.column(1))
            for k, i in enumerate(batch.column(0).to_pylist()):
                text = data[offsets[k]:offsets[k + 1]].tobytes()
                text = b" ".join(text.split()) if one_space else text
                if texts and size + len(text) > block_bytes:
                    yield row()
                    ids, texts, size = [], [], 0
                ids.append(i)
                texts.append(text)
                size += len(text)
        if texts:
            yield row()
        free_memory()

    packed = id_and_text(docs, id_col, text_col).mapInArrow(pack, ", ".join(f"{c} binary" for c in names))
    return save_buckets(packed.withColumn("block", F.monotonically_increasing_id()), "block", "blocks", path)


@contextmanager
def short_lived_blocks(docs: DataFrame, id_col: str, text_col: str) -> Iterator[DataFrame]:
    """Blocks as by ``write_blocks``, whose files go at the end. Save before that what is made from them."""
    spark = docs.sparkSession
    path = run_dir(spark, "blocks")
    try:
        yield write_blocks(docs, id_col, text_col, path=path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_block(ids: bytes, sizes: bytes, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, bytes, offsets) of a block."""
    sizes = expand(sizes, "i8")
    return expand(ids, "i8"), expand(text), np.concatenate([[0], np.cumsum(sizes)])


def exchange(blocks: DataFrame, ask: Callable, answer: Callable, finish: Callable,
             request: str, reply: str, result: str) -> DataFrame:
    """Each block asks every shard, each shard answers, each block finishes.

    ``ask(block_row, shards)`` yields (shard, column values...), ``answer(table)`` gets
    all requests of a shard and yields (block, shard, column values...), and
    ``finish(block_row, table, shards)`` returns the result columns by name.
    ``request`` and ``reply`` name the extra binary columns.
    """
    shards = max(1, blocks.count() // 2)
    asked, replied = request.split(), reply.split()

    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                rows = list(ask(row, shards))
                for a in range(0, len(rows), 64):
                    columns = list(zip(*rows[a:a + 64]))
                    yield pa.record_batch(
                        {"shard": pa.array(columns[0], pa.int32()),
                         "block": pa.array([row["block"]] * len(columns[0]), pa.int64())}
                        | {c: pa.array(v, pa.binary()) for c, v in zip(asked, columns[1:])})
                del rows
                free_memory()

    def serve(table):
        rows = list(answer(table))
        free_memory()
        columns = list(zip(*rows)) or [()] * (2 + len(replied))
        return pa.table({"block": pa.array(columns[0], pa.int64()), "shard": pa.array(columns[1], pa.int32())}
                        | {c: pa.array(v, pa.binary()) for c, v in zip(replied, columns[2:])})

    def end(mine, answers):
        result = finish(mine.to_pylist()[0], answers, shards)
        free_memory()
        return result

    binary = lambda names: "".join(f", {c} binary" for c in names)
    requests = blocks.mapInArrow(send, f"shard int, block long{binary(asked)}")
    replies = requests.groupBy("shard").applyInArrow(serve, f"block long, shard int{binary(replied)}")
    return (blocks.groupBy("block").cogroup(replies.groupBy("block"))
            .applyInArrow(end, result))


def summed_counts(df: DataFrame, numbers: Callable, slots: int) -> np.ndarray:
    """How often each number below ``slots`` occurs in the arrays that ``numbers(batch)`` yields.

    The counts cover the whole table; what reaches the driver is ``slots`` numbers.
    """
    def count(batches):
        total = np.zeros(slots, np.int64)
        for batch in batches:
            for x in numbers(batch):
                total += np.bincount(x, minlength=slots)
            free_memory()
        if total.any():
            yield pa.record_batch({"part": pa.array(range(_SKETCH_PARTS), pa.int32()),
                                   "counts": pa.array([squeeze(x) for x in np.split(total, _SKETCH_PARTS)], pa.binary())})

    def add(table):
        total = sum(expand(x, "i8") for x in table.column("counts").to_pylist())
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([squeeze(total)], pa.binary())})

    parts = (df.mapInArrow(count, "part int, counts binary").groupBy("part")
             .applyInArrow(add, "part int, counts binary").collect())
    if not parts:
        return np.zeros(slots, np.int64)
    return np.concatenate([expand(r.counts, "i8") for r in sorted(parts, key=lambda r: r.part)])


def frequency_classes(blocks: DataFrame, hashes: Callable) -> np.ndarray:
    """How frequent the features of each hash slot are over all blocks, as a small number.

    ``hashes(block_row)`` yields arrays of 64-bit hashes. Slot ``h >> 46`` gets
    ceil(log2) of its count over the mean count, and 0 up to twice the mean. The
    result has 2^18 entries whatever the number of documents.
    """
    def numbers(batch):
        for row in batch.to_pylist():
            for h in hashes(row):
                yield (h >> np.uint64(46)).astype(np.int64)

    counts = summed_counts(blocks, numbers, SKETCH_SLOTS)
    over = np.log2(np.maximum(counts / max(counts.mean(), 1e-9), 1))
    return np.where(over <= 1, 0, np.minimum(np.ceil(over), 31)).astype(np.uint64)
