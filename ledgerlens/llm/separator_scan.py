"""Count the tokens of each document in flat token files that have no index.

A token file holds the ids of many documents as 16-bit numbers, each document
closed by an end id.  Files are searched in blocks, many at a time.  A document
may begin in one block and end in a later one: a running count of the blocks
before tells each block which document it starts in and where that began.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import chunks, stored
from ledgerlens.llm.tokens import shared_tokenizer
from ledgerlens.sources.store import work_path

#: How ids are stored.
_ID = np.dtype("<u2")


def write_token_files(docs: DataFrame, tokenizer: str, end: int, path: str,
                      id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of ``docs`` to flat files in the folder ``path``; returns ``doc_id, path, document``.

    One file per task, and ``document`` counts the documents of a file from 0.
    A task that is run again writes another file; only the files that are
    listed in the result belong to the corpus.  ``path`` must be a store that
    every executor reaches, and ``end`` a special token of the tokenizer: text
    that spells it is written as ordinary text.
    """
    id_type = dict(docs.dtypes)[id]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer(tokenizer, plain=True)
        files, folder = FileSystem.from_uri(path)
        name, written = f"{uuid.uuid4().hex}.tokens", 0
        files.create_dir(folder)
        with files.open_output_stream(f"{folder}/{name}") as out:
            for batch in batches:
                texts = batch.column(1).to_pylist()
                for low, high in chunks(texts):
                    out.write(encoder.encode(texts[low:high], end)[0].astype(_ID).tobytes())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([f"{path}/{name}"] * len(texts), pa.string()),
                    pa.array(np.arange(written, written + len(texts)))], ["doc_id", "path", "document"])
                written += len(texts)

    rows = docs.select(F.col(id), F.col(text).cast("binary")).mapInArrow(
        write, f"doc_id {id_type}, path string, document long")
    return stored(rows, "token-files")


def scan_token_files(files: DataFrame, end: int, block_tokens: int = 1 << 22) -> DataFrame:
    """Every document of the token files ``files`` (``path``): ``path, document, start, n_tokens, closed``.

    ``n_tokens`` counts the end id.  Ids behind the last end id of a file make
    a document that is not ``closed``.  An empty file has no documents.
    """
    width = _ID.itemsize

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for uri in batch.column(0).to_pylist():
                store, name = FileSystem.from_uri(uri)
                sizes.append(store.get_file_info(name).size // width)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], ["path", "tokens"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start, size in zip(*(batch.column(k).to_pylist() for k in ("path", "from", "size"))):
                store, name = FileSystem.from_uri(uri)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(size * width, start * width), _ID)
                ends = np.flatnonzero(ids == end) + start
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uri]), pa.array([start]), pa.array([start + size]), pa.array([ends], pa.list_(pa.int64()))],
                    ["path", "from", "to", "ends"])

    sized = files.select("path").distinct().mapInArrow(measure, "path string, tokens long").filter("tokens > 0")
    blocks = sized.select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("from"),
        "tokens").select("path", "from", F.least(F.lit(block_tokens), F.col("tokens") - F.col("from")).alias("size"))
    found = stored(blocks.repartition("path", "from").mapInArrow(
        search, "path string, from long, to long, ends array<long>"), "separators")
    file = Window.partitionBy("path").orderBy("from")
    before = file.rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("path", "from", "to", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    carried = summary.select(
        "path", "from",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(-1)).alias("previous"))
    begins = F.concat(F.array("previous"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    closed = (
        found.join(carried, ["path", "from"]).filter(F.size("ends") > 0)
        .select("path", "documents", F.posexplode(F.arrays_zip(begins.alias("begin"), F.col("ends").alias("end"))).alias("k", "d"))
        .select("path", (F.col("documents") + F.col("k")).alias("document"), (F.col("d.begin") + 1).alias("start"),
                (F.col("d.end") - F.col("d.begin")).alias("n_tokens"), F.lit(True).alias("closed"))
    )
    tails = (
        summary.groupBy("path").agg(F.sum("n").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"),
                                    F.max("to").alias("to"))
        .filter(F.col("to") > F.col("start"))
        .select("path", "document", "start", (F.col("to") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed"))
    )
    return closed.unionByName(tails)


def count_tokens(docs: DataFrame, tokenizer: str, end: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write ``docs`` to token files in the shared folder and count each document's ids there.

    One row per document: its id, ``path``, ``document`` (its number in the
    file), ``start`` and ``n_tokens`` with the end id.  A null or empty text
    has the end id alone; repeated rows are counted each for itself.
    """
    spark: SparkSession = docs.sparkSession
    listed = write_token_files(docs, tokenizer, end, work_path(spark, "tokens"), id, text)
    counted = scan_token_files(listed, end)
    return listed.join(counted, ["path", "document"]).select(
        F.col("doc_id").alias(id), "path", "document", "start", "n_tokens")
