"""Token ids of documents in compact files, written and read by Spark.

Documents are sorted by id over all files. Each row of a file is a segment: the
ids of some documents in a row, packed as Simple-8b words with the first word
of each block, so that a reader can decode a whole segment or any block of it
with array operations. Segments know how many ids stand before them in their
file, and a document's place in the whole corpus follows from that.

Files are written through Spark's own writer, which keeps the output of finished
tasks only, on any storage it can reach.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerotide.llm import word_aligned
from aerotide.llm.text_arrays import slices
from aerotide.session import new_work_dir
from aerotide.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
# The ids of stretches seen before are forgotten once there are so many.
REMEMBERED = 800_000
SEGMENT_SCHEMA = ("file int, before long, size int, doc_ids array<long>, lengths array<int>, "
                  "words binary, blocks array<int>")
# Letters below this code point have one composed form, so words of them need no normalisation.
LATIN_END = "\u0250"
# Byte-level models spell a byte that doesn't print as a character from U+0100 on.
SPELLED = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


class StretchEncoder(dict):
    """Ids of the stretches of text between blanks, each encoded once and remembered; 32 bits an id.

    For tokenizers that lower-case words, drop white space, and split letters
    from marks before a byte-level model.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model

    def __missing__(self, stretch: str) -> bytes:
        word = stretch.rstrip(punctuation)
        if not word.isalpha() or max(word) >= LATIN_END or not word.lower().isalpha():
            ids = self.tokenizer.encode(stretch, add_special_tokens=False).ids if stretch else []
        elif word != stretch:
            # The marks after a word are encoded apart from it.
            found = self[stretch] = self[word] + self[stretch[len(word):]]
            return found
        else:
            spelled = word.lower().encode().decode("latin-1").translate(SPELLED)
            ids = [token.id for token in self.model.tokenize(spelled)]
        found = self[stretch] = array("I", ids).tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end: int = END_OF_DOCUMENT) -> None:
    """Write the ids of each text, and ``end`` after it, to ``path`` in ascending order of ``doc_id``.

    ``vocabulary`` is the path of a tokenizer definition. Null and empty texts
    hold the end alone. Documents without an id come first, and those that
    share one stand together in an order that depends on their texts only.
    Other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as definition:
        # As large as the vocabulary. A worker process keeps the value, and so the encoder, from task to task.
        shared = docs.sparkSession.sparkContext.broadcast({"definition": definition.read()})
    last = np.array([end], np.uint32).tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = shared.value, 0
        if "encoder" not in held:
            held["encoder"] = StretchEncoder(held["definition"])
        encoder = held["encoder"]
        for batch in batches:
            for part in slices(batch):
                found = [encoder.encode(text) + last for text in part.column("text").to_pylist()]
                ids = np.frombuffer(b"".join(found), np.uint32)
                words, blocks = word_aligned.encode(ids)
                yield pa.RecordBatch.from_pylist([{
                    "file": TaskContext.get().partitionId(), "before": before, "size": len(ids),
                    "doc_ids": part.column("doc_id").to_pylist(), "lengths": [len(f) // 4 for f in found],
                    "words": words.tobytes(), "blocks": blocks}], schema)
                before += len(ids)

    schema = pa.schema([("file", pa.int32()), ("before", pa.int64()), ("size", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int32())), ("words", pa.binary()), ("blocks", pa.list_(pa.int32()))])
    # The text's hash spreads documents that share an id, or lack one, over files.
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order, "text")
    rows.mapInArrow(work, SEGMENT_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and ids (binary, 32 bits each, lowest byte first)."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each file.
    totals = segments.groupBy("file").agg(F.sum("size").alias("total"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("file_start"))
    placed = segments.join(F.broadcast(starts), "file").select(
        (F.col("file_start") + F.col("before")).alias("start"), "size", "doc_ids", "lengths", "words", "blocks")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, size, doc_ids, lengths, words, blocks = (column[row] for column in batch.columns)
                ids = word_aligned.decode(np.frombuffer(words.as_buffer(), np.uint64), blocks.values.to_numpy(), size.as_py())
                counts = lengths.values.to_numpy().astype(np.int64)
                bounds = np.append(0, np.cumsum(counts))
                raw = pa.Array.from_buffers(pa.binary(), len(counts), [
                    None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(bounds[:-1] + start.as_py()), pa.array(counts), raw],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(work, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Writes the ids of all documents to files and returns, from those files, each document's place, length and checksum."""
    path = new_work_dir(spark, "token-files")
    write_tokens(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
