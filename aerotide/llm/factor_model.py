"""Quality scores from a factorisation machine over hashed words and structure.

Every feature has a weight and a short vector; two features that occur
together add the product of their vectors, so word pairs and pairs of a word
and a layout trait count without a weight for each pair. The sum over all
pairs equals half the square of the summed vectors less the summed squares,
which makes scoring linear in the length of a text.

Features are the text's words, hashed, and its structure in steps: length,
shares of symbols, digits, capitals and marks, word length, line length and
how often words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.llm.text_arrays import Words, slices, text_of_each
from aerotide.sources.tables import read_table

WORD_FEATURES = 1 << 15
STEPS = 32
TRAITS = 9
FEATURES = WORD_FEATURES + TRAITS * STEPS
FACTORS = 6
# Labelled rows to fit on, at most; the model is small and needs no more.
TRAINING_ROWS = 2000
ROUNDS = 40
RATE = 0.05
# Words of a text share this much of the weight that one trait has.
WORD_MASS = 1.0


class Model(NamedTuple):
    """Bias, and for each feature its weight followed by its vector."""

    bias: float
    table: np.ndarray


class Features(NamedTuple):
    """The features of a slice of texts, text by text: first feature of each text, numbers and values."""

    first: np.ndarray
    number: np.ndarray
    value: np.ndarray


def _steps(values: np.ndarray) -> np.ndarray:
    return np.clip(values, 0, STEPS - 1).astype(np.int64)


def features(column: pa.Array) -> Features:
    """Hashed words, each weighing its share of the text, and one step of each trait."""
    words = Words(column, fold_case=True)
    data, texts = words.data, len(column)
    count = np.diff(words.bounds)
    owner = text_of_each(words.bounds)

    def per_text(marks: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(marks, dtype=np.int64))
        return np.diff(sums[words.text_bounds])

    length = np.diff(words.text_bounds)
    word_bytes = np.bincount(owner, weights=words.stops - words.starts, minlength=texts)
    base, some = np.maximum(word_bytes, 1), np.maximum(count, 1)
    slot = (words.hashes >> np.uint64(40)).astype(np.int64) % WORD_FEATURES
    different = np.bincount(np.unique(owner * WORD_FEATURES + slot) // WORD_FEATURES, minlength=texts)

    def any_of(chars: bytes) -> np.ndarray:
        return per_text(np.isin(np.arange(256), list(chars))[data])

    traits = np.stack([
        _steps(2 * np.log2(1 + count)), _steps(np.log2(1 + length / some) * 6), _steps(100 * any_of(b"#*$%&|<>") / base),
        _steps(60 * per_text((data - np.uint8(65)) < 26) / base), _steps(100 * any_of(b"!?") / base),
        _steps(60 * per_text((data - np.uint8(48)) < 10) / base), _steps(100 * any_of(b".,;:") / base),
        _steps(STEPS * different / some), _steps(3 * np.log2(1 + count / (1 + per_text(data == 10)))),
    ], axis=1) + WORD_FEATURES + STEPS * np.arange(TRAITS)
    # Each text's words, then its traits.
    first = words.bounds[:-1] + TRAITS * np.arange(texts)
    number = np.empty(len(slot) + texts * TRAITS, np.int64)
    value = np.ones(len(number), np.float32)
    at = np.arange(len(slot)) + TRAITS * owner
    number[at], value[at] = slot, (WORD_MASS / some[owner])
    number[((first + count)[:, None] + np.arange(TRAITS)).ravel()] = traits.ravel()
    return Features(first, number, value)


def raw_scores(model: Model, some: Features) -> tuple[np.ndarray, np.ndarray]:
    """The machine's output for each text, and the summed vectors behind it."""
    if not len(some.first):
        return np.zeros(0), np.zeros((0, FACTORS))
    terms = model.table[some.number] * some.value[:, None]
    sums = np.add.reduceat(terms, some.first, axis=0)
    squares = np.add.reduceat(np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), some.first)
    return model.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares), sums[:, 1:]


def chances(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(texts: pa.Array, labels: np.ndarray) -> Model:
    """Fit by gradient descent with a step size for each parameter; both labels weigh the same."""
    rng = np.random.default_rng(7)
    table = np.zeros((FEATURES, 1 + FACTORS), np.float32)
    table[:, 1:] = rng.normal(0, 0.05, (FEATURES, FACTORS))
    good = labels == 1
    if not len(labels) or good.all() or not good.any():
        return Model(float(2 * good.mean() - 1) if len(labels) else 0.0, np.zeros_like(table))
    some = features(texts)
    owner = np.repeat(np.arange(len(labels)), np.diff(np.append(some.first, len(some.number))))
    order = np.argsort(some.number, kind="stable")
    present, begin = np.unique(some.number[order], return_index=True)
    weight = np.where(good, 0.5 / good.sum(), 0.5 / (~good).sum())
    bias, bias_seen, seen = 0.0, 1e-8, np.full((len(present), 1 + FACTORS), 1e-8)
    for _ in range(ROUNDS):
        raw, sums = raw_scores(Model(bias, table), some)
        push = (chances(raw) - good) * weight
        x = some.value[:, None]
        slopes = np.empty((len(owner), 1 + FACTORS), np.float32)
        slopes[:, :1] = x
        slopes[:, 1:] = x * (sums[owner] - x * table[some.number, 1:])
        slope = np.add.reduceat((slopes * push[owner, None])[order], begin, axis=0) + 1e-5 * table[present]
        seen += slope ** 2
        table[present] -= RATE * slope / np.sqrt(seen)
        bias_seen += push.sum() ** 2
        bias -= RATE * push.sum() / np.sqrt(bias_seen)
    return Model(bias, table)


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on up to ``rows`` rows of ``doc_id``, ``text`` and ``quality``, chosen by a hash of the id.

    One task fits; the driver receives the model alone.
    """
    schema = "bias double, weights binary"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in batches if b.num_rows]
        table = pa.Table.from_batches(got).combine_chunks() if got else None
        model = fit(table["text"].chunk(0), table["quality"].to_numpy()) if table else fit(pa.array([], pa.string()), np.zeros(0))
        yield pa.RecordBatch.from_pydict({"bias": [float(model.bias)], "weights": [model.table.tobytes()]})

    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows).select("text", F.col("quality").cast("int").alias("quality"))
    found = chosen.coalesce(1).mapInArrow(work, schema).first()
    return Model(found.bias, np.frombuffer(found.weights, np.float32).reshape(FEATURES, 1 + FACTORS))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of each text.

    Only the text counts. Null and empty texts get the score of a text without
    words. Rows may repeat or share an id.
    """
    # Of fixed size, and a plain tuple, since executors need not have the model's class.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                raw, _ = raw_scores(Model(*shared.value), features(piece.column("text")))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(chances(raw).astype(float))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, score double")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of all documents from a model that never saw a third of the labels."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    third = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3
    # The ids of the training rows are chosen before the texts are read.
    known = labels.where((third != 1) & F.col("quality").isin(0, 1)).select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    model = train(docs.select("doc_id", "text").join(chosen, "doc_id"))
    scores = score_documents(docs, model)
    return scores.select("doc_id", (third == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
