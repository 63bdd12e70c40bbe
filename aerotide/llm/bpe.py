"""Byte-level BPE encoding and decoding of documents.

Encoding a piece of text starts from the longest vocabulary token at each
place and steps back to shorter ones where two neighbours could not have come
out of the merges. A sequence in which every two neighbours are compatible is
exactly what the merges produce, so only pairs need checking, and their
answers are remembered.

The vocabulary is a rank file: a base64 token and its rank on each line.
"""

from __future__ import annotations

import base64
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.llm.text_arrays import slices
from aerotide.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
# Encoded pieces and pairs are forgotten once there are so many.
REMEMBERED = 400_000
DECODED_TOKENS = 1 << 18

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
          r"|[{space}]+(?![^{space}])|[{space}]+")


def _ranges(kind: str) -> str:
    """A character class of all code points up to U+FFFF in categories that begin with ``kind``."""
    inside = [unicodedata.category(chr(c)).startswith(kind) for c in range(0x10000)] + [False]
    edges = [c for c in range(0x10001) if inside[c] != (c > 0 and inside[c - 1])]
    return "".join(f"\\u{a:04x}-\\u{b - 1:04x}" for a, b in zip(edges[::2], edges[1::2]))


def piece_splitters() -> tuple[re.Pattern, regex.Pattern]:
    """The split pattern for texts up to U+FFFF, where it is faster, and for any text."""
    return (re.compile(PIECES.format(letter=_ranges("L"), number=_ranges("N"), space=SPACE)),
            regex.compile(PIECES.format(letter=r"\p{L}", number=r"\p{N}", space=SPACE)))


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Remembered(dict):
    """A dictionary that computes what it lacks."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


class PairEncoder:
    """Encodes pieces of text; strings stand for bytes, one Latin-1 character each."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.token = {rank: token for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.shorter = _Remembered(self._shorter)
        self.halves = _Remembered(self._halves)
        self.fits = _Remembered(self._fits)
        self.pieces = _Remembered(self._piece)

    def _shorter(self, rank: int) -> int | None:
        """The longest token that begins this one."""
        token = self.token[rank]
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _halves(self, rank: int) -> tuple[int, int]:
        """The two tokens whose merge gives this one."""
        parts = list(self.token[rank])
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether merging the bytes of two neighbours gives back these two tokens.

        It does unless the parts at their border would have merged first. The
        merges are undone from the last one on, to see which parts met there.
        """
        (left, right), limit = pair, 1 << 40
        while True:
            if self.ranks.get(self.token[left] + self.token[right], limit) < limit:
                return False
            if len(self.token[left]) > 1 and (left > right or len(self.token[right]) == 1):
                limit, left = left, self.halves[left][1]
            elif len(self.token[right]) > 1:
                limit, right = right + 1, self.halves[right][0]  # of equal merges the left one comes first
            else:
                return True

    def _piece(self, piece: str) -> list[int]:
        return self.encode(piece.encode().decode("latin-1"))

    def encode(self, piece: str) -> list[int]:
        """The tokens of one piece."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        longest = [0] * (len(piece) + 1)
        for last, rank in self.automaton.iter(piece):
            longest[last - len(self.token[rank]) + 1] = rank  # ends only grow, so the longest stays
        tokens: list[int] = []
        dead = set()  # places that no encoding passes through
        place, candidate = 0, longest[0]
        while place < len(piece):
            while candidate is not None:
                after = place + len(self.token[candidate])
                if after not in dead and (not tokens or self.fits[tokens[-1], candidate]):
                    break
                candidate = self.shorter[candidate]
            if candidate is None:
                dead.add(place)
                last = tokens.pop()
                place -= len(self.token[last])
                candidate = self.shorter[last]
            else:
                tokens.append(candidate)
                place = after
                candidate = longest[place]
        return tokens

    def encode_pieces(self, pieces: Iterable[str]) -> list[int]:
        for kept in (self.pieces, self.fits):
            if len(kept) > REMEMBERED:
                kept.clear()
        return list(chain.from_iterable(map(self.pieces.__getitem__, pieces)))


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and tokens (array of ids) of each text; ``vocabulary`` is the path of a rank file.

    Special tokens are ordinary text. Null and empty texts have no tokens.
    Rows may repeat or share an id; other columns are ignored.
    """
    # As large as the vocabulary. A worker process keeps the value, and so what the encoder remembers, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": read_ranks(vocabulary)})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        if "encoder" not in held:
            held["encoder"], held["splitters"] = PairEncoder(held["ranks"]), piece_splitters()
        encoder, (quick, general) = held["encoder"], held["splitters"]
        beyond = re.compile("[\U00010000-\U0010ffff]")
        for batch in batches:
            for part in slices(batch):
                found = [np.array(encoder.encode_pieces((general if beyond.search(text) else quick).findall(text)), np.int32)
                         for text in part.column("text").fill_null("").to_pylist()]
                bounds = np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, tokens array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, tokens and decoded, the bytes that the tokens stand for; null tokens decode to nothing."""
    ranks = read_ranks(vocabulary)
    table = [b""] * (max(ranks.values()) + 1)
    for raw, rank in ranks.items():
        table[rank] = raw
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value
        for batch in batches:
            tokens = batch.column("tokens")
            # Documents are taken up together until they hold so many tokens.
            held = np.cumsum(tokens.value_lengths().fill_null(0).to_numpy()) // DECODED_TOKENS
            for start, stop in pairwise([0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), batch.num_rows]):
                some = batch.slice(start, stop - start)
                decoded = [b"".join(map(token.__getitem__, ids or ())) for ids in some.column("tokens").to_pylist()]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(decoded, pa.binary())], ["doc_id", "tokens", "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(work, "doc_id long, tokens array<int>, decoded binary")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count, digest of the tokens and digest of the decoded bytes for every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    decoded = decode_documents(encode_documents(read_table(spark, base, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("tokens", " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
