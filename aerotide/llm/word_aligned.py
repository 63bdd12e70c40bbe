"""Simple-8b: whole numbers packed into 64-bit words, coded and decoded by array operations.

The top four bits of a word select how many numbers share its other 60 bits.
Numbers come in blocks of fixed count that begin with a word of their own, so
any block can be decoded alone. A number of more than 60 bits has its top bits
in an escape word before it.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
PER_WORD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0])  # by selector; an escape word holds none
BITS = np.array([60 // c for c in PER_WORD[:-1]] + [60])
ESCAPE = len(PER_WORD) - 1
LOW = np.uint64((1 << 60) - 1)


def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words (unsigned, 64 bits) of ``numbers``, and the first word of each block of BLOCK numbers."""
    numbers = numbers.astype(np.uint64)
    size = len(numbers)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    low = numbers & LOW
    need = np.searchsorted((np.uint64(1) << BITS[:-1].astype(np.uint64)) - np.uint64(1), low)
    need[numbers > LOW] = ESCAPE - 1
    # At each place, the selector for the most numbers that all fit; blocks end words early.
    rows = -(-size // BLOCK)
    table = np.zeros((rows, 1 + BLOCK + PER_WORD[0]), np.int8)
    table[:, 1:BLOCK + 1] = np.pad(need, (0, rows * BLOCK - size)).reshape(rows, BLOCK)
    selector = np.full((rows, BLOCK), ESCAPE - 1, np.int8)
    for choice in range(ESCAPE - 2, int(need.min()) - 1, -1):
        large = np.cumsum(table > choice, axis=1, dtype=np.int16)
        selector[large[:, PER_WORD[choice]:PER_WORD[choice] + BLOCK] == large[:, :BLOCK]] = choice
    selector, place = selector.ravel(), np.arange(size)
    # All blocks step from word to word together.
    begins = np.zeros(size, bool)
    at = np.arange(0, size, BLOCK)
    while len(at):
        begins[at] = True
        following = at + PER_WORD[selector[at]]
        at = following[(following < size) & (following // BLOCK == at // BLOCK)]
    first = np.flatnonzero(begins)
    chosen = selector[first]
    lengths = np.diff(np.append(first, size))
    shift = (place - np.repeat(first, lengths)) * np.repeat(BITS[chosen], lengths)
    words = np.bitwise_or.reduceat(low << shift.astype(np.uint64), first) | (chosen.astype(np.uint64) << np.uint64(60))
    blocks = np.searchsorted(first, np.arange(0, size, BLOCK))
    large = np.flatnonzero(numbers[first] > LOW)
    if len(large):
        words = np.insert(words, large, (np.uint64(ESCAPE) << np.uint64(60)) | (numbers[first[large]] >> np.uint64(60)))
        blocks = blocks + np.searchsorted(large, blocks)
    return words, blocks.astype(np.int32)


def decode(words: np.ndarray, blocks: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` numbers behind ``words``; one block's words, with blocks [0], decode alone."""
    if not size:
        return np.zeros(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    held = PER_WORD[selector]
    # The last word of a block may have room to spare.
    expected = np.full(len(blocks), BLOCK)
    expected[-1] = size - BLOCK * (len(blocks) - 1)
    held[np.append(blocks[1:], len(words)) - 1] -= np.add.reduceat(held, blocks) - expected
    first = np.cumsum(held) - held
    bits = np.repeat(BITS[selector], held).astype(np.uint64)
    slot = (np.arange(size) - np.repeat(first, held)).astype(np.uint64)
    numbers = (np.repeat(words & LOW, held) >> (slot * bits)) & ((np.uint64(1) << bits) - np.uint64(1))
    escapes = np.flatnonzero(selector == ESCAPE)
    numbers[first[escapes]] |= words[escapes] << np.uint64(60)
    return numbers
