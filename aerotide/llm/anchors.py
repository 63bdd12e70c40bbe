"""Winnowed anchors: content-chosen places that equal windows share.

In each window of a text the shorter seed with the smallest hash is its
anchor. The choice depends on the window's content alone, so equal windows
have equal anchors at equal offsets. Consecutive windows mostly share an
anchor; such a run of windows covers one stretch of text, and comparing a few
runs replaces comparing every window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from aerotide.llm.text_arrays import RollingHash, sliding_argmin, text_of_each


class Runs(NamedTuple):
    """Runs of windows with one anchor: text number, first window, number of windows, hashes."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    seed: np.ndarray
    stretch: np.ndarray


def anchored_runs(symbols: np.ndarray, bounds: np.ndarray, window: int, seed: int) -> Runs:
    """The runs of all windows of ``window`` symbols that lie within one text.

    ``seed`` is the hash of the anchor, ``stretch`` that of all symbols the
    run's windows cover. Starts count from the start of the text.
    """
    rolling = RollingHash(symbols)
    seeds = rolling.windows(seed)
    anchor = sliding_argmin(seeds, window - seed + 1)
    text = text_of_each(bounds)
    places = np.flatnonzero(text[:len(anchor)] == text[window - 1:window - 1 + len(anchor)])
    anchor = anchor[places]
    fresh = np.ones(len(places), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (places[1:] != places[:-1] + 1)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(places))[:len(first)] - 1
    start = places[first]
    return Runs(text[start], start - bounds[text[start]], last - first + 1,
                seeds[anchor[first]], rolling.of(start, places[last] + window))
