"""Weighted MinHash signatures of word-shingle multisets.

Every shingle owns Poisson processes of points over its possible multiplicities.
The multiplicities are discretised in whole steps and grouped in dyadic levels
``[1], [2, 3], [4..7], ...``: one process serves a whole level at the level's
rate, and a point counts only if its own multiplicity is one the text reaches.
Each point also picks one signature component, whose value is the time of its
earliest point. Two texts agree on a component with a probability equal to
their weighted Jaccard similarity. Points come in rising time, so a process ends
once its time exceeds every component of its text: the cost of a signature is
near the number of shingles, not shingles times components.
"""

from __future__ import annotations

import numpy as np

from filingspark.llm.words import mix, run_hashes, run_starts

_TEXT_BITS = np.uint64(12)
MAX_TEXTS = 1 << 12


def shingle_counts(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text as ``(text, shingle hash, multiplicity)``, sorted by text and hash.

    A text of fewer than ``length`` words, but not none, is one shingle. At most
    ``MAX_TEXTS`` texts; hashes keep 52 bits.
    """
    first, owner = run_starts(bounds, length)
    hashes = run_hashes(words, length)[first]
    sizes = np.diff(bounds)
    for size in range(1, length):
        short = np.flatnonzero(sizes == size)
        if len(short):
            hashes = np.concatenate((hashes, run_hashes(words, size)[bounds[short]]))
            owner = np.concatenate((owner, short))
    keys = (owner.astype(np.uint64) << (np.uint64(64) - _TEXT_BITS)) | (hashes >> _TEXT_BITS)
    keys.sort()
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(keys)))
    keys = keys[at]
    return (keys >> (np.uint64(64) - _TEXT_BITS)).astype(np.int64), keys << _TEXT_BITS, counts


def signatures(text: np.ndarray, shingles: np.ndarray, counts: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Signatures of ``texts`` multisets, shape ``(texts, size)``; a text without shingles keeps infinities."""
    levels = np.frexp(counts)[1]
    unit = np.repeat(np.arange(len(counts)), levels)
    level = np.arange(len(unit)) - np.repeat(np.cumsum(levels) - levels, levels)
    text, reach = text[unit], counts[unit]
    state = mix(shingles[unit] + (level + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    width = np.left_shift(1, level)
    time = np.zeros(len(unit))
    out = np.full(texts * size, np.inf)
    while len(text):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
        pick = mix(state)
        step = width + ((pick >> np.uint64(32)) * width.astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        component = ((pick & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        counted = step <= reach
        np.minimum.at(out, (text * size + component)[counted], time[counted])
        # Only texts that still have points to come need their latest component.
        live = np.unique(text) if len(text) < texts else np.arange(texts)
        latest = np.zeros(texts)
        latest[live] = out.reshape(texts, size)[live].max(axis=1)
        more = time < latest[text]
        text, reach, state, width, time = text[more], reach[more], state[more], width[more], time[more]
    return out.reshape(texts, size)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` components, shape ``(texts, bands)``; the band's number is part of it."""
    # Single precision hides last-bit differences of the logarithm between processors.
    values = signature.astype(np.float32).view(np.uint32).astype(np.uint64)
    bands = values.shape[1] // rows
    grouped = values[:, :bands * rows].reshape(len(values), bands, rows)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(values), 1))
    for i in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, i])
    return keys
