"""Shingle sets and their pigeonhole signatures, computed for many texts at once inside a task."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linguapath.llm import buffers

# The largest set size of each band.
BAND_TOPS = np.ceil(8 * 1.5 ** np.arange(56)).astype(np.int64)
SPARE_SEGMENTS = 1.2
MATRIX_COLUMNS = 4096


class Sets(NamedTuple):
    """Sets of 64-bit shingle hashes, each sorted, laid end to end."""

    tokens: np.ndarray
    sizes: np.ndarray

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Two halves of a 128-bit hash of each set."""
        halves = (self.tokens, buffers.scramble(self.tokens))
        return tuple(
            buffers.run_sums(half, self.sizes).view(np.int64) for half in halves
        )


class Placements(NamedTuple):
    """Each time a set takes part in a band, with the most tokens by which a partner can differ."""

    set: np.ndarray
    band: np.ndarray
    budget: np.ndarray
    n_segments: np.ndarray


class Signatures(NamedTuple):
    """Hashes of the subset that a placed set has in a segment, and the size of that subset."""

    placement: np.ndarray
    segment: np.ndarray
    size: np.ndarray
    signature: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> Sets:
    """The distinct runs of ``width`` words; fewer words make one shingle, and none make none."""
    words = buffers.split_words(texts)
    counts = words.counts()
    # Zeros after each text complete the one shingle of a text that has too few words.
    padded = np.zeros(len(words.starts) + (width - 1) * len(counts), np.uint64)
    padded[np.arange(len(words.starts)) + (width - 1) * buffers.owners(counts)] = (
        words.hashes()
    )
    rolled = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolled = rolled * buffers.GOLDEN + padded[shift : shift + len(rolled)]

    sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
    starts = buffers.offsets_of(counts + width - 1)[:-1]
    tokens = buffers.scramble(rolled[np.repeat(starts, sizes) + buffers.places(sizes)])
    offsets = buffers.offsets_of(sizes)
    for start, stop in pairwise(offsets.tolist()):
        tokens[start:stop].sort()
    fresh = np.ones(len(tokens) + 1, bool)
    fresh[1:-1] = tokens[1:] != tokens[:-1]
    fresh[offsets] = True
    return Sets(
        tokens[fresh[:-1]], buffers.run_sums(fresh[:-1].astype(np.int64), sizes)
    )


def place_in_bands(sizes: np.ndarray, threshold: Fraction) -> Placements:
    """Place each set that is not empty in its own band and in those of its larger partners.

    Two sets of Jaccard similarity t or more differ by at most (1 - t) / (1 + t) of their summed
    sizes. A band has somewhat more segments than that for its largest sets.
    """
    part = threshold.numerator
    whole = threshold.denominator
    largest_partner = sizes * whole // part
    own = BAND_TOPS.searchsorted(sizes)
    n_bands = (BAND_TOPS.searchsorted(largest_partner) - own + 1) * (sizes > 0)
    placed = buffers.owners(n_bands)
    band = own[placed] + buffers.places(n_bands)
    together = sizes[placed] + np.minimum(largest_partner[placed], BAND_TOPS[band])
    widest = 2 * BAND_TOPS[band] * (whole - part) // (whole + part)
    n_segments = np.ceil(SPARE_SEGMENTS * (widest + 1)).astype(np.int64)
    return Placements(
        placed, band, together * (whole - part) // (whole + part), n_segments
    )


def segment_signatures(
    sets: Sets, placed: Placements, one_deleted: bool = False
) -> Signatures:
    """A signature for each segment, or with ``one_deleted`` for each segment less each token."""
    sizes = sets.sizes[placed.set]
    starts = buffers.offsets_of(sets.sizes)[placed.set]
    tokens = sets.tokens[np.repeat(starts, sizes) + buffers.places(sizes)]
    within = (tokens >> np.uint64(33)).view(np.int64) * np.repeat(
        placed.n_segments, sizes
    ) >> 31
    cell = within + np.repeat(buffers.offsets_of(placed.n_segments)[:-1], sizes)

    placement = buffers.owners(placed.n_segments)
    segment = buffers.places(placed.n_segments)
    counts = np.bincount(cell, minlength=len(segment))
    name = buffers.scramble(
        ((segment + 1) << 8 | placed.band[placement]).view(np.uint64)
    )
    sums = buffers.run_sums(tokens, counts) + name
    if not one_deleted:
        return Signatures(placement, segment, counts, sums.view(np.int64))
    less_one = (sums[cell] - tokens).view(np.int64)
    return Signatures(placement[cell], segment[cell], counts[cell] - 1, less_one)


def similar(left: Sets, right: Sets, threshold: Fraction) -> np.ndarray:
    """Whether each left set has at least this Jaccard similarity with each right set."""
    shared = np.intersect1d(
        *(_distinct(side.tokens) for side in (left, right)), assume_unique=True
    )
    overlaps = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, len(shared), MATRIX_COLUMNS):
        columns = shared[start : start + MATRIX_COLUMNS]
        overlaps += (_incidence(left, columns) @ _incidence(right, columns).T).astype(
            np.int64
        )
    unions = left.sizes[:, None] + right.sizes - overlaps
    return overlaps * threshold.denominator >= unions * threshold.numerator


def _distinct(tokens: np.ndarray) -> np.ndarray:
    ordered = np.sort(tokens)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def _incidence(sets: Sets, columns: np.ndarray) -> np.ndarray:
    inside = np.flatnonzero((sets.tokens >= columns[0]) & (sets.tokens <= columns[-1]))
    position = columns.searchsorted(sets.tokens[inside])
    held = columns[position] == sets.tokens[inside]
    matrix = np.zeros((len(sets.sizes), len(columns)), np.float32)
    matrix[buffers.owners(sets.sizes)[inside[held]], position[held]] = 1
    return matrix
