"""Fuzzy keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4096 codewords. Flipping one bit of the
word decodes to at most five other codewords, called its *nearby* codewords. Two words at distance 2 are both one
flip from a common word, so they share a nearby codeword. A word's nearest and nearby codewords also include the
nearest codeword of any word at distance 1.

A fingerprint is split into three segments. A key concatenates the codeword indices of several segments, one of
which may use a nearby codeword. Fingerprints that differ by at most 2 bits in those segments therefore share a key.
"""

from itertools import combinations

import numpy as np

# Code length, number of check bits, and generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_LENGTH = 23
_CHECK_BITS = 11
_GENERATOR = 0b110001110101
_INDEX_BITS = _LENGTH - _CHECK_BITS
_NUM_NEARBY_CODEWORDS = 6
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

MAX_DISTANCE = 4


def bit_flip_masks(num_bits: int, max_flips: int) -> np.ndarray:
    """Return all masks with up to ``max_flips`` of the lowest ``num_bits`` bits set, ordered by Hamming weight."""
    position_sets = (
        positions
        for weight in range(max_flips + 1)
        for positions in combinations(range(num_bits), weight)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in position_sets], np.uint64
    ).view(np.int64)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks for its nearest and nearby codewords, padding with the nearest."""
    masks = bit_flip_masks(_LENGTH, 4)
    syndromes = _compute_syndromes(masks)
    return np.array(
        [
            np.resize(masks[syndromes == syndrome], _NUM_NEARBY_CODEWORDS)
            for syndrome in range(1 << _CHECK_BITS)
        ]
    )


_CORRECTION_TABLE = _build_correction_table()


def nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return a row of six codeword indices for each 23-bit word, nearest first."""
    return (
        words[:, None] ^ _CORRECTION_TABLE[_compute_syndromes(words)]
    ) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a row of keys per fingerprint, such that any two within ``max_distance`` bits share a key.

    By the pigeonhole principle, 3 or 4 bit errors leave at most 2 in some pair of segments, so each pair gets
    24-bit keys. For up to 2 errors, all three segments are combined into 16 keys of 36 bits.
    """
    segment_indices = [
        nearby_codeword_indices(fingerprints >> offset & (1 << width) - 1)
        << _INDEX_BITS * segment
        for segment, (offset, width) in enumerate(_SEGMENTS)
    ]
    keys = []
    for table_id, segments in enumerate(
        combinations(segment_indices, 3 if max_distance <= 2 else 2)
    ):
        base_key = sum(indices[:, :1] for indices in segments) + (
            table_id << _INDEX_BITS * len(_SEGMENTS)
        )
        keys += [
            base_key,
            *(base_key - indices[:, :1] + indices[:, 1:] for indices in segments),
        ]
    return np.hstack(keys)
