"""Anchor points for Hamming-distance joins on 64-bit fingerprints (Afrati et al. 2014).

The anchors are the direct sum of three binary Golay codes, over a fingerprint padded to 69 bits.
The Golay code is perfect: each 23-bit block lies within the covering radius, 3, of exactly one
codeword. These three codewords form the fingerprint's nearest anchor, one of 2 ** 36.

If two fingerprints differ in ``d`` bits, then by the triangle inequality each is within the
covering radius of the other's nearest anchor in every block, plus at most ``d`` extra bits in
total. Replicating a fingerprint to every anchor within radius plus threshold therefore co-locates
it with each of its neighbors at that neighbor's nearest anchor. At a threshold of 2 this takes
about 120 anchors, compared with 2,081 fingerprints in the Hamming ball.
"""

import numpy as np

from starcast.llm.batches import expand_ranges

COVERING_RADIUS = 3

_BLOCKS, _BLOCK_BITS, _CHECK_BITS = 3, 23, 11
# The generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0xC75


class GolayCover:
    """Finds the anchors within the covering radius plus ``threshold``.

    XORing a word with any error pattern that has the same syndrome yields a codeword. Patterns
    within the weight limit are indexed by syndrome, then by their weight in excess of the radius.
    """

    def __init__(self, threshold: int):
        self.threshold = threshold
        error_patterns = np.zeros(1, np.int64)
        for bit in range(_BLOCK_BITS):
            extendable = error_patterns[
                np.bitwise_count(error_patterns) < COVERING_RADIUS + threshold
            ]
            error_patterns = np.r_[error_patterns, extendable | (1 << bit)]
        excess = np.maximum(
            np.bitwise_count(error_patterns).astype(np.int64) - COVERING_RADIUS, 0
        )
        keys = compute_syndromes(error_patterns) * (threshold + 1) + excess
        order = np.argsort(keys, kind="stable")
        self._flips = error_patterns[order]
        self._excess = excess[order].astype(np.int8)
        self._starts = np.searchsorted(
            keys[order], np.arange((threshold + 1 << _CHECK_BITS) + 1)
        )

    def anchors(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of fingerprint indexes and their anchors.

        At threshold 0, each fingerprint gets only its nearest anchor.
        """
        row_idx = np.arange(len(fingerprints))
        anchors = np.zeros(len(fingerprints), np.int64)
        bit_budget = np.full(len(fingerprints), self.threshold, np.int8)
        for block in range(_BLOCKS):
            shifted = fingerprints.view(np.uint64) >> np.uint64(block * _BLOCK_BITS)
            words = shifted.view(np.int64) & ((1 << _BLOCK_BITS) - 1)
            keys = (compute_syndromes(words) * (self.threshold + 1))[row_idx]
            starts = self._starts[keys]
            parent_idx, pattern_idx = expand_ranges(
                starts, self._starts[keys + bit_budget + 1] - starts
            )
            row_idx = row_idx[parent_idx]
            bit_budget = bit_budget[parent_idx] - self._excess[pattern_idx]
            message_bits = (words[row_idx] ^ self._flips[pattern_idx]) >> _CHECK_BITS
            anchors = (
                anchors[parent_idx] << (_BLOCK_BITS - _CHECK_BITS)
            ) | message_bits
        return row_idx, anchors


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial; codewords have syndrome 0."""
    for bit in reversed(range(_CHECK_BITS, _BLOCK_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words
