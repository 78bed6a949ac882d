"""Word shingle bags (multisets) and BagMinHash signatures, computed on executors for near-duplicate detection.

Based on Ertl, "BagMinHash - minwise hashing algorithm for weighted sets" (KDD 2018). A shingle's weight is its
frequency in the text. Each unit of weight has a Poisson process whose points are assigned to random signature
components, and each component keeps its earliest point. The probability that two signatures match in a component
is then exactly the weighted Jaccard similarity of their bags.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Use integer ticks so that a point's arrival time does not depend on how the steps are batched.
_TICKS = 2.0**44
_MAX_TICK = np.iinfo(np.int64).max
_POINTS_PER_STEP = 8192


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def shingle_bag(text: str | None, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes of all lowercased ``width``-word shingles, and their counts.

    A text with fewer than ``width`` words, including an empty text, produces a single shingle.
    """
    words = (text or "").lower().encode().split()
    words += [b""] * (width - len(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = len(words) - width + 1
    shingles = hashes[:num_shingles]
    for offset in range(1, width):
        shingles = shingles * _GAMMA + hashes[offset : offset + num_shingles]
    return np.unique(shingles, return_counts=True)


def weighted_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the weighted Jaccard similarity of two bags: intersection size divided by union size."""
    (left_shingles, left_counts), (right_shingles, right_counts) = left, right
    indices = np.searchsorted(right_shingles, left_shingles) % len(right_shingles)
    overlap = np.minimum(left_counts, right_counts[indices])[
        right_shingles[indices] == left_shingles
    ].sum()
    return overlap / (left_counts.sum() + right_counts.sum() - overlap)


def parity_bitmap(bag: tuple[np.ndarray, np.ndarray], num_words: int) -> np.ndarray:
    """Build a bitmap of ``num_words`` 64-bit words in which each shingle occurrence flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their bags' symmetric difference.
    Based on Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with bitwise
    operations" (Information Systems, 2020).
    """
    shingles, counts = bag
    occurrences = np.arange(counts.sum()) - np.repeat(
        np.cumsum(counts) - counts, counts
    )
    bits = mix64(np.repeat(shingles, counts) + occurrences.view(np.uint64)) % (
        64 * num_words
    )
    return np.packbits(
        np.bincount(bits.view(np.int64), minlength=64 * num_words) & 1
    ).view(np.int64)


def _build_poisson_processes(
    shingles: np.ndarray, weights: np.ndarray, bag_ids: np.ndarray
) -> list[np.ndarray]:
    """Split each shingle's weight levels into the nodes (0, 1], (1, 2], (2, 4] and so on, up to its weight.

    Each node is one Poisson process whose rate is its number of levels, so the cost is logarithmic in the weight.
    Returns the seed, bag id, rate and number of levels within the weight for each node.
    """
    nodes, low, high = [], 0, 1
    while len(shingles):
        rates = np.full(len(shingles), high - low)
        nodes.append(
            (
                mix64(shingles + np.uint64(high)),
                bag_ids,
                rates,
                np.minimum(weights, high) - low,
            )
        )
        has_more_levels = weights > high
        shingles = shingles[has_more_levels]
        weights = weights[has_more_levels]
        bag_ids = bag_ids[has_more_levels]
        low, high = high, 2 * high
    return [np.concatenate(column) for column in zip(*nodes)]


def signatures(
    bags: Sequence[tuple[np.ndarray, np.ndarray]], num_components: int
) -> np.ndarray:
    """Compute one signature row of length ``num_components`` per bag, independent of the other bags.

    All processes advance together, and each stops once it passes the largest component of its bag's signature.
    A bag therefore costs about ``n + m * ln(m)`` points for ``n`` shingles and ``m`` components, not ``n * m``.
    """
    shingles, weights = (np.concatenate(column) for column in zip(*bags))
    bag_ids = np.repeat(np.arange(len(bags)), [len(counts) for _, counts in bags])
    states, bag_ids, rates, levels = _build_poisson_processes(
        shingles, weights, bag_ids
    )
    current_times = np.zeros(len(states), np.int64)
    min_times = np.full((len(bags), num_components), _MAX_TICK)
    while len(states):
        steps = np.arange(
            1, min(_POINTS_PER_STEP // len(states), num_components) + 2, dtype=np.uint64
        )
        next_states = states + steps[:, None] * _GAMMA
        points = mix64(next_states)
        interarrival_times = np.log(((points >> 11) + 0.5) / 2.0**53) * (
            -_TICKS / rates
        )
        times = current_times + np.cumsum(interarrival_times.astype(np.int64), axis=0)

        # Assign each point to a uniformly random level of its node, and accept it if that level is within the weight.
        random_bits = (mix64(points) >> 1).view(np.int64)
        is_accepted = (random_bits & rates - 1) < levels
        flat_indices = bag_ids * num_components + (
            (random_bits >> 32) * num_components >> 31
        )
        np.minimum.at(
            min_times.ravel(),
            flat_indices.ravel(),
            np.where(is_accepted, times, _MAX_TICK).ravel(),
        )

        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_ids])
        states = next_states[-1][active]
        current_times = times[-1][active]
        bag_ids = bag_ids[active]
        rates = rates[active]
        levels = levels[active]
    return min_times


def band_keys(signature_matrix: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` LSH bands and hash each band, with its index, to an integer key."""
    bands = signature_matrix.view(np.uint64).reshape(
        len(signature_matrix), num_bands, -1
    )
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
