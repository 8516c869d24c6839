"""Word shingles and their SuperMinHash signatures (Ertl 2017, arXiv:1706.05698)."""

from collections.abc import Sequence

import numpy as np
import xxhash

# The increment and multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB
_UNSET = np.iinfo(np.uint64).max


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of all ``width``-word shingles. A shorter text yields one shingle.

    The text is split on ASCII whitespace, and only A-Z are lowercased.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    shingles = word_hashes[:num_shingles].copy()
    for offset in range(1, width):
        shingles *= np.uint64(_GAMMA)
        shingles += word_hashes[offset : offset + num_shingles]
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def compute_signatures(sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute a signature of ``num_slots`` values for each set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.

    Each element generates its own permutation of the slots and a candidate value j + r, with r in [0, 1), for the
    slot of rank j; each slot keeps the minimum. As an element has only one slot of each rank, slots are negatively
    correlated, which lowers the variance. Each Fisher-Yates step is vectorised across all sets, and a set stops
    early once all its slots are filled, since later ranks cannot produce a smaller value.
    """
    signatures = np.full((len(sets), num_slots), _UNSET)
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    for rank in range(num_slots):
        random_bits = _mix(elements + np.uint64((rank + 1) * _GAMMA % 2**64))
        swap_indices = rank + (
            (random_bits & np.uint64(0xFFFFFFFF)).view(np.int64) * (num_slots - rank)
            >> 32
        )
        if rank == 0:
            slots = swap_indices
        else:
            if rank == 1:
                # Large sets are complete after the first rank, so permutations are only stored for small ones.
                column_indices = np.arange(len(elements))
                identity = np.arange(num_slots, dtype=np.min_scalar_type(num_slots))
                permutations = np.repeat(identity[:, None], len(column_indices), axis=1)
                permutations[slots, column_indices] = 0
            flat_indices = swap_indices * permutations.shape[1] + column_indices
            slots = permutations.take(flat_indices)
            permutations.put(flat_indices, permutations[rank].take(column_indices))
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * num_slots + slots,
            random_bits >> np.uint64(32) | np.uint64(rank << 32),
        )

        active = (signatures.max(axis=1) == _UNSET)[set_indices]
        if not active.any():
            break
        if not active.all():
            elements = elements[active]
            set_indices = set_indices[active]
            slots = slots[active]
            if rank:
                column_indices = column_indices[active]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal LSH bands and hash each band, with its number, to a signed 64-bit key."""
    bands = signatures.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    keys = _mix(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = _mix(keys + bands[:, :, row])
    return keys.view(np.int64)


def _mix(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to ``state`` in place."""
    state ^= state >> np.uint64(30)
    state *= np.uint64(_FIRST_MULTIPLIER)
    state ^= state >> np.uint64(27)
    state *= np.uint64(_SECOND_MULTIPLIER)
    state ^= state >> np.uint64(31)
    return state
