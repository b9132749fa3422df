"""Places in texts that equal passages have in common.

Of every run of ``length`` bytes the leftmost smallest hash among its grams is
an anchor.  Equal runs therefore have their anchor at the same place.  The runs of
one anchor start side by side, so one segment of text holds them all.
"""

import numpy as np

GRAM = 160
PART = 1 << 20
PLACE_BITS = 21

_random = np.random.default_rng(42)
_CODES = _random.integers(0, 1 << 64, 256, np.uint64)
_FACTOR = int(_random.integers(0, 1 << 62)) * 2 + 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.array([1] + [base] * (count - 1), np.uint64))


_UP, _DOWN = _powers(_FACTOR, 2 * PART), _powers(_INVERSE, 2 * PART)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each run of ``GRAM`` bytes, for up to ``2 * PART`` bytes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * _DOWN[:len(data)])])
    hashes = (sums[GRAM:] - sums[:-GRAM]) * _UP[:len(data) - GRAM + 1]
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(0x9E3779B97F4A7C15)


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each anchor's gram, and where its runs of ``length`` bytes
    begin and end."""
    found = [np.zeros((3, 0), np.uint64)]
    for start in range(0, len(data) - length + 1, PART):
        part = gram_hashes(data[start:start + PART + length - 1])
        least = _least_places(part, length - GRAM + 1)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.append(first[1:], len(least)) - 1
        found.append(np.array([part[least[first]], (first + start).astype(np.uint64),
                               (last + start + length).astype(np.uint64)]))
    hashes, begins, ends = np.concatenate(found, axis=1)
    return hashes, begins.astype(np.int64), ends.astype(np.int64)


def _least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window the place of its leftmost smallest hash."""
    low = np.uint64((1 << PLACE_BITS) - 1)
    count = len(hashes) - width + 1
    padded = np.full(-(-len(hashes) // width) * width, ~np.uint64(0))
    padded[:len(hashes)] = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:count], ahead[width - 1:width - 1 + count]) & low).astype(np.int64)
