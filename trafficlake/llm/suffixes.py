"""Suffix arrays by induced sorting, and the common prefixes of neighbours.

Suffixes are classified as smaller or larger than the next one.  Those at the
left end of a smaller run are sorted first; all others follow from them in two
linear sweeps over the buckets of first letters.  Each sweep handles whole
buckets at once.
"""

import numpy as np


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` (small whole numbers above 0) in order of
    their first ``depth`` letters at least; an end smaller than all is added
    and comes first."""
    text = np.append(text, 0).astype(np.int16)
    smaller = _classify(text)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = _induce(text, smaller, starts)
    ordered = order[_is_in(starts, len(text))[order]]
    names = np.zeros(len(text), np.int64)
    names[ordered] = _name(text, starts, ordered)
    return _induce(text, smaller, starts[_sort_names(names[starts], depth)])


def _classify(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the end is."""
    step = np.sign(np.diff(text))
    at = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(at[::-1])[::-1]
    return np.append(np.append(step, -1)[following] > 0, True)


def _is_in(places: np.ndarray, size: int) -> np.ndarray:
    found = np.zeros(size, bool)
    found[places] = True
    return found


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in the order that follows from that of ``seeds``."""
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    order = np.full(len(text), -1, np.int64)
    letters = text[seeds]
    sorted_seeds = seeds[np.argsort(letters, kind="stable")]
    counts = np.bincount(letters, minlength=len(sizes))
    seed_ends = np.cumsum(counts)
    heads = begins.copy()

    def put(found, edge, step):
        found = found[found > 0] - 1
        found = found[smaller[found] == (step < 0)]
        if len(found):
            own = text[found]
            ranked = np.argsort(own, kind="stable")
            own, number = own[ranked], np.bincount(own, minlength=len(sizes))
            rank = np.arange(len(own)) - (np.cumsum(number) - number)[own]
            order[edge[own] + step * rank - (step < 0)] = found[ranked]
            edge += step * number

    for letter in np.flatnonzero(sizes):
        done = begins[letter]
        while done < heads[letter]:
            block, done = order[done:heads[letter]], heads[letter]
            put(block, heads, 1)
        put(sorted_seeds[seed_ends[letter] - counts[letter]:seed_ends[letter]], heads, 1)
    tails = ends.copy()
    for letter in np.flatnonzero(sizes)[::-1]:
        done = ends[letter]
        while tails[letter] < done:
            block, done = order[tails[letter]:done][::-1], tails[letter]
            put(block, tails, -1)
        put(order[begins[letter]:heads[letter]][::-1], tails, -1)
    order[0] = len(text) - 1
    return order


def _name(text: np.ndarray, starts: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Numbers for the substrings between neighbouring ``starts``, equal ones
    alike, in the order of ``ordered``."""
    sizes = np.zeros(len(text), np.int64)
    sizes[starts] = np.diff(np.append(starts, len(text) - 1)) + 1
    left, right = ordered[:-1], ordered[1:]
    new = sizes[left] != sizes[right]
    open_ = np.flatnonzero(~new)
    offset = 0
    while len(open_):
        apart = text[left[open_] + offset] != text[right[open_] + offset]
        new[open_[apart]] = True
        offset += 1
        open_ = open_[~apart]
        open_ = open_[sizes[left[open_]] > offset]
    return np.concatenate([[0], np.cumsum(new)])


def _sort_names(names: np.ndarray, depth: int) -> np.ndarray:
    """The order of the suffixes of ``names``.  Names are too many for buckets,
    so their order is refined by doubling; each stands for two letters or more."""
    rank, span = names, 1
    order = np.argsort(rank, kind="stable")
    while rank[order[-1]] < len(rank) - 1 and 2 * span < 2 * depth:
        following = np.zeros(len(rank), np.int64)
        following[:-span] = rank[span:] + 1
        key = rank * (len(rank) + 1) + following
        order = np.argsort(key, kind="stable")
        ranks = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty(len(rank), np.int64)
        rank[order] = ranks
        span *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in text order the one before it in ``order``, and how
    many letters they have in common.

    Where the same letter comes before both, the number is one less than that
    of the suffix before; only the others are compared, seven letters at a time.
    """
    size = len(order)
    text = np.append(text, np.zeros(8, text.dtype)).astype(np.int64)
    before = np.full(size, -1, np.int64)
    before[order[1:]] = order[:-1]
    own = (before >= 0) & ((before == 0) | (text[np.arange(size) - 1] != text[before - 1]))
    own[0] = before[0] >= 0
    places = np.flatnonzero(own)
    packed = sum(text[k:k + size] << (9 * k) for k in range(7))
    common = np.zeros(len(places), np.int64)
    for letters, step in ((packed, 7), (text, 1)):
        going = np.arange(len(places))
        while len(going):
            at = common[going]
            going = going[letters[places[going] + at] == letters[before[places[going]] + at]]
            common[going] += step
    values = np.zeros(size, np.int64)
    values[places] = common
    last = np.maximum.accumulate(np.where(own, np.arange(size), 0))
    return before, np.where(before >= 0, values[last] + last - np.arange(size), 0)
