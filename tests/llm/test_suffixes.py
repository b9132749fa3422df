import random

import numpy as np
import pytest

from trafficlake.llm.suffixes import common_prefixes, suffix_array


def texts():
    rng = random.Random(3)
    for size in (1, 2, 3, 50, 400):
        for letters in (1, 2, 4, 256):
            yield [rng.randrange(letters) + 1 for _ in range(size)]
    passage = [rng.randrange(9) + 1 for _ in range(60)]
    yield passage * 3 + [7] + passage * 2
    yield [2, 1] * 100
    yield list(range(1, 200)) + list(range(199, 0, -1)) + [5] * 90


@pytest.mark.parametrize("text", list(texts()), ids=len)
def test_order_and_common_prefixes(text):
    whole = text + [0]
    want = sorted(range(len(whole)), key=lambda i: whole[i:])
    order = suffix_array(np.array(text), len(text))
    assert order.tolist() == want
    before, common = common_prefixes(np.array(text), order)
    for previous, place in zip(want, want[1:]):
        size = 0
        while whole[previous + size] == whole[place + size]:
            size += 1
        assert (before[place], common[place]) == (previous, size)


def test_order_of_a_bounded_depth():
    passage = [random.Random(1).randrange(5) + 1 for _ in range(300)]
    text = passage + [9] + passage + [8] + passage
    order = suffix_array(np.array(text), 20)
    starts = [(text + [0])[i:i + 20] for i in order]
    assert starts == sorted(starts)
