"""Long sketches never rule out a similar pair, and rule out nearly all others."""

import numpy as np
import pytest

from shopfloor.llm.jaccard_join import long_sketch, most_different


def _distance(a: np.ndarray, b: np.ndarray) -> int:
    """Differing bits, after the longer sketch is folded to the length of the shorter."""
    length = min(len(a), len(b))
    a, b = (x if len(x) == length else x[:length] ^ x[length:] for x in (a, b))
    return int(np.bitwise_count((a ^ b).view(np.uint64)).sum())


@pytest.mark.parametrize("size", [1, 7, 40, 569, 600, 5000])
@pytest.mark.parametrize("percent", [80, 85])
def test_distance_bounds_the_symmetric_difference(size, percent):
    rng = np.random.default_rng(size)
    members = rng.integers(0, 1 << 63, size * 2, dtype=np.uint64)
    for lost in sorted({0, size // 50, size // 12, size // 6}):
        # One set lacks some members of the other, or has others in their place.
        for other in (members[lost:size], members[lost : size + lost]):
            differ = len(np.setxor1d(members[:size], other))
            apart = _distance(long_sketch(members[:size], percent), long_sketch(other, percent))
            assert apart <= differ


def test_sets_of_half_the_similarity_are_told_apart():
    members = np.random.default_rng(3).integers(0, 1 << 63, 9000, dtype=np.uint64)
    a, b = members[:6000], members[3000:]
    assert _distance(long_sketch(a, 80), long_sketch(b, 80)) > most_different(len(a) + len(b), 80)
