import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from convlab.llm.kernels import sort_hashes


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_hashes_are_sorted_even_if_they_differ_only_in_low_bits(values):
    hashes = np.array(values, dtype=np.uint64)
    sort_indices, sorted_hashes = sort_hashes(hashes)
    assert sorted(sort_indices) == list(range(len(values)))
    assert sorted_hashes.tolist() == hashes[sort_indices].tolist() == sorted(values)
