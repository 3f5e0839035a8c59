import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmeter.llm.arrays import ranges
from cellmeter.llm.fm_index import FmIndex
from cellmeter.llm.suffix_array import compute_lcp_array, suffix_array

short_bytes = st.lists(st.sampled_from(b"\0ab\xff"), max_size=6).map(bytes)
periodic_bytes = st.builds(
    lambda pattern, repeats: pattern * repeats, short_bytes, st.integers(1, 40)
)
repetitive_bytes = st.lists(periodic_bytes, max_size=6).map(b"".join)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(repetitive_bytes)
def test_suffixes_are_sorted(text):
    order = suffix_array(np.frombuffer(text, np.uint8))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


@no_deadline
@given(repetitive_bytes, st.integers(1, 90))
def test_lcp_array_is_correct_for_depth_limited_suffix_array(text, limit):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth=limit)
    prefixes = [text[start : start + limit] for start in order]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert prefixes == sorted(prefixes)
    assert compute_lcp_array(data, order, limit).tolist() == expected


@no_deadline
@given(
    repetitive_bytes,
    st.lists(
        st.binary(min_size=1, max_size=3) | repetitive_bytes.filter(len), max_size=5
    ),
)
def test_fm_index_locates_all_occurrences(text, patterns):
    def to_symbols(data):
        return np.frombuffer(data, np.uint8).astype(np.int32) + 1

    index = FmIndex(to_symbols(text), alphabet_size=257, sample_rate=5)
    for pattern in [*patterns, b"a", b"ab", text[3:9] or b"b"]:
        row_ranges = index.search(
            to_symbols(pattern), np.array([0]), np.array([len(pattern)])
        )
        expected = [pos for pos in range(len(text)) if text.startswith(pattern, pos)]
        assert sorted(index.locate(ranges(*row_ranges))) == expected
