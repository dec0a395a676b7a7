from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlake.llm.fm_index import FMIndex
from stationlake.llm.suffixes import build_suffix_array

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(1, 30),
    st.sampled_from([1, 2**29]),
)
def test_suffixes_are_sorted(pattern, repetitions, scale):
    symbols = [symbol * scale for symbol in pattern * repetitions]
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert build_suffix_array(np.array(symbols, int)).tolist() == expected


def test_multi_block_refinement_sorts_to_requested_depth():
    rng = np.random.default_rng(0)
    phrases = rng.integers(254, 256, (40, 37), dtype=np.uint8)
    symbols = phrases[rng.integers(0, 40, 4000)].ravel()
    suffix_array = build_suffix_array(symbols, depth=50)
    data = symbols.tobytes()
    assert [data[i : i + 50] for i in suffix_array] == sorted(
        data[i : i + 50] for i in range(len(data))
    )


@deterministic_settings
@given(
    st.lists(st.integers(1, 5), max_size=200),
    st.lists(
        st.lists(st.integers(1, 6), min_size=1, max_size=4), min_size=1, max_size=8
    ),
)
def test_backward_search_locates_every_occurrence(text, patterns):
    index = FMIndex(np.array(text, int), sample_rate=4)
    lengths = np.array([len(pattern) for pattern in patterns])
    symbols = np.array(
        [symbol if symbol in text else -1 for pattern in patterns for symbol in pattern]
    )
    for pattern, low, high in zip(
        patterns, *index.search(symbols, lengths.cumsum(), lengths), strict=True
    ):
        expected = [
            i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected
