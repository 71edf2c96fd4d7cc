"""Property-based tests comparing the array helpers with plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillvine.llm.packing import pack_fixed, pack_varint, unpack_fixed, unpack_varint
from tillvine.llm.words import Words, offsets, window_fingerprints

INTEGER_LISTS = st.lists(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)), min_size=1
)
TEXTS = st.lists(st.text("ab \n\x00é", max_size=40).map(str.encode))
property_test_settings = settings(deadline=None, database=None)


@property_test_settings
@given(INTEGER_LISTS)
def test_varint_and_fixed_width_packing_round_trip(sequences):
    values = np.array([value for sequence in sequences for value in sequence], np.int64)
    bounds = offsets(np.array([len(sequence) for sequence in sequences]))
    packed = pack_varint(values, bounds)
    assert [
        unpack_varint(pa.chunked_array([packed[i : i + 1]])).tolist()
        for i in range(len(sequences))
    ] == sequences
    fixed_values, fixed_bounds = unpack_fixed(
        pa.chunked_array([pack_fixed(values, bounds, 8)]), 8
    )
    assert fixed_values.view(np.int64).tolist() == values.tolist()
    assert fixed_bounds.tolist() == bounds.tolist()


@property_test_settings
@given(TEXTS, st.integers(1, 7))
def test_fingerprints_match_iff_windows_match(texts, window_size):
    words = Words.of(texts)
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    raw_words = [word for text in texts for word in text.split()]
    windows = [
        tuple(raw_words[i : i + window_size])
        for i in range(len(raw_words) - window_size + 1)
    ]
    fingerprints = window_fingerprints(words.fingerprints(), window_size).tolist()
    assert (
        len(set(zip(windows, fingerprints, strict=True)))
        == len(set(windows))
        == len(set(fingerprints))
    )
