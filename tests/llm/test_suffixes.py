import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hextrail.llm.anchors import find_minimizer_segments
from hextrail.llm.suffixes import COVER, PERIOD, BlockwiseSorter, WordSuffixArray

# Repeat short fragments so that suffixes share prefixes much longer than the difference cover's period.
REPEATED_FRAGMENTS = st.tuples(
    st.text("\0ab\x7f", min_size=1, max_size=5), st.integers(1, 90)
)
REPETITIVE_TEXTS = st.lists(REPEATED_FRAGMENTS, min_size=1, max_size=6).map(
    lambda fragments: "".join(
        fragment * n_repeats for fragment, n_repeats in fragments * 2
    ).encode()
)


def test_difference_cover_generates_every_residue():
    assert set((np.subtract.outer(COVER, COVER) % PERIOD).ravel()) == set(range(PERIOD))


@settings(deadline=None)
@given(REPETITIVE_TEXTS, st.integers(1, 3))
def test_concatenated_buckets_equal_suffix_array(text, stride):
    positions = np.arange(0, len(text), stride)
    buckets = BlockwiseSorter(np.frombuffer(text, np.uint8)).buckets(
        positions, bucket_size=50
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        positions, key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(REPETITIVE_TEXTS)
def test_word_suffixes_are_sorted(text):
    words = [*text, 0]
    assert WordSuffixArray(np.array(words)).positions.tolist() == sorted(
        range(len(words)), key=lambda start: words[start:]
    )


@settings(deadline=None)
@given(st.lists(REPETITIVE_TEXTS, min_size=1, max_size=3), st.integers(1, 13))
def test_every_window_is_in_one_segment_and_equal_windows_share_a_key(
    texts, minimizer_span
):
    texts = [text.ljust(20) for text in texts]
    segments = find_minimizer_segments(
        [np.frombuffer(text, np.uint8) for text in texts], 20, minimizer_span
    )
    windows = [
        (text_idx, start, key)
        for text_idx, first, n, key, _ in zip(*segments, strict=True)
        for start in range(first, first + n)
    ]
    assert [window[:2] for window in windows] == [
        (text_idx, start)
        for text_idx, text in enumerate(texts)
        for start in range(len(text) - 19)
    ]
    key_by_window = {}
    assert all(
        key_by_window.setdefault(texts[text_idx][start : start + 20], key) == key
        for text_idx, start, key in windows
    )
