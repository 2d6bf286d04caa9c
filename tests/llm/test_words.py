import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.arrays import union_components
from orderloom.llm.batches import pieces
from orderloom.llm.words import gram_hashes, split_words
from tests.llm.building import find_connected_components

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé\x00 \n\x1c", max_size=40), max_size=6
)


def assert_one_to_one(values, hashes):
    assert len(values) == len(hashes) and len(set(values)) == len(set(hashes)) == len(
        set(zip(values, hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_words_and_ngrams_map_one_to_one_to_hashes(texts, n):
    actual = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    assert np.diff(actual.bounds).tolist() == [len(words) for words in expected]
    assert_one_to_one(
        [word for words in expected for word in words], actual.hashes.tolist()
    )
    ngrams = [
        tuple(words[start : start + n])
        for words in expected
        for start in range(len(words))
    ]
    assert_one_to_one(ngrams, gram_hashes(actual.hashes, actual.bounds, n).tolist())


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_component_root_is_smallest_reachable_node(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    roots = union_components(
        union_components(np.arange(20), left[:5], right[:5]), left[5:], right[5:]
    )
    assert dict(enumerate(roots.tolist())) == find_connected_components(
        range(20), edges
    )


def test_chunk_size_is_bounded_and_oversized_text_gets_own_chunk():
    texts = pa.array([None, "a" * 150_000, "b" * 150_000, "c" * 3_000_000, "", "d"])
    assert [len(chunk) for (chunk,) in pieces([texts])] == [2, 1, 1, 2]
