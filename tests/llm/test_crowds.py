"""Tests for passage search among documents that share a hot key, using synthetic texts of integer word IDs."""

import random

import pyarrow as pa

from orderloom.llm.chaining import align_texts
from orderloom.llm.crowds import HotKeySearch


def test_indexed_search_removes_same_words_as_all_pairs_alignment():
    rng = random.Random(4)
    fragments = [
        rng.choices(range(-300, 300), k=rng.randint(5, 25)) for _ in range(20)
    ] + [[7] * 18]
    texts = [
        [word for fragment in rng.choices(fragments, k=4) for word in fragment]
        for _ in range(80)
    ]
    texts = [
        [word if rng.random() > 0.1 else rng.randrange(2000) for word in text]
        for text in texts
    ]
    removed_spans = [{"low": 0, "high": 110}]
    table = pa.Table.from_pylist(
        [
            {
                "doc_id": doc_id,
                "offset": 100,
                "start": 100,
                "end": 100 + len(text),
                "cuts": removed_spans,
                "words": text,
            }
            for doc_id, text in enumerate(texts)
        ][::-1]
    )
    expected = {
        (doc_id, 100 + pos)
        for doc_id, text in enumerate(texts)
        for source in texts[:doc_id]
        for passage in align_texts(text, source, 4, 20, 0.2)
        for pos in range(max(passage.start, 10), passage.end)
    }
    actual = HotKeySearch(4, 20, 0.2, slack=0).passages(table, table)
    assert {
        (doc_id, pos)
        for doc_id, start, end, *_ in actual
        for pos in range(max(start, 110), end)
    } == expected
    assert len(expected) > 500
