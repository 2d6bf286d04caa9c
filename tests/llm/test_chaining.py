"""Tests for the search cost of text alignment, using synthetic texts of integer word IDs."""

from unittest.mock import patch

from orderloom.llm import chaining


def align_and_count_searches(text: list[int], source: list[int]) -> tuple[list, int]:
    with patch.object(
        chaining, "_wavefronts", wraps=chaining._wavefronts
    ) as search_spy:
        return chaining.align_texts(text, source, 4, 50, 0.2), search_spy.call_count


def test_skips_search_for_shifted_matches_of_repeated_word():
    assert align_and_count_searches([1] * 400, [2] * 45 + [1] * 45 + [3] * 45) == (
        [],
        0,
    )


def test_search_from_each_match_endpoint_is_shared_across_passages():
    source = list(range(360))
    text = [source[i ^ 1] if i % 6 > 3 else word for i, word in enumerate(source)]
    passages, n_searches = align_and_count_searches(text, source)
    assert passages == [] and n_searches <= 5 * 60


def test_skips_search_for_dissimilar_repeated_lines():
    text_line = list(range(15))
    source_line = [*range(7), *range(14, 6, -1)]
    assert align_and_count_searches(text_line * 20, source_line * 20) == ([], 0)


def test_aligns_long_repetitive_texts_with_edits():
    source = list(range(30)) * 100
    text = [-1 if i % 70 == 35 else word for i, word in enumerate(source)]
    assert chaining.align_texts(text, source, 4, 50, 0.2) == [
        chaining.Passage(0, 3000, 0, 3000, text.count(-1))
    ]
