"""License detection using an exact containment join between text blocks and notice templates.

Blocks and templates are sets of tokens. Tokens are word bigrams, so a short notice doesn't match
when its words are merely scattered through a block. A block matches a template if it contains at
least a given fraction of the template's tokens. Tokens are sorted by ascending corpus frequency,
and the prefix, length and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008), prune candidate pairs without false negatives.

The template index is sent to the executors, so no text is shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    lengths_to_bounds,
    search_sorted_keys,
    segment_ids,
    ranges,
    segment_sums,
    to_list_array,
)
from orderloom.llm.batches import map_texts, with_text_columns
from orderloom.llm.license_templates import PHRASES, TEMPLATES
from orderloom.llm.words import (
    ALPHANUMERIC,
    Words,
    gram_hashes,
    split_words,
    text_bytes,
    count_remaining_words,
)

LabelledTexts = Sequence[tuple[str, str]]

# A block ends at a blank line or a line that ends a sentence, so a hard-wrapped notice stays in one block.
_BLOCK_END = re.compile(rb"\n(?:(?<=[.!?\n]\n)|(?<=[.!?\n]\r\n))")

_FINDINGS_SCHEMA = """n_words bigint, phrases array<struct<label: string, first_word: bigint>>,
               notices array<struct<label: string, template: bigint, first_word: bigint, n_words: bigint,
                                    containment: double>>"""


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the license findings for each row's full ``text``. Templates and phrases are (label, text) pairs.

    New columns are ``n_words``; ``phrases``, every position where a phrase's words appear consecutively;
    ``notices``, every matching block and template pair; ``labels``, the sorted distinct labels of both;
    and ``score``, the highest containment, 1 for a phrase match and 0 if there are no findings. Words are
    runs of digits, ASCII letters (case-insensitive) and non-ASCII characters, indexed from 0.

    Null and empty texts have no words and no findings. Tied templates are all reported. Duplicate rows
    are preserved and empty input produces empty output. Other columns pass through, including nulls,
    but columns with the same name as a new one are replaced.
    """
    index = _TemplateIndex.build(docs, [text for _, text in templates], threshold)
    template_labels = pa.array([label for label, _ in templates], pa.string())
    hashed_phrases = [(label, _words([text]).hashes) for label, text in phrases]

    def scan_batch(texts: pa.Array) -> dict:
        blocks = _Blocks.of(texts)
        block, template, containment = index.matches(
            *blocks.tokens_in(index.vocabulary)
        )
        text_idx, first_word = _locate_words(blocks.words, blocks.bounds[block])
        fields = {
            "label": template_labels.take(template),
            "template": template,
            "first_word": first_word,
            "n_words": np.diff(blocks.bounds)[block],
            "containment": containment,
        }
        notices = to_list_array(
            pa.record_batch(fields).to_struct_array(),
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        )
        phrase_matches = _find_phrase_positions(blocks.words, hashed_phrases)
        return {
            "n_words": np.diff(blocks.words.bounds),
            "phrases": phrase_matches,
            "notices": notices,
        }

    max_containment = F.coalesce(F.array_max("notices.containment"), F.lit(0.0))
    summary_cols = {
        "labels": F.array_sort(F.array_union("phrases.label", "notices.label")),
        "score": F.when(F.size("phrases") > 0, 1.0).otherwise(max_containment),
    }
    return with_text_columns(docs, scan_batch, _FINDINGS_SCHEMA).withColumns(
        summary_cols
    )


@dataclass(frozen=True)
class _Blocks:
    """The words in a batch of texts, with block boundaries as word offsets."""

    words: Words
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        words = split_words(texts, ALPHANUMERIC)
        ends = np.array(
            [match.start() for match in _BLOCK_END.finditer(text_bytes(texts)[0])],
            np.int64,
        )
        return cls(words, np.union1d(words.bounds, np.searchsorted(words.start, ends)))

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the block index and hash of every word bigram within a block."""
        has_next = count_remaining_words(self.bounds) > 1
        return (
            segment_ids(self.bounds)[has_next],
            gram_hashes(self.words.hashes, self.bounds, 2)[has_next],
        )

    def tokens_in(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's distinct template tokens as block indices and indices into ``vocabulary``."""
        block, token = self.tokens()
        is_known, vocab_idx = search_sorted_keys(vocabulary, token)
        return np.divmod(
            np.unique(block[is_known] * len(vocabulary) + vocab_idx), len(vocabulary)
        )


@dataclass(frozen=True)
class _TemplateIndex:
    """Templates as sets of token ranks, rarest first, with an inverted index over their prefixes."""

    vocabulary: np.ndarray
    rank_of: np.ndarray
    ranks: np.ndarray
    bounds: np.ndarray
    min_overlap: np.ndarray
    prefix_rank: np.ndarray
    prefix_template: np.ndarray

    @classmethod
    def build(
        cls, docs: DataFrame, template_texts: Sequence[str], threshold: float
    ) -> Self:
        words = _words(template_texts)
        if (
            not template_texts
            or np.diff(words.bounds).min() < 2
            or not 0 < threshold <= 1
        ):
            raise ValueError(
                "a scan needs templates of two words or more and a threshold above 0 and up to 1"
            )
        templates = _Blocks(words, words.bounds)
        vocabulary = np.unique(templates.tokens()[1])
        token_ranks = np.argsort(
            np.argsort(_block_frequencies(docs, vocabulary), kind="stable")
        )

        template, token = templates.tokens_in(vocabulary)
        ranks = token_ranks[token][np.lexsort((token_ranks[token], template))]
        sizes = np.bincount(template)
        min_overlap = np.array(
            [math.ceil(Fraction(str(threshold)) * size) for size in sizes.tolist()]
        )
        # A block with none of a template's first size - min_overlap + 1 tokens can't reach the minimum overlap.
        prefixes = ranges(lengths_to_bounds(sizes)[:-1], sizes - min_overlap + 1)
        prefixes = prefixes[np.argsort(ranks[prefixes])]
        return cls(
            vocabulary,
            token_ranks,
            ranks,
            lengths_to_bounds(sizes),
            min_overlap,
            ranks[prefixes],
            template[prefixes],
        )

    def matches(
        self, block: np.ndarray, token: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block, template and containment of every match, sorted by block and template."""
        n_tokens = len(self.vocabulary)
        block_keys = np.sort(block * n_tokens + self.rank_of[token])
        block, template = self._candidates(*np.divmod(block_keys, n_tokens))

        sizes = np.diff(self.bounds)[template]
        lookup_keys = (
            np.repeat(block, sizes) * n_tokens
            + self.ranks[ranges(self.bounds[template], sizes)]
        )
        overlap = segment_sums(
            search_sorted_keys(block_keys, lookup_keys)[0], lengths_to_bounds(sizes)
        )
        is_match = overlap >= self.min_overlap[template]
        return block[is_match], template[is_match], (overlap / sizes)[is_match]

    def _candidates(
        self, block: np.ndarray, rank: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Prefix filter: pair a block only with templates whose prefix contains one of its tokens.
        start, end = (
            np.searchsorted(self.prefix_rank, rank, side) for side in ("left", "right")
        )
        entry = segment_ids(lengths_to_bounds(end - start))
        template = self.prefix_template[ranges(start, end - start)]
        # Length filter: the block must have at least min_overlap tokens.
        sizes = np.bincount(block)
        is_long_enough = sizes[block[entry]] >= self.min_overlap[template]
        entry = entry[is_long_enough]
        template = template[is_long_enough]
        # Positional filter: at least min_overlap tokens must remain, counting from the first shared token.
        can_match = np.cumsum(sizes)[block[entry]] - entry >= self.min_overlap[template]
        n_templates = len(self.min_overlap)
        return np.divmod(
            np.unique(block[entry[can_match]] * n_templates + template[can_match]),
            n_templates,
        )


def _block_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Count the corpus blocks that contain each template token. Other tokens can't contribute to an overlap."""

    def count_blocks(texts: pa.Array) -> dict:
        token, n_blocks = np.unique(
            _Blocks.of(texts).tokens_in(vocabulary)[1], return_counts=True
        )
        return {"token": token, "n_blocks": n_blocks}

    frequencies = np.zeros(len(vocabulary), np.int64)
    counts = (
        map_texts(docs, count_blocks, "token bigint, n_blocks bigint")
        .groupBy("token")
        .sum("n_blocks")
    )
    for token, n_blocks in counts.collect():
        frequencies[token] = n_blocks
    return frequencies


def _find_phrase_positions(
    words: Words, phrases: Sequence[tuple[str, np.ndarray]]
) -> list[list[tuple[str, int]]]:
    matches_by_text = defaultdict(list)
    n_remaining = count_remaining_words(words.bounds)
    for label, phrase in phrases:
        starts = np.flatnonzero(words.hashes == phrase[0])
        starts = starts[n_remaining[starts] >= len(phrase)]
        starts = starts[
            (words.hashes[starts[:, None] + np.arange(len(phrase))] == phrase).all(
                axis=1
            )
        ]
        for text_idx, first_word in zip(*_locate_words(words, starts)):
            matches_by_text[text_idx].append((label, first_word))
    return [matches_by_text[text_idx] for text_idx in range(len(words.bounds) - 1)]


def _locate_words(words: Words, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert batch-level word positions to text indices and word offsets within each text."""
    text_idx = np.searchsorted(words.bounds, positions, "right") - 1
    return text_idx, positions - words.bounds[text_idx]


def _words(texts: Sequence[str]) -> Words:
    return split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
