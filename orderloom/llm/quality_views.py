"""Extract fixed-length feature vectors for the quality classifier's content and metadata views."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    distinct_sorted,
    segment_ids,
    is_run_start,
    segment_sums,
    to_list_array,
)
from orderloom.llm.batches import with_text_columns
from orderloom.llm.words import gram_hashes, split_words, text_bytes

# Each byte is assigned to the first class whose pattern it matches.
_BYTE_CLASSES = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"\s",
    rb"[.,;:]",
    rb"[!?]",
    rb"['\"()-]",
    rb"[\x80-\xFF]",
    rb"(?s).",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        class_id
        for class_id, pattern in enumerate(_BYTE_CLASSES)
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)
_WORD_LENGTHS = 12
_WORD_BUCKETS = 32
_SOURCE_BUCKETS = 32
_LANGUAGE_BUCKETS = 8

VIEW_WIDTHS = {
    "content": len(_BYTE_CLASSES) + _WORD_LENGTHS + _WORD_BUCKETS + 4,
    "metadata": 2 * _SOURCE_BUCKETS + _LANGUAGE_BUCKETS + 5,
}


def with_feature_views(docs: DataFrame) -> DataFrame:
    """Add the ``content`` (text features) and ``metadata`` (page features independent of wording) vectors."""
    return with_text_columns(
        docs.withColumn("metadata", _metadata_features()),
        _content_features,
        "content array<float>",
    )


def _content_features(texts: pa.Array) -> dict:
    """Compute byte class, word length and word hash distributions, repetition ratios and log word count."""
    (data, byte_bounds), words = text_bytes(texts), split_words(texts)
    n_words = np.diff(words.bounds)

    def compute_duplicate_ratio(values: np.ndarray) -> np.ndarray:
        return (
            n_words - np.diff(distinct_sorted(values, words.bounds)[1])
        ) / np.maximum(n_words, 1)

    proportions = [
        _category_proportions(
            np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8),
            byte_bounds,
            len(_BYTE_CLASSES),
        ),
        _category_proportions(
            np.minimum(words.end - words.start, _WORD_LENGTHS) - 1,
            words.bounds,
            _WORD_LENGTHS,
        ),
        _category_proportions(
            (words.hashes % _WORD_BUCKETS).view(np.int64), words.bounds, _WORD_BUCKETS
        ),
        compute_duplicate_ratio(words.hashes),
        compute_duplicate_ratio(gram_hashes(words.hashes, words.bounds, 3)),
        segment_sums(
            ~is_run_start(words.hashes, segment_ids(words.bounds)), words.bounds
        )
        / np.maximum(n_words, 1),
    ]
    # The square root stabilizes variance across small and large proportions.
    features = np.column_stack([*map(np.sqrt, proportions), np.log1p(n_words)]).astype(
        np.float32
    )
    return {
        "content": to_list_array(
            features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
        )
    }


def _category_proportions(
    categories: np.ndarray, bounds: np.ndarray, n_categories: int
) -> np.ndarray:
    """Return one row per sequence with the proportion of its values in each category."""
    counts = np.bincount(
        segment_ids(bounds) * n_categories + categories,
        minlength=(len(bounds) - 1) * n_categories,
    )
    return counts.reshape(-1, n_categories) / np.maximum(np.diff(bounds), 1)[:, None]


def _metadata_features() -> Column:
    """Build a feature vector from the page's source, declared language and size, and line statistics."""

    def one_hot_encode(col_name: str, n_buckets: int, seed: int = 0) -> Column:
        bucket = F.pmod(F.xxhash64(F.lit(seed), col_name), F.lit(n_buckets)).cast("int")
        return F.array_insert(
            F.array_repeat(F.lit(0.0), n_buckets - 1), bucket + 1, F.lit(1.0)
        )

    def build_layout_features(lines: Column) -> Column:
        return F.array(
            F.log1p(F.greatest("n_chars", F.lit(0))),
            F.log(F.size(lines)),
            F.log1p(F.zeroifnull(F.octet_length("text")) / F.size(lines)),
            F.log1p(F.array_max(F.transform(lines, F.octet_length))),
            F.size(F.array_distinct(lines)) / F.size(lines),
        )

    # Bind the lines to a lambda argument so that Spark splits the text only once.
    layout_features = F.transform(
        F.array(F.split(F.coalesce("text", F.lit("")), "\n")), build_layout_features
    )[0]
    # Use two hashes to distinguish sources that collide under one of them.
    source_features = [
        one_hot_encode("source", _SOURCE_BUCKETS, seed) for seed in range(2)
    ]
    return F.concat(
        *source_features, one_hot_encode("lang", _LANGUAGE_BUCKETS), layout_features
    ).cast("array<float>")
