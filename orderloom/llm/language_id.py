"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, plus an escape cost for every longer context. Escapes use method C, and bytes predicted by
a longer context are excluded from the shorter ones (Moffat, "Implementing the PPM Data Compression
Scheme", 1990). The statistics are frozen after training, so a text's code length is exact and
independent of other texts. The predicted language is the one that encodes the text in the fewest bits.

The trees contain every n-gram in the training data, so they are kept in a table. The costs of the
most frequent n-grams are broadcast and the rest are looked up with a join. Both give the same cost.

An n-gram (a context and the next byte) is packed into one integer: a leading 1 followed by its bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    lengths_to_bounds,
    search_sorted_keys,
    segment_sums,
    to_list_array,
    to_matrix,
)
from orderloom.llm.batches import (
    arrow_schema,
    pieces,
    release_memory,
    with_text_columns,
)
from orderloom.llm.tables import Store, fingerprint, join_counted, stages
from orderloom.llm.words import text_bytes
from orderloom.operators.bounded import collect_at_most
from orderloom.sources.workspace import materialize

UNDETERMINED = "und"

_COUNTS_SCHEMA = "lang string, gram bigint, n bigint"
_COSTS_SCHEMA = "gram bigint, n bigint, prices array<bigint>"
_PARTIAL_COSTS_SCHEMA = (
    "n_bytes bigint, has_letter boolean, prices array<bigint>, unlisted array<bigint>"
)
_TEXT_KEY = "_text_key"
_EMPTY_CONTEXT = 1
# The smallest n-gram with two context bytes. Smaller values form the top levels of a tree, shared by all branches.
_FIRST_BRANCH_GRAM = 1 << 24
# Costs are integer multiples of this many bits, so totals don't depend on summation order.
_COST_UNIT = 2.0**-28
_WINDOW_BYTES = 1 << 18
# A task aggregates its buffered counts at this many rows, and flushes them to Spark if over half as many remain.
_TASK_GRAMS = 1 << 19
_MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class ContextTree:
    """Frozen statistics for one language: the cost in bits of each known n-gram and each known context's escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> Self:
        """Build a tree from n-gram counts. ``grams`` must be sorted and include every n-gram's suffixes."""
        contexts, context_idx, n_bytes = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        context_totals = np.bincount(context_idx, counts) + n_bytes
        probs = counts / context_totals[context_idx]

        # Exclusion redistributes the probability that the shorter context assigns to bytes the longer one ruled out.
        # The renormalization factor is the same for every remaining byte, so it is folded into the escape cost.
        has_context = grams >> 8 != _EMPTY_CONTEXT
        backoff_probs = np.full(len(grams), 1 / 256)
        backoff_probs[has_context] = probs[
            np.searchsorted(grams, _drop_oldest_byte(grams[has_context]))
        ]
        remaining_mass = 1 - np.bincount(context_idx, backoff_probs)
        return cls(
            grams,
            -np.log2(probs),
            contexts,
            -np.log2(n_bytes / context_totals / remaining_mass),
        )

    def code_lengths(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the bits needed to encode each n-gram's last byte given the preceding ``order`` bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for n_bytes in range(order + 1, 0, -1):
            suffixes = _last_bytes(grams[pending], n_bytes)
            is_known, gram_idx = search_sorted_keys(self.grams, suffixes)
            bits[pending[is_known]] += self.gram_bits[gram_idx]
            pending = pending[~is_known]
            has_context, context_idx = search_sorted_keys(
                self.contexts, suffixes[~is_known] >> 8
            )
            bits[pending[has_context]] += self.escape_bits[context_idx]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class GramCostTable:
    """Cost lookup table: sorted ``grams`` with ``order`` context bytes, and one row of ``prices`` per language."""

    order: int
    grams: np.ndarray
    prices: np.ndarray

    def add_up(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return total n-gram costs by text (rows) and language (columns), and each text's n-grams not in the table."""
        totals = np.zeros((len(texts), len(self.prices)), np.int64)
        n_missing = np.zeros(len(texts), np.int64)
        missing_grams = [np.zeros(0, np.int64)]
        for grams, bounds in _iter_gram_windows(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            distinct, rank = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            inverse, (is_found, table_idx) = rank[
                encoded.indices.to_numpy()
            ], search_sorted_keys(self.grams, distinct)
            distinct_costs = np.zeros(len(distinct), np.int64)
            is_missing = ~is_found[inverse]
            for lang_idx, costs in enumerate(self.prices):
                distinct_costs[is_found] = costs[table_idx]
                totals[:, lang_idx] += segment_sums(distinct_costs[inverse], bounds)
            missing_grams.append(grams[is_missing])
            n_missing += segment_sums(is_missing, bounds)
        return totals, to_list_array(
            np.concatenate(missing_grams), lengths_to_bounds(n_missing)
        )


@dataclass(frozen=True)
class LanguageModels:
    """One context tree for each of the sorted ``languages``, stored as materialized n-gram ``counts``.

    At most ``broadcast_prices`` costs are collected and broadcast. A task that computes costs holds the
    shared top levels of the trees and about ``part_grams`` other n-grams. Neither setting affects results.
    """

    order: int
    languages: Sequence[str]
    counts: DataFrame
    broadcast_prices: int = 4_000_000
    part_grams: int = 200_000

    def prices(self, grams: DataFrame) -> DataFrame:
        """Add per-language costs as ``prices`` to a materialized table of full-length ``gram`` and its count ``n``.

        All longer contexts that a byte escapes through end in the same two bytes. The trees are therefore
        partitioned by those bytes, and each n-gram's cost is computed in the partition holding its branch.
        """
        order = self.order
        languages = self.languages
        schema = arrow_schema(_COSTS_SCHEMA)

        def compute_costs(requested: pa.Table, counts: pa.Table) -> pa.Table:
            if not len(requested):
                return schema.empty_table()
            requested = requested.sort_by("gram")
            counts = counts.sort_by("gram")
            gram_keys = requested["gram"].to_numpy()
            costs = np.zeros((len(requested), len(languages)), np.int64)
            for lang_idx, lang in enumerate(languages):
                lang_counts = counts.filter(pc.equal(counts["lang"], lang))
                tree = ContextTree.from_counts(
                    lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy()
                )
                costs[:, lang_idx] = np.rint(
                    tree.code_lengths(gram_keys, order) / _COST_UNIT
                )
            return pa.table(
                [gram_keys, requested["n"], _matrix_to_list_array(costs)], schema
            )

        n_partitions = (self.counts.count() + grams.count()) // self.part_grams + 1
        partition = F.pmod(
            F.hash(F.shiftright("gram", 8).bitwiseAND(0xFFFF)), F.lit(n_partitions)
        )
        all_partitions = F.sequence(F.lit(0), F.lit(n_partitions - 1))
        partitions = F.when(
            F.col("gram") < _FIRST_BRANCH_GRAM, all_partitions
        ).otherwise(F.array(partition))
        branches = self.counts.withColumn("part", F.explode(partitions)).groupBy("part")
        return (
            grams.withColumn("part", partition)
            .groupBy("part")
            .cogroup(branches)
            .applyInArrow(compute_costs, _COSTS_SCHEMA)
        )

    def code_lengths(self, docs: DataFrame) -> DataFrame:
        """Return one row per distinct ``text``: ``text_key``, ``n_rows``, ``n_bytes``, ``has_letter`` and ``bits``.

        The key is the text's fingerprint, and ``bits`` holds its code length in each language.
        """
        with stages(docs.sparkSession) as store:
            partial_costs = store(_compute_partial_costs(docs, self._commonest(store)))
            rare_grams = partial_costs.select(
                "text_key", F.explode("unlisted").alias("gram")
            )
            rare_counts = store(rare_grams.groupBy("gram").agg(F.count("*").alias("n")))
            rare_costs = join_counted(
                rare_grams,
                store(self.prices(rare_counts)),
                "gram",
                "n",
                spread_by="text_key",
            )
            costs = partial_costs.drop("unlisted").unionByName(
                rare_costs.select("text_key", "prices"), allowMissingColumns=True
            )
            bits = F.array(
                *[
                    F.sum(F.col("prices")[lang_idx]) * _COST_UNIT
                    for lang_idx in range(len(self.languages))
                ]
            )
            text_stats = [
                F.max(name).alias(name) for name in ("n_rows", "n_bytes", "has_letter")
            ]
            totals = costs.groupBy("text_key").agg(
                *text_stats, bits.cast("array<double>").alias("bits")
            )
            return materialize(totals, "code-lengths")

    def _commonest(self, store: Store) -> GramCostTable:
        """Collect the costs of the most frequent n-grams that fit the broadcast limit, using a histogram cutoff."""
        totals = self.counts.where(F.col("gram") >= 1 << 8 * (self.order + 1)).groupBy(
            "gram"
        )
        totals = store(totals.agg(F.sum("n").alias("n")))
        bucket = F.floor(4 * F.log2("n"))
        budget = self.broadcast_prices
        selected_buckets = []
        for bucket_id, n_grams in sorted(
            totals.groupBy(bucket).count().collect(), reverse=True
        ):
            budget -= n_grams * len(self.languages)
            if budget >= 0:
                selected_buckets.append(bucket_id)
        frequent = (
            self.prices(totals.where(bucket.isin(selected_buckets)))
            .drop("n")
            .toArrow()
            .sort_by("gram")
        )
        costs = np.ascontiguousarray(
            to_matrix(frequent["prices"], len(self.languages)).T
        )
        return GramCostTable(self.order, frequent["gram"].to_numpy(), costs)


def train_language_models(docs: DataFrame, order: int = 4) -> LanguageModels:
    """Count the n-grams in the full ``text`` of every row that has a ``lang``, including duplicate rows.

    Rare n-grams are not pruned. If there is no labelled text, the result has no languages.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must be between 0 and 6")
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").selectExpr(
        "text", "string(lang) AS lang"
    )
    highest_order = (
        _count_grams(labelled, order).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    suffixes = [
        F.col("gram") % (1 << 8 * n_bytes) + (1 << 8 * n_bytes)
        for n_bytes in range(1, order + 2)
    ]
    all_orders = highest_order.withColumn(
        "gram", F.explode(F.array(*suffixes))
    ).groupBy("lang", "gram")
    with stages(docs.sparkSession):
        counts = materialize(all_orders.agg(F.sum("n").alias("n")), "gram-counts")
    languages = collect_at_most(
        counts.select("lang").distinct(), _MAX_LANGUAGES, "languages"
    )
    return LanguageModels(order, sorted(lang for (lang,) in languages), counts)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed only from the full ``text``.

    The score is the posterior probability of the predicted language under a uniform prior. A high
    ``bits_per_byte`` means no language fits well. Ties go to the language that sorts first. If a text is
    null or has no letters, or there are no languages, the result is ``und`` with score 0 and null bits.
    Texts are scored independently, so duplicate rows are preserved and empty input produces empty output.
    Other columns pass through, including nulls, but columns with the same name as a new one are replaced.

    The new columns are added with a join that uses ``doc_id`` to spread duplicate texts across tasks.
    The join shuffles the texts only if they are used downstream.
    """
    min_bits = F.array_min("bits")
    is_scorable = F.col("has_letter") & (F.size("bits") > 0)
    languages = F.lit(list(models.languages)).cast("array<string>")
    best_lang = F.element_at(languages, F.array_position("bits", min_bits).cast("int"))
    normalizer = F.aggregate(
        "bits", F.lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    output_cols = {
        "lang_pred": F.when(is_scorable, best_lang).otherwise(UNDETERMINED),
        "score": F.when(is_scorable, 1 / normalizer).otherwise(0.0),
        "bits_per_byte": F.when(is_scorable, min_bits / F.col("n_bytes")),
    }
    predictions = models.code_lengths(docs).withColumns(output_cols)
    predictions = predictions.select(
        F.col("text_key").alias(_TEXT_KEY),
        F.col("n_rows").alias("_n_rows"),
        *output_cols,
    )
    keyed = docs.drop(*output_cols).withColumn(_TEXT_KEY, text_key())
    return join_counted(
        keyed, predictions, _TEXT_KEY, "_n_rows", spread_by="doc_id"
    ).drop(_TEXT_KEY, "_n_rows")


def text_key() -> Column:
    """Return the text fingerprint used as the join key for predictions."""
    return fingerprint(["text"])


def _compute_partial_costs(docs: DataFrame, cost_table: GramCostTable) -> DataFrame:
    """Return one row per distinct text, with its frequent n-grams' costs in ``prices`` and the rest in ``unlisted``."""
    broadcast_table = docs.sparkSession.sparkContext.broadcast(vars(cost_table))

    def sum_costs(texts: pa.Array) -> dict:
        totals, missing_grams = GramCostTable(**broadcast_table.value).add_up(texts)
        return {
            "n_bytes": pc.binary_length(texts).fill_null(0),
            "has_letter": pc.match_substring_regex(texts, r"\p{L}").fill_null(False),
            "prices": _matrix_to_list_array(totals),
            "unlisted": missing_grams,
        }

    costs = with_text_columns(
        docs.select(text_key().alias("text_key"), "text"),
        sum_costs,
        _PARTIAL_COSTS_SCHEMA,
    )
    first_values = [
        F.first(name).alias(name) for name in arrow_schema(_PARTIAL_COSTS_SCHEMA).names
    ]
    return costs.groupBy("text_key").agg(F.count("*").alias("n_rows"), *first_values)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _count_grams(labelled: DataFrame, order: int) -> DataFrame:
    """Return partial counts of full-length n-grams, pre-aggregated within each task."""
    schema = arrow_schema(_COUNTS_SCHEMA)

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.rename_columns({"n_sum": "n"}).select(schema.names)

    def iter_window_counts(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for lang in batch["lang"].unique():
            for (texts,) in pieces(
                [batch["text"].filter(pc.equal(batch["lang"], lang))]
            ):
                for grams, _ in _iter_gram_windows(texts, order):
                    distinct, counts = np.unique(grams, return_counts=True)
                    yield pa.table(
                        [pa.repeat(lang, len(distinct)), distinct, counts], schema
                    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for counts in iter_window_counts(batch):
                buffer.append(counts)
                if sum(map(len, buffer)) >= _TASK_GRAMS:
                    buffer = [merge_counts(buffer)]
                    if len(buffer[0]) > _TASK_GRAMS // 2:
                        yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()
        release_memory()

    return labelled.mapInArrow(count_partition, _COUNTS_SCHEMA)


def _iter_gram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each window, yield the n-gram ending at every byte and the text boundaries within the window.

    Each text is left-padded with 0xFF, which never occurs in UTF-8.
    """
    data, bounds = text_bytes(texts)
    sliding_view = np.ndarray(len(data), ">i8", bytes(8) + data, offset=1, strides=(1,))
    for start in range(0, len(data), _WINDOW_BYTES):
        grams = sliding_view[start : start + _WINDOW_BYTES].astype(np.int64)
        for prefix_len in range(1, order + 1):
            positions = (
                bounds[:-1][np.diff(bounds) >= prefix_len] + prefix_len - 1 - start
            )
            grams[positions[(positions >= 0) & (positions < len(grams))]] |= (
                -1 << 8 * prefix_len
            )
        yield _last_bytes(grams, order + 1), np.clip(bounds - start, 0, len(grams))


def _last_bytes(grams: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    leading_one = 1 << 8 * n_bytes
    return grams & (leading_one - 1) | leading_one


def _drop_oldest_byte(grams: np.ndarray) -> np.ndarray:
    return _last_bytes(grams, np.log2(grams).astype(np.int64) // 8 - 1)
