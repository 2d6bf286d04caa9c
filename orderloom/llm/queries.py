"""Jobs that run each operator on a data directory with production settings."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.bpe import read_ranks, round_trip
from orderloom.llm.embedding_dedup import find_near_duplicate_vectors
from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.language_id import identify_languages, train_language_models
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.mixing import MixConfig, Source, mix_sources, word_count
from orderloom.llm.quality import CoTraining
from orderloom.llm.sharding import assign_shards, shard_for_key
from orderloom.llm.substring_dedup import SubstringDedup
from orderloom.llm.top_k import quantize, search_top_k
from orderloom.sources.tables import load_for_parsing, load_table
from orderloom.sources.workspace import materialize

VOCABULARY = "byte_bpe_50k.tiktoken"


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, itertools.cycle((1, 2, 3))))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language models on the training split and predict the language of every document."""
    docs = load_for_parsing(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    predictions = identify_languages(
        docs, train_language_models(docs.where("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the training labels and all unlabelled documents, then score every document."""
    docs = load_for_parsing(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels")
    return (
        CoTraining()
        .classify(docs, labels.where(~is_held_out()))
        .withColumn("held_out", is_held_out())
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings at cosine similarity >= 0.93 and mark the first in each cluster as kept."""
    return find_near_duplicate_vectors(
        load_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its shard after growing to ``n_shards + 1``."""
    docs = load_table(spark, data_dir, "documents").fillna("", ["text"])
    manifest = docs.selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(manifest, n_shards).withColumn(
        "grown_shard", shard_for_key("doc_id", n_shards + 1)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses detected by name or notice text."""
    return scan_licenses(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.first_word) AS first_word",
        "array_max(phrases.first_word) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantized inner product, excluding self-matches."""
    quantized_df = quantize(load_table(spark, data_dir, "embeddings"))
    return search_top_k(quantized_df.where("vec_id % 50 = 0"), quantized_df, k=5)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.9 on three-word shingles."""
    return JaccardJoin(shingle_words=3, threshold=0.9).components(
        load_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix with rotating source weights."""
    docs = load_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    return mix_sources(sizes, MixConfig(rotating_weights)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning checksums of the token ids and the decoded bytes."""
    return round_trip(
        load_for_parsing(spark, data_dir, "documents"), read_ranks(VOCABULARY)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and list the removed passages."""
    deduplicated_df = SubstringDedup().remove(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.selectExpr(
        "doc_id", "size(passages) AS n_passages", "n_removed_words", "passages", "text"
    )


# DuckDB reference queries, used only by tests to compute expected results for the jobs above.

_LOWER_CASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_IS_FINITE = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE {_IS_FINITE} AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS root FROM embeddings
    UNION SELECT other, root FROM reached JOIN links USING (vec_id) WHERE root < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(root) AS component_id, min(root) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

LICENSE_PHRASES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), phrases(label, phrase) AS (
    VALUES ('mit', ['mit', 'license']), ('apache', ['apache', 'license']), ('gpl', ['general', 'public', 'license'])
), places AS (
    SELECT doc_id, label, unnest(list_filter(range(len(words)), lambda i: words[i + 1 : i + len(phrase)] = phrase)) AS i
    FROM texts, phrases
)
SELECT doc_id, len(words) AS n_words, count(i) AS n_base, min(i) AS first_word, max(i) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY ALL
"""

NEAREST_EMBEDDINGS_SQL = f"""
WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings WHERE {_IS_FINITE}
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM quantized q JOIN quantized c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

DOCUMENT_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 2, 1)), lambda i: array_to_string(words[i + 1 : i + 3], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT p.doc_id, other FROM pairs p JOIN sizes a ON a.doc_id = p.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n + b.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS root FROM documents
    UNION SELECT other, root FROM reached JOIN links USING (doc_id) WHERE root < other
)
SELECT doc_id, n AS n_shingles, min(root) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""
