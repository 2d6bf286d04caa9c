import hashlib
import random
import struct
import time
import tracemalloc
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import bpe
from orderloom.llm.bpe import (
    SPLIT_PATTERN,
    Codec,
    decode_ids,
    encode_texts,
    read_ranks,
    vocabulary_tables,
)
from orderloom.llm.queries import VOCABULARY, token_digests
from tests.building import create_df
from tests.comparing import assert_same_rows, fetch_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)


def create_reference_encoder(name: str = VOCABULARY):
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(name), special_tokens={}
    )


@pytest.fixture(scope="module", params=[VOCABULARY, "byte_bpe_multi_50k.tiktoken"])
def assert_agrees(request):
    codec = Codec(*vocabulary_tables(read_ranks(request.param)), SPLIT_PATTERN)
    reference = create_reference_encoder(request.param)

    def check(texts):
        ids = codec.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]

    return check


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("abes 't\n0-=.é", max_size=60), max_size=5))
def test_codec_matches_tiktoken(assert_agrees, texts):
    assert_agrees(texts)


def test_pretokenization_matches_tiktoken_for_assigned_code_points(assert_agrees):
    characters = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    ]
    assert_agrees(
        [
            "".join(f"{c}'s \n\n{c}" for c in characters[start::50])
            for start in range(50)
        ]
    )


def test_long_words_encode_correctly_in_linear_time_with_full_cache(
    assert_agrees, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 1000)
    rng = random.Random(1)
    start_time = time.process_time()
    assert_agrees(
        [
            "a" * 50_001,
            "-" * 20_003,
            " " * 9_999,
            "".join(rng.choices("etaoinshr", k=50_000)),
        ]
    )
    assert time.process_time() - start_time < 20


def test_long_pieces_are_not_cached():
    cache = bpe._BoundedCache(len)
    assert (cache["short"], cache["x" * 1000]) == (5, 1000) and list(cache) == ["short"]


def test_cache_memory_is_bounded_with_large_entries():
    cache = bpe._BoundedCache(lambda piece: piece.encode() * 4)
    tracemalloc.start()
    try:
        for piece in (f"{i}{'東' * 120}" for i in range(100_000)):
            assert cache[piece] == piece.encode() * 4
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 70 << 20 and len(cache) > 1000


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(random.Random(2), 200_000, "cc"),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts + [{"doc_id": None, "text": "twice"}] * 2),
        "token_ids",
        "decoded",
    )
    ranks = read_ranks(VOCABULARY)
    reference = create_reference_encoder()
    rows = decode_ids(encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert (
            row.token_ids == reference.encode_ordinary(row.text or "")
            and row.decoded == (row.text or "").encode()
        )


def test_invalid_utf8_round_trips(spark):
    # The corrupted text is synthetic test data.
    invalid_df = spark.sql("SELECT string(X'61FF20C362') AS text")
    ranks = read_ranks(VOCABULARY)
    assert (
        decode_ids(encode_texts(invalid_df, ranks), ranks).first().decoded
        == b"a\xff \xc3b"
    )


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[64, 65], [], None, [64, None], [-1], [50256]]
    decoded_df = decode_ids(
        create_df(spark, "token_ids array<int>", [(ids,) for ids in id_lists]),
        read_ranks(VOCABULARY),
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_handles_empty_input_and_rejects_invalid_vocabularies(spark):
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    assert (
        encode_texts(create_documents_df(spark, []), single_byte_ranks).collect() == []
    )
    for ranks in ({b"a": 0}, {**single_byte_ranks, b"abc": 256}):
        with pytest.raises(ValueError, match="token"):
            vocabulary_tables(ranks)


def test_job_digests_match_reference(spark, data_dir):
    reference = create_reference_encoder()
    expected = []
    for doc in fetch_rows(data_dir, "FROM documents"):
        ids = reference.encode_ordinary(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(token_digests(spark, data_dir), expected)
