import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from repolink.errors import InvalidInput
from repolink.llm import file_sets, pfor, queries, token_files
from repolink.llm.documents import sizes_to_offsets
from repolink.llm.token_format import TokenReader, TokenWriter
from repolink.llm.word_cache import WordCache
from tests.llm.rows import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXT_STRATEGY,
    documents,
)
from tests.support import assert_rows, spark_settings


@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 300)), max_size=6),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0, 1000),
)
@settings(deadline=None)
def test_pfor_blocks_round_trip(segments, percentile, seed):
    rng = np.random.default_rng(seed)
    parts = [
        rng.integers(0, 2**bits, count, np.uint32)
        for bits, count in [(0, 0), *segments]
    ]
    values = np.concatenate(parts)
    data, sizes = pfor.encode(values, percentile)
    assert (
        pfor.decode(data, sizes_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_pfor_block_matches_hand_computed_bytes():
    values = np.tile(np.array([1000, 1001], np.uint32), 128)
    values[4] = 1000 + 0x2468
    data, sizes = pfor.encode(values)
    header = (1000).to_bytes(4, "little") + bytes([1, 1, 2])
    assert data.tobytes() == header + bytes([0b01010101] * 32) + bytes([4, 0x34, 0x12])
    assert sizes.tolist() == [42]


@pytest.fixture
def stored():
    """Return the bytes and token IDs of a token file with three documents."""
    ids = np.random.default_rng(0).zipf(1.3, 2000).clip(max=2**32 - 1).astype(np.uint32)
    writer = TokenWriter(stream := pa.BufferOutputStream())
    writer.add(pa.array([None, 7]), ids[:300], np.array([0, 1, 300]))
    writer.add(pa.array([8]), ids[300:], np.array([0, 1700]))
    writer.finish()
    return stream.getvalue().to_pybytes(), ids


def test_reads_arbitrary_token_ranges_using_index(stored):
    content, ids = stored
    reader = TokenReader(pa.BufferReader(content))
    for start, stop in [
        (0, 0),
        (0, 2000),
        (255, 257),
        (256, 512),
        (1999, 2000),
        (2000, 2000),
    ]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.ids(0, 2001)


def test_detects_corrupted_files(stored):
    content, _ = stored
    # Simulate corruption with truncation and bit flips.
    flipped = [
        content[:pos] + bytes([content[pos] ^ 1]) + content[pos + 1 :]
        for pos in (0, 4, 9, -40)
    ]
    for corrupted in [b"", content[:-1], content[1:], *flipped]:
        with pytest.raises(InvalidInput):
            list(TokenReader(pa.BufferReader(corrupted)).documents())


@pytest.fixture(scope="module", params=[False, True], ids=["cut", "whole"])
def tokenizers(request, byte_tokenizer):
    config = json.loads(byte_tokenizer)
    config["pre_tokenizer"]["add_prefix_space"] = request.param
    tokenizer_json = json.dumps(config).encode()
    return token_files.cached_tokenizer(tokenizer_json), Tokenizer.from_buffer(
        tokenizer_json
    )


@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
@settings(max_examples=500, deadline=None)
def test_word_cache_matches_uncached_tokenizer(tokenizers, texts):
    cache, reference = tokenizers
    ids, bounds = cache.encode([text.encode() for text in texts])
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_full_cache_does_not_evict_existing_words():
    cache_misses = []

    def tokenize(texts):
        cache_misses.extend(texts)
        return [[1 + len(word) for word in text.split()] for text in texts]

    cache = WordCache(
        tokenize, lambda data: data[1:] == ord(" "), np.arange(5), max_bytes=60
    )
    encoded = [
        cache.encode([text])[0].tolist() for text in (b" a bb a", b" bb ccc", b" a ccc")
    ]
    assert encoded == [[2, 3, 2], [3, 4], [2, 4]]
    assert cache_misses == [b" a bb", b" ccc", b" ccc"]


def test_token_stream_matches_tokenizer_in_doc_id_order(
    spark, sample, texts, byte_tokenizer
):
    reference = Tokenizer.from_buffer(byte_tokenizer)
    token_lists = [
        [*reference.encode(text, add_special_tokens=False).ids, 2]
        for text in texts.values()
    ]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, ids, start in zip(
            texts, token_lists, accumulate(map(len, token_lists), initial=0)
        )
    ]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(queries.token_file_round_trip(spark, sample), expected)


def test_edge_case_documents_round_trip_across_multiple_files(
    spark, tmp_path, byte_tokenizer
):
    input_rows = EDGE_CASE_DOCUMENTS + [(9, LONG_TEXT)] * 6 + [(9, LONG_TEXT * 6)]
    docs = documents(spark, input_rows)
    output_dir = str(tmp_path)
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        token_files.write_token_files(
            docs, output_dir, byte_tokenizer, 2**32 - 1, file_tokens=1000
        )
    assert file_sets.read_file_manifest(spark, output_dir).count() > 1

    rows = sorted(
        token_files.read_token_files(spark, output_dir).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -8,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        7,
        7,
    ] + [9] * 8
    assert [row.start for row in rows] == sizes_to_offsets(
        [row.n_tokens for row in rows]
    )[:-1].tolist()
    reference = Tokenizer.from_buffer(byte_tokenizer)
    token_lists = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    assert {ids.pop() for ids in token_lists} == {2**32 - 1}
    decoded = reference.decode_batch(token_lists, skip_special_tokens=False)
    actual = {(row.doc_id, text) for row, text in zip(rows, decoded)}
    assert actual == {(doc_id, text or "") for doc_id, text in input_rows}


def test_empty_input(spark, tmp_path, byte_tokenizer):
    token_files.write_token_files(
        documents(spark, []), str(tmp_path), byte_tokenizer, end_id=2
    )
    assert token_files.read_token_files(spark, str(tmp_path)).isEmpty()
