import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from repolink.errors import InvalidSetting
from repolink.llm import packing, queries
from repolink.llm.packing import Piece, TierSettings
from repolink.llm.pieces import encode_pieces
from tests.llm.rows import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_rows, create_df


def packed(lengths, tiers):
    input_pieces = [
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]
    return list(packing.pack_stream(input_pieces, tiers))


def get_piece_lengths(sequences):
    return [[len(piece.ids) for piece in sequence] for sequence in sequences]


@pytest.fixture(scope="module")
def encode(byte_tokenizer):
    tokenizer = Tokenizer.from_buffer(byte_tokenizer)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@given(
    st.lists(st.integers(1, 70), max_size=60),
    st.sampled_from([(16,), (4, 8, 16), (3, 20)]),
    st.integers(20, 400),
)
@settings(max_examples=300, deadline=None)
def test_packs_each_token_once_and_only_last_sequence_is_partial(
    lengths, windows, pool_tokens
):
    sequences = packed(lengths, TierSettings(windows, pool_tokens=pool_tokens))
    pieces = [piece for sequence in sequences for piece in sequence]
    ids = sorted((piece.doc_id, token_id) for piece in pieces for token_id in piece.ids)
    assert ids == [
        (doc_id, token_id)
        for doc_id, length in enumerate(lengths)
        for token_id in range(length)
    ]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    sizes = list(map(sum, get_piece_lengths(sequences)))
    assert set(sizes[:-1]) <= set(windows) and all(
        size <= windows[-1] for size in sizes
    )


def test_shorter_tiers_fill_long_windows_and_leftovers_stay_in_their_tier():
    sequences = packed([3, 11, 6, 5, 2, 1, 19, 1], TierSettings((4, 8, 16)))
    assert get_piece_lengths(sequences) == [[16], [11, 5], [6, 2], [3, 1], [3, 1]]


def test_short_document_is_split_to_fill_multiple_gaps():
    sequences = packed([15, 15, 15, 4, 4], TierSettings((4, 16)))
    assert get_piece_lengths(sequences) == [[15, 1], [15, 1], [15, 1], [4], [1]]
    assert len({sequence[1].doc_id for sequence in sequences[:3]}) == 1


def test_packed_sequences_query_matches_tokenizer_ids(spark, sample, texts, encode):
    pieces_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in queries.packed_sequences(spark, sample).orderBy("start").collect():
        pieces_by_doc[piece.doc_id].append(piece)
        spans_by_sequence[piece.sequence_id, piece.window].append(
            (piece.offset, piece.length)
        )
    assert pieces_by_doc.keys() == texts.keys()
    for doc_id, pieces in pieces_by_doc.items():
        ids = np.array(encode(texts[doc_id]), "<u4")
        bounds = list(accumulate((piece.length for piece in pieces), initial=0))
        assert [*(piece.start for piece in pieces), len(ids)] == bounds
        for piece in pieces:
            checksum = zlib.crc32(ids[piece.start :][: piece.length])
            assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(ids))

    gaps = []
    for (_, window), spans in spans_by_sequence.items():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1]))
        gaps.append(window - sum(lengths))
    assert min(gaps) == 0 and np.count_nonzero(gaps) <= 1
    assert {window for _, window in spans_by_sequence} == {256, 512, 1024}


def test_packs_all_edge_case_documents(spark, byte_tokenizer, encode):
    tiers = TierSettings((8, 64), pool_tokens=64)
    sequences = packing.pack_documents(
        documents(spark, EDGE_CASE_DOCUMENTS), byte_tokenizer, 0, tiers
    )
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, int(token_id))
        for piece in packing.explode_pieces(sequences).collect()
        for position, token_id in enumerate(
            np.frombuffer(piece.ids, "<u4"), piece.start
        )
    )
    assert actual == Counter(
        (doc_id, len(ids), position, token_id)
        for doc_id, text in EDGE_CASE_DOCUMENTS
        for ids in [encode(text)]
        for position, token_id in enumerate(ids)
    )
    assert sequences.select("sequence_id").distinct().count() == sequences.count()


def test_steps_balance_tokens_and_cost_across_devices(spark):
    rows = [(i, 4 if i < 35 else 16, i * 37 % 101) for i in range(42)]
    sequences = create_df(spark, rows, "sequence_id bigint, window int, cost bigint")
    steps = packing.balance_steps(sequences, TierSettings((4, 16), devices=2))
    assignments = steps.join(sequences.drop("window"), "sequence_id").toPandas()
    for window, device_order in {4: [0, 1, 1, 0] * 2, 16: [0, 1]}.items():
        tier = assignments[assignments.window == window].sort_values(
            "cost", ascending=False
        )
        expected = [divmod(rank, len(device_order)) for rank in range(len(tier))]
        assert list(zip(tier.step, tier.device)) == [
            (step, device_order[slot]) for step, slot in expected
        ]


def test_empty_input(spark, byte_tokenizer):
    sequences = packing.pack_documents(documents(spark, []), byte_tokenizer, 0)
    assert packing.balance_steps(sequences).isEmpty()


@pytest.mark.parametrize("windows", [(), (0, 4), (8, 4), (4, 4), (1 << 30,)])
def test_rejects_invalid_windows(windows):
    with pytest.raises(InvalidSetting):
        TierSettings(windows)


def test_epoch_shuffles_whole_steps_of_padded_sequences(spark, byte_tokenizer):
    tiers = TierSettings((8, 32), devices=2)
    rows = [
        *EDGE_CASE_DOCUMENTS[:-1],
        *[(n, "word " * (2 if n % 9 else 25)) for n in range(100, 400)],
    ]
    sequences = packing.pack_documents(
        documents(spark, rows).coalesce(1), byte_tokenizer, 0, tiers
    )
    sequences_by_id = {row.sequence_id: row for row in sequences.collect()}
    assert any(row.n_tokens < row.window for row in sequences_by_id.values())
    epochs = []
    for seed in (1, 2):
        steps = defaultdict(list)
        for row in packing.build_epoch_batches(
            sequences, 70_000, tiers, seed
        ).collect():
            source = sequences_by_id[row.sequence_id]
            padded = [
                *np.frombuffer(source.ids, "<u4"),
                *[70_000] * (source.window - source.n_tokens),
            ]
            assert np.frombuffer(row.ids, "<u4").tolist() == padded
            assert row.bounds == list(
                accumulate((piece.length for piece in source.pieces), initial=0)
            )
            steps[row.turn].append((row.window, row.device, row.sequence_id))
        epochs.append([sorted(steps[i]) for i in range(len(steps))])
    first, second = epochs
    assert first != second and sorted(first) == sorted(second)
    assert sorted(sequence_id for step in first for *_, sequence_id in step) == sorted(
        sequences_by_id
    )
    windows = [step[0][0] for step in first]
    assert windows == [step[-1][0] for step in first]
    assert (
        set(windows[: len(windows) // 2])
        == set(windows[len(windows) // 2 :])
        == {8, 32}
    )


def count_packed_tokens(sequences):
    return Counter(
        (piece.doc_id, position, int(token_id))
        for piece in packing.explode_pieces(sequences).collect()
        for position, token_id in enumerate(
            np.frombuffer(piece.ids, "<u4"), piece.start
        )
    )


def count_input_tokens(rows):
    return Counter(
        (doc_id, *indexed_token)
        for doc_id, ids in rows
        for indexed_token in enumerate(ids or [])
    )


def test_pack_ids_accepts_sentencepiece_ids(spark, piece_model):
    encoded = encode_pieces(documents(spark, EDGE_CASE_DOCUMENTS), piece_model)
    sequences = packing.pack_ids(encoded.repartition(3), TierSettings((8, 64)))
    reference = SentencePieceProcessor(model_proto=piece_model)
    expected = [
        (doc_id, reference.encode(text or "", add_eos=True))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert count_packed_tokens(sequences) == count_input_tokens(expected)
    assert sequences.where("n_tokens < window").count() <= 1


def test_pack_ids_skips_null_and_empty_arrays_and_raises_on_invalid_ids(spark):
    schema = "doc_id bigint, ids array<bigint>"
    rows = [(1, None), (2, []), (3, [0, 2**32 - 1]), (None, None), (None, [7])]
    assert count_packed_tokens(
        packing.pack_ids(create_df(spark, rows, schema))
    ) == count_input_tokens(rows)
    assert packing.pack_ids(create_df(spark, [], schema)).isEmpty()
    for invalid_id in (None, -1, 2**32):
        with pytest.raises(PythonException, match="beyond 32 bits"):
            packing.pack_ids(create_df(spark, [(1, [5, invalid_id])], schema))


def test_tier_usage_reports_padding_splits_and_idle_time(spark):
    tiers = TierSettings((4, 8), devices=2)
    docs = create_df(
        spark, [(1, [1] * 14), (2, [2] * 2), (3, [3] * 3)], "doc_id int, ids array<int>"
    )
    usage = packing.summarize_tier_usage(
        packing.pack_ids(docs.coalesce(1), tiers), tiers
    )
    # The long windows hold 8 and 6 + 2 tokens; the single short window leaves one device idle.
    assert_rows(
        usage, [(8, 1, 2, 16, 0, 1, 1 - (64 + 40) / 128), (4, 1, 1, 3, 1, 0, 0.5)]
    )
