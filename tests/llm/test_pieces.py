import hashlib
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from repolink.llm import piece_model as spec
from repolink.llm import pieces, queries
from repolink.llm.piece_model import read_fields, write_fields
from repolink.llm.pieces import PieceCodec
from tests.llm.rows import EDGE_CASE_DOCUMENTS, EDGE_CASE_TEXT_STRATEGY, documents
from tests.support import assert_rows, create_df

VARIANTS = [
    *product([None, "nmt_nfkc", "nfkc_cf"], ["", "trim", "trim suffix symbols"]),
    ("nmt_nfkc", "no_prefix unknowns"),
    ("nfkc", "unigram symbols"),
]


@pytest.fixture(scope="module", params=VARIANTS, ids=str)
def codecs(request, piece_model):
    """Return a PieceCodec and a reference SentencePieceProcessor for each sample model variant."""
    rule_name, options = request.param
    fields = list(read_fields(piece_model))
    trainer = {spec.SPACE_AS_SUFFIX: "suffix" in options}
    normalizer = {
        spec.REMOVE_EXTRA_SPACES: "trim" in options,
        spec.ADD_DUMMY_PREFIX: "no_prefix" not in options,
    }
    if rule_name:
        compiled = SentencePieceNormalizer(
            rule_name=rule_name
        ).serialized_normalizer_spec()
        normalizer[spec.CHARACTER_MAP] = dict(read_fields(compiled))[spec.CHARACTER_MAP]
    if "unigram" in options:
        trainer[spec.MODEL_TYPE] = spec.UNIGRAM
    if "symbols" in options:
        for symbol in ("<sep>", "①①", "ﬁa"):
            piece = {spec.SPELLING: symbol.encode(), spec.KIND: spec.USER_DEFINED}
            fields.append((spec.PIECES, write_fields(piece.items())))
    if "unknowns" in options:
        trainer[spec.BYTE_FALLBACK] = False
        del fields[3:259]
    # Settings that come later in the file override earlier ones.
    fields.append((spec.TRAINER, write_fields(trainer.items())))
    fields.append((spec.NORMALIZER, write_fields(normalizer.items())))
    model_proto = write_fields(fields)
    return PieceCodec(model_proto, add_end_id=False), SentencePieceProcessor(
        model_proto=model_proto
    )


@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
@settings(max_examples=150, deadline=None)
def test_ids_and_spans_match_sentencepiece(codecs, texts):
    codec, reference = codecs
    for text, encoding in zip(
        texts, codec.encode([text.encode() for text in texts]), strict=True
    ):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert encoding.ids.tolist() == expected["ids"]
        assert list(zip(encoding.begins, encoding.ends)) == expected["offsets"]


def test_model_proto_round_trip(piece_model):
    assert write_fields(read_fields(piece_model)) == piece_model
    for _, message in read_fields(piece_model):
        assert write_fields(read_fields(message)) == message


def test_supports_model_with_self_test_data(piece_model):
    sample = write_fields([(1, b"the"), (2, "\N{LOWER ONE EIGHTH BLOCK}the".encode())])
    model_proto = piece_model + write_fields([(4, write_fields([(1, sample)]))])
    (encoding,) = PieceCodec(model_proto, add_end_id=False).encode([b"the"])
    assert encoding.ids.tolist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode("the")


def test_spans_cover_source_bytes_without_gaps_or_overlap(piece_model):
    source = "é  the\n\U00010348".encode()
    (encoding,) = PieceCodec(piece_model).encode([source])
    parts = [
        source[begin:end].decode() for begin, end in zip(encoding.begins, encoding.ends)
    ]
    assert parts == ["é", " ", " the", "\n", "", "", "", "\U00010348", ""]


def test_round_trip_digests_match_sentencepiece(spark, sample, texts, piece_model):
    reference = SentencePieceProcessor(model_proto=piece_model)

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids)),
        )
        for doc_id, ids in zip(
            texts, reference.encode(list(texts.values()), add_eos=True)
        )
    ]
    assert_rows(queries.piece_round_trip(spark, sample), expected)


def test_edge_case_documents_match_sentencepiece(spark, piece_model):
    reference = SentencePieceProcessor(model_proto=piece_model)
    encoded = pieces.encode_pieces(documents(spark, EDGE_CASE_DOCUMENTS), piece_model)
    rows = pieces.decode_pieces(encoded, piece_model).toArrow().to_pylist()
    for row, (doc_id, text) in zip(rows, EDGE_CASE_DOCUMENTS, strict=True):
        ids = reference.encode(text or "", add_eos=True)
        assert (row["doc_id"], row["ids"], row["decoded"]) == (
            doc_id,
            ids,
            reference.decode(ids),
        )
        assert row["ends"][-1] == len((text or "").encode())


def test_replaces_invalid_utf8_bytes(spark, piece_model):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    encoded = pieces.encode_pieces(docs, piece_model, decode_again=True)
    assert_rows(encoded, [("a\N{REPLACEMENT CHARACTER}",)], "decoded")


def test_invalid_ids_decode_to_null(spark, piece_model):
    ids_df = create_df(
        spark,
        [(None,), ([None],), ([32_000],), ([-1],), ([],), ([2],)],
        "ids array<int>",
    )
    assert_rows(
        pieces.decode_pieces(ids_df, piece_model),
        [(None,)] * 4 + [("",)] * 2,
        "decoded",
    )


def test_empty_input(spark, piece_model):
    assert pieces.encode_pieces(documents(spark, []), piece_model).isEmpty()
