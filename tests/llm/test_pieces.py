"""Test n-best segmentation against brute-force enumeration, and lossless encode/decode."""

import math
import random
import struct
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_compact, col, concat
from sentencepiece import SentencePieceProcessor

from staffledger.llm import queries
from staffledger.llm.piece_lattice import SCORE_UNIT, Lattice
from staffledger.llm.pieces import (
    decode_pieces,
    encode_pieces,
    load_piece_model,
    segmentation,
)
from tests.llm.corpus import documents, generate_text
from tests.support import to_multiset, collect_by_key, make_dataframe, collect_rows


@pytest.fixture(scope="module")
def model():
    return load_piece_model(queries.get_tokenizer_path(queries.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )


def enumerate_segmentations(processor, text):
    """Yield every segmentation of a normalised text as a list of piece ids."""
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        head = [processor.piece_to_id(text[:end])]
        if head == [processor.unk_id()]:
            if end > 1:
                continue
            head = [
                processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            ]
        yield from (
            head + rest for rest in enumerate_segmentations(processor, text[end:])
        )


def score_segmentation(model, processor, path, bpe_ids):
    """Sum the log-probabilities of the pieces in ``path`` and ``bpe_ids``, counting shared edges once."""

    def byte_length(piece_id):
        piece = processor.id_to_piece(piece_id).replace("▁", " ")
        return 1 if processor.is_byte(piece_id) else len(piece.encode())

    edges = {
        edge
        for ids in (path, bpe_ids)
        for edge in zip(accumulate(map(byte_length, ids)), ids)
    }
    return sum(model.scores[piece_id] for _, piece_id in edges)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("aeinrst  .-=\né天", min_size=1, max_size=60) | st.text(min_size=1))
def test_best_path_matches_sentencepiece(model, processor, text):
    best_paths, _, _ = Lattice(model, pa.array([model.normalize(text)])).best_paths()
    assert best_paths[0].as_py() == processor.encode(text)


@settings(deadline=None, database=None)
@given(st.lists(st.text("thering é①.", min_size=1, max_size=9), min_size=1, max_size=4))
def test_a_star_enumerates_all_paths_by_descending_score(model, processor, words):
    lattice = Lattice(model, pa.array(words))
    best_paths, best_scores, score_gaps = lattice.best_paths()
    for i, word in enumerate(words):
        scores, paths = zip(*lattice.paths(i))
        assert sorted(paths) == sorted(
            enumerate_segmentations(processor, word.replace(" ", "▁"))
        )
        assert list(scores) == [
            score_segmentation(model, processor, path, paths[0]) for path in paths
        ]
        assert list(scores) == sorted(scores, reverse=True)
        assert (best_paths[i].as_py(), best_scores[i]) == (paths[0], scores[0])
        assert len(paths) == 1 or score_gaps[i] == scores[0] - scores[1]


def test_n_best_matches_brute_force(spark, model, processor):
    texts = dict(
        enumerate(["there in it", "to be to be", "a", "....... !", "né①\n  x"])
    )
    ranks = range(1, 8)
    encoded_df = encode_pieces(documents(spark, texts), model, n_best=len(ranks))
    scores_col = concat(array("score"), "alternatives.score")
    paths_col = array_compact(array(*map(segmentation, ranks)))
    for doc_id, scores, paths in collect_rows(
        encoded_df, "doc_id", scores_col, paths_col
    ):
        all_paths = list(
            enumerate_segmentations(processor, processor.normalize(texts[doc_id]))
        )
        bpe_ids = processor.encode(texts[doc_id])
        expected = [
            score_segmentation(model, processor, path, bpe_ids) * SCORE_UNIT
            for path in all_paths
        ]
        assert paths[0] == bpe_ids
        assert scores == sorted(expected, reverse=True)[: len(ranks)]
        assert scores == [
            score_segmentation(model, processor, path, bpe_ids) * SCORE_UNIT
            for path in paths
        ]
        assert len(set(map(tuple, paths))) == len(paths)
        assert all(path in all_paths for path in paths)


def write_unigram_model(path, scores):
    """Write a synthetic unigram model from a piece-to-score mapping and return its path."""

    def serialize_piece(piece, score, piece_type=1):
        """Serialise a piece in the model file's protobuf format. Type 2 is the unknown piece."""
        data = piece.encode()
        fields = struct.pack(
            f"<BB{len(data)}sBfBB", 0x0A, len(data), data, 0x15, score, 0x18, piece_type
        )
        return bytes([0x0A, len(fields)]) + fields

    path.write_bytes(
        serialize_piece("<unk>", 0, 2)
        + b"".join(serialize_piece(*item) for item in scores.items())
    )
    return path


def test_tie_break_prefers_shorter_final_piece(tmp_path):
    scores = {"▁": -1.5, "a": -2.5, "b": -2.5, "c": -2.5, "ab": -1.5, "bc": -1.5}
    tied_model = load_piece_model(
        str(write_unigram_model(tmp_path / "tied.model", scores))
    )
    (best_score, best_path), (second_score, second_path), _ = Lattice(
        tied_model, pa.array(["abc"])
    ).paths(0)
    segmentations = [
        [list(scores)[piece_id - 1] for piece_id in path]
        for path in (best_path, second_path)
    ]
    assert best_score == second_score and segmentations == [["ab", "c"], ["a", "bc"]]


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    rng = random.Random(1)
    pieces = "▁ a b c ▁a ab bc ▁ab abc ca ▁c cab".split()
    path = write_unigram_model(
        tmp_path / "unigram.model", {p: -rng.uniform(1, 6) for p in pieces}
    )
    texts = dict(enumerate(["abc", "abca  cb", "bcab x abb"]))
    encoded_df = encode_pieces(
        documents(spark, texts), load_piece_model(str(path)), n_best=3
    )
    reference_processor = SentencePieceProcessor(model_file=str(path))
    assert collect_by_key(
        encoded_df, "doc_id", array(*map(segmentation, (1, 2, 3)))
    ) == {
        doc_id: reference_processor.nbest_encode(text, nbest_size=3)
        for doc_id, text in texts.items()
    }


def test_converts_merge_ranks_to_log_probabilities(model, processor):
    frequent, rare = (
        model.scores[processor.piece_to_id(piece)] for piece in ("▁the", "▁Harbor")
    )
    assert frequent > rare
    assert sum(math.exp(score * SCORE_UNIT) for score in model.scores) == pytest.approx(
        1, abs=1e-3
    )


def test_edge_case_rows_round_trip(spark, model, processor):
    texts = ["", " ", "  a\tb \r\n", "<s>\x00😀", " " * 100, "z" * 5000]
    texts += [generate_text(300_000, 1), "天气很好" * 100_000]
    rows = [*enumerate(texts), (None, None), (7, "twice"), (7, "twice")]
    encoded_df = encode_pieces(documents(spark, rows), model)
    actual = collect_rows(
        encoded_df, "doc_id", decode_pieces(col("ids"), model), "ids", "round_trip"
    )
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert all(
        round_trip and processor.decode(ids) == text
        for _, text, ids, round_trip in actual
    )
    assert all(ids == processor.encode(text) for _, text, ids, _ in actual)


def test_literal_space_marker_is_flagged_as_failing_round_trip(spark, model):
    assert collect_rows(
        encode_pieces(documents(spark, {1: "a▁b"}), model), "round_trip"
    ) == [(False,)]


def test_decodes_null_special_and_invalid_ids(spark, model, processor):
    hello_ids = processor.encode("hello")
    id_lists = [
        None,
        [1, *hello_ids, 2],
        [*hello_ids, None],
        [*hello_ids, 10**6],
        [processor.piece_to_id("<0xE2>")],
    ]
    ids_df = make_dataframe(spark, "ids array<int>", [(ids,) for ids in id_lists])
    decoded = [
        text for (text,) in collect_rows(ids_df, decode_pieces(col("ids"), model))
    ]
    assert decoded == ["", "hello", "hello ⁇ ", "hello ⁇ ", "\N{REPLACEMENT CHARACTER}"]


def test_empty_input(spark, model):
    assert encode_pieces(documents(spark, []), model).isEmpty()


def test_standard_query_matches_sentencepiece(spark, small_dir, processor):
    texts = collect_by_key(
        queries.read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    encoded = collect_by_key(
        queries.piece_segmentations(spark, small_dir), "doc_id", "ids"
    )
    assert {doc_id: processor.decode(ids) for doc_id, ids in encoded.items()} == texts
    assert encoded == {doc_id: processor.encode(text) for doc_id, text in texts.items()}
