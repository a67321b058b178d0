"""Test token counts and SentencePiece ids against the reference tokenizer libraries."""

from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from kithgraph.llm import jobs
from kithgraph.llm.sentence_pieces import (
    AhoCorasickAutomaton,
    PieceCodec,
    decode_pieces,
    encode_pieces,
)
from kithgraph.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from kithgraph.llm.vocabulary import (
    ByteBPEVocabulary,
    SentencePieceVocabulary,
    WordEncoder,
    load_vocabulary,
    tokenizer_path,
)
from tests.llm.support import make_edge_case_texts, documents, prose
from tests.support import physical_plan, read_rows, rows_of

TEXTS = [*make_edge_case_texts(4000), *map(prose, range(20)), "a ▁b"]
EDGE_CASE_ROWS = [
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, "same"),
    (3, "same"),
    (4, prose(4, 400_000)),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(jobs.PIECE_TOKENIZER))


def test_sentencepiece_counts_and_ids_match_reference(piece_vocabulary, library):
    expected = library.encode(TEXTS)
    assert TokenCounter(piece_vocabulary)(pa.array(TEXTS)).tolist() == list(
        map(len, expected)
    )
    ids = PieceCodec(piece_vocabulary).encode(pa.array(TEXTS))
    assert ids.to_pylist() == expected
    assert piece_vocabulary.decode(ids).to_pylist() == library.decode(expected)


def test_byte_level_counts_and_ids_match_reference(byte_vocabulary):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.BYTE_TOKENIZER))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in TEXTS]
    assert TokenCounter(byte_vocabulary)(pa.array(TEXTS)).tolist() == list(
        map(len, expected)
    )
    pre_tokens = byte_vocabulary.pre_tokens(pa.array(TEXTS))
    assert WordEncoder(byte_vocabulary.merge)(pre_tokens).to_pylist() == expected


def test_unigram_segmentation_score_matches_reference():
    unigram_override = b"\x12\x02\x18\x01"
    model_proto = (
        Path(tokenizer_path(jobs.PIECE_TOKENIZER)).read_bytes() + unigram_override
    )
    vocabulary = SentencePieceVocabulary(model_proto)
    texts = [prose(seed, 5) + " 😀𝔘" for seed in range(200)]
    results = PieceCodec(vocabulary).round_trip(pa.array(texts)).to_pylist()
    for result, expected_ids in zip(
        results, SentencePieceProcessor(model_proto=model_proto).encode(texts)
    ):
        score, expected_score = (
            sum(vocabulary.scores[i] for i in ids)
            for ids in (result["ids"], expected_ids)
        )
        assert result["lossless"] and score == expected_score


def test_automaton_output_links_include_all_suffix_matches():
    automaton = AhoCorasickAutomaton({"she": 0, "he": 1, "e": 2, "ushers": 3})
    state = 0
    for character in "ushe":
        state = automaton.step(state, character)
    assert automaton.output[state] == (0, 3, (1, 2, (2, 1, None)))


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token():
    token_to_id = {
        token: i for i, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(
        models.BPE(token_to_id, [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    vocabulary = ByteBPEVocabulary(tokenizer.to_str())
    assert find_single_token_strings(vocabulary) == ["a", "b", "c", "bc", "ab"]
    assert TokenCounter(vocabulary)(pa.array(["abc", "ab"])).tolist() == [2, 1]


def test_single_token_words_are_counted_without_merging(piece_vocabulary, monkeypatch):
    merged_words = []
    original_merge = piece_vocabulary.merge
    monkeypatch.setattr(
        piece_vocabulary,
        "merge",
        lambda words: merged_words.extend(words) or original_merge(words),
    )
    counter = TokenCounter(piece_vocabulary)
    merged_words.clear()
    counter(pa.array(["the house of thanedble and the garden"]))
    assert merged_words == ["▁thanedble"]


def test_rejects_tokenizer_that_cannot_split_text_safely():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(tokenizer_path("word_bpe_49k.json"))


def test_count_tokens_handles_edge_case_rows(spark, piece_vocabulary, library):
    counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS), piece_vocabulary)
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert rows_of(counts_df) == [
        (i, len(t.encode()), len(library.encode(t))) for i, t in texts
    ]
    assert count_tokens(documents(spark, []), piece_vocabulary).isEmpty()


def test_encode_decode_round_trip_handles_edge_case_rows(
    spark, piece_vocabulary, library
):
    rows = [*EDGE_CASE_ROWS, (5, "ab" * 20_000), (6, "a▁b")]
    encoded_df = encode_pieces(documents(spark, rows), piece_vocabulary)
    assert rows_of(encoded_df) == [
        (i, library.encode(text or ""), i != 6) for i, text in rows
    ]
    decoded = rows_of(decode_pieces(encoded_df, piece_vocabulary))
    assert decoded == [(i, (text or "").replace("▁", " ")) for i, text in rows]
    assert encode_pieces(documents(spark, []), piece_vocabulary).isEmpty()


def test_decode_skips_null_and_control_ids(spark, piece_vocabulary, library):
    ids = [
        None,
        [],
        [1, *library.encode("ok"), None, 2],
        [library.piece_to_id("<0xFF>")],
    ]
    encoded_df = spark.createDataFrame(pa.table({"doc_id": range(4), "ids": ids}))
    decoded = rows_of(decode_pieces(encoded_df, piece_vocabulary))
    assert decoded == list(enumerate(["", "", "ok", "\ufffd"]))


def test_jobs_match_reference_on_sample_data_in_single_pass(spark, small_dir, library):
    docs = sorted(read_rows(small_dir, "documents", "doc_id", "text"))
    expected_ids = [library.encode(text) for _, text in docs]
    counts_df = jobs.token_counts(spark, small_dir)
    encoded_df = jobs.sentence_piece_ids(spark, small_dir)
    for plan in map(physical_plan, (counts_df, encoded_df)):
        assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
    assert rows_of(counts_df) == [
        (i, len(text.encode()), len(ids), len(ids) > 4096)
        for (i, text), ids in zip(docs, expected_ids)
    ]
    assert rows_of(encoded_df) == [
        (i, ids, True) for (i, _), ids in zip(docs, expected_ids)
    ]
