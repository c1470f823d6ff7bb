"""Test piece encoding against SentencePiece and token counts against a reference search."""

from functools import cache
from hashlib import sha256
from io import BytesIO
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

from skycurves.llm import batches, pieces, queries, token_counts
from skycurves.llm.storage import vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.tables import assert_rows, to_records

MODEL_PATH = vocabulary_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))
ENCODER = pieces.PieceEncoder(REFERENCE_TOKENIZER)
DECODER = pieces.PieceDecoder(REFERENCE_TOKENIZER)

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_eos=True)


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert pieces.merged_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert pieces.merged_symbols("aaaaa", {"aa": 1, "aaaa": 2}) == ["aaaa", "a"]
    assert pieces.merged_symbols("abc", {"abc": 1}) == ["a", "b", "c"]


@thorough_settings
@given(st.lists(st.text() | st.text("the ▁\n.é"), min_size=1))
def test_encode_matches_sentencepiece(texts):
    assert ENCODER.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


@thorough_settings
@given(
    st.lists(
        st.integers(3, 400) | st.integers(3, 31_999) | st.sampled_from([0, 28_705])
    )
)
def test_decode_matches_sentencepiece(ids):
    sequences = [[1, *ids, 2], ids, []]
    decoded = DECODER.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(sequences[0])] * 2 + [""]


def test_encode_raises_on_sentencepiece_mismatch(monkeypatch):
    monkeypatch.setattr(pieces, "merged_symbols", lambda word, costs: list(word))
    with pytest.raises(ValueError, match="sentencepiece encodes"):
        pieces.PieceEncoder(REFERENCE_TOKENIZER).encode(pa.array(["together"]))


def test_many_uncached_words_use_batch_merge(monkeypatch):
    merge_calls = []
    original_merge = pieces.merged_symbols
    text = generate_text(5, 5000)

    def spy_merge(word, costs):
        merge_calls.append(word)
        return original_merge(word, costs)

    monkeypatch.setattr(pieces, "merged_symbols", spy_merge)
    assert pieces.PieceEncoder(REFERENCE_TOKENIZER).encode(
        pa.array([text])
    ).to_pylist() == [library_ids(text)]
    assert len(merge_calls) < len(set(text.split())) / 20


def test_batch_merge_raises_on_sentencepiece_mismatch(monkeypatch):
    monkeypatch.setattr(
        pieces.BatchMerger,
        "_openings",
        lambda self, code_points, lengths: code_points >= 0,
    )
    words = " ".join(f"together{i}" for i in range(100))
    with pytest.raises(ValueError, match="sentencepiece encodes '▁together0'"):
        pieces.PieceEncoder(REFERENCE_TOKENIZER).encode(pa.array([words]))


@thorough_settings
@given(st.dictionaries(st.text("aé🙂", min_size=2, max_size=4), st.integers(0, 3)))
def test_batch_merge_matches_per_word_merge(costs):
    words = [
        "".join(chars) for size in (1, 4, 5) for chars in product("aé🙂", repeat=size)
    ]
    expected = [pieces.merged_symbols(word, costs) for word in words]
    assert pieces.BatchMerger(costs).merged(words).to_pylist() == expected


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_batch_encoding_handles_unknown_characters(byte_fallback):
    model = BytesIO()
    SentencePieceTrainer.train(
        sentence_iterator=iter(generate_text(0, 2000).splitlines()),
        model_writer=model,
        model_type="bpe",
        vocab_size=400,
        byte_fallback=byte_fallback,
        minloglevel=2,
    )
    # Generate synthetic garbled text.
    fragments = [*"  \n\x00é漢🙂▁", "ba", "ling", "the"]
    indices = np.random.default_rng(0).integers(0, len(fragments), (20, 3000))
    texts = ["".join(fragments[i] for i in row) for row in indices]
    for tokenizer in (
        REFERENCE_TOKENIZER,
        SentencePieceProcessor(model_proto=model.getvalue()),
    ):
        actual = pieces.PieceEncoder(tokenizer).encode(pa.array(texts))
        assert actual.to_pylist() == tokenizer.encode(texts, add_eos=True)


@thorough_settings
@given(st.lists(st.text() | st.text("a ▁▂\n")))
def test_splits_text_before_each_run_of_spaces(texts):
    actual = pieces.split_normalised_words(
        REFERENCE_TOKENIZER, pa.array(texts, pa.string())
    )
    assert actual.to_pylist() == [
        pieces.WORD.findall(REFERENCE_TOKENIZER.normalize(text)) for text in texts
    ]


def test_resetting_full_word_cache_preserves_results(monkeypatch):
    monkeypatch.setattr(batches, "LEXICON_WORDS", 2)
    for text in ("one two three", "three four five", "one"):
        assert ENCODER.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_encodes_and_decodes_edge_case_rows(spark):
    encoded = pieces.encode(documents(spark, EDGE_CASE_ROWS), MODEL_PATH)
    expected = [(doc_id, library_ids(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_rows(encoded, expected)
    assert_rows(
        pieces.decode(encoded, MODEL_PATH),
        [(doc_id, REFERENCE_TOKENIZER.decode(ids)) for doc_id, ids in expected],
    )


def test_decodes_null_and_out_of_range_ids(spark):
    rows = [(1, None), (2, [None, 272]), (3, [-1, 32_000])]
    decoded = pieces.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), MODEL_PATH
    )
    assert_rows(decoded, [(1, ""), (2, "the"), (3, REFERENCE_TOKENIZER.decode([0, 0]))])


def test_corpus_round_trip_digests_match_sentencepiece(spark, small):
    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    docs = to_records(pq.read_table(f"{small}/documents.parquet"))
    encoded = [(doc["doc_id"], library_ids(doc["text"])) for doc in docs]
    expected = [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(REFERENCE_TOKENIZER.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_rows(queries.piece_round_trip(spark, small), expected)


def test_trie_shares_nodes_for_common_prefixes(monkeypatch):
    trie = token_counts.ForwardTrie(
        {"a": -1.0, "b": -1.0, "ab": -2.0, "abb": -9.0}, True
    )
    assert [trie.insert(word) for word in ("abb", "ab", "abé")] == [
        (-3, 2),
        (-2, 1),
        (-40, 3),
    ]
    assert len(trie) == 4
    monkeypatch.setattr(token_counts, "TRIE_NODES", 3)
    assert trie.insert("abb") == (-3, 2) and len(trie) == 3


def test_token_counts_match_per_word_viterbi_segmentation(spark):
    scores = token_counts.unigram_scores(REFERENCE_TOKENIZER)
    unk_score = min(scores.values()) - token_counts.UNKNOWN_PENALTY
    max_piece_len = max(map(len, scores))

    @cache
    def segment_word(word: str) -> tuple[float, int]:
        best_paths = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            n_bytes = len(word[end - 1].encode())
            candidates = [
                (best_paths[-1][0] - n_bytes * unk_score, best_paths[-1][1] + n_bytes)
            ] + [
                (
                    best_paths[start][0] - scores[word[start:end]],
                    best_paths[start][1] + 1,
                )
                for start in range(max(end - max_piece_len, 0), end)
                if word[start:end] in scores
            ]
            best_paths.append(min(candidates))
        return best_paths[-1]

    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        segmentations = list(
            map(
                segment_word,
                pieces.WORD.findall(REFERENCE_TOKENIZER.normalize(text or "")),
            )
        )
        totals = sum(n for _, n in segmentations), -sum(
            (cost for cost, _ in segmentations), 0.0
        )
        expected.append((doc_id, len(segmentations), *totals))
    assert_rows(
        token_counts.count_tokens(documents(spark, EDGE_CASE_ROWS), MODEL_PATH),
        expected,
    )


def test_empty_input_returns_empty_output(spark):
    empty_df = documents(spark, [])
    assert pieces.decode(pieces.encode(empty_df, MODEL_PATH), MODEL_PATH).isEmpty()
    assert token_counts.count_tokens(empty_df, MODEL_PATH).isEmpty()
