"""Tests for sequence packing: token coverage, sequence fill and grouping of related documents."""

import cProfile
import math
import pickle
import time
import timeit
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skycurves.llm import bm25, packing, queries
from skycurves.llm.batches import lengths_to_offsets
from skycurves.llm.storage import vocabulary_path, workspace
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.tables import to_records

VOCABULARY_PATH = vocabulary_path(queries.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(str(VOCABULARY_PATH))


def encode_text(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def get_sequence_lengths(pieces: pd.DataFrame) -> pd.Series:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sorted_pieces = pieces.sort_values(["sequence_id", "offset"])
    lengths = sorted_pieces.groupby("sequence_id")["length"]
    assert (lengths.cumsum() == sorted_pieces["offset"] + sorted_pieces["length"]).all()
    return lengths.sum()


def test_scores_match_bm25_formula():
    docs = [[1, 1, 2], [2, 3], [], [1, 3, 3, 3, 2**32 - 1]]
    terms = np.array(sum(docs, []), np.uint32)
    index = packing.Bm25Index(terms, lengths_to_offsets(list(map(len, docs))))

    def term_weight(term: int, doc: list[int]) -> float:
        doc_freq = sum(term in other_doc for other_doc in docs)
        term_freq = doc.count(term)
        idf = math.log(1 + (4 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * len(doc) / 2.5))
        )

    for seed, query in enumerate(docs):
        expected = [sum(term_weight(term, doc) for term in set(query)) for doc in docs]
        assert index.scores(seed) == pytest.approx(expected)


def test_packs_each_token_exactly_once_for_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + seed, generate_text(seed, 5 * seed)) for seed in range(40)),
    ]
    options = {"window": 64, "task_bytes": 120_000, "shard_bytes": 3000}
    pieces = to_records(
        packing.pack_documents(documents(spark, rows), VOCABULARY_PATH, 2, **options)
    )
    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    encoded = [(doc_id, encode_text(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *pair) for doc_id, ids in encoded for pair in enumerate(ids)
    )
    sequence_lengths = get_sequence_lengths(pd.DataFrame(pieces))
    assert sequence_lengths.max() == 64 and (sequence_lengths < 64).sum() <= 3


def test_packs_same_topic_documents_into_one_window(spark):
    topics = ["star moon comet", "bread salt butter", "goal ball team"]
    docs = documents(spark, [(doc_id, topics[doc_id % 3]) for doc_id in range(11)])
    pieces = packing.pack_documents(docs, VOCABULARY_PATH, 2, window=16)
    sequences = (
        packing.assemble_sequences(pieces, 16, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.doc_ids for row in sequences] == [
        [0, 3, 6, 9],
        [1, 4, 7, 10],
        [2, 5, 8],
    ]
    assert (
        np.frombuffer(sequences[-1].ids, "<u4").tolist()
        == encode_text(topics[2]) * 3 + [7] * 4
    )


def test_pairs_seed_with_its_duplicate_across_tasks_and_shards(spark):
    words = [
        word
        for word in sorted(TOKENIZER.get_vocab())
        if word.isascii() and word.islower()
    ]
    words = [
        word for word in words[::40] if word.isalpha() and len(encode_text(word)) == 2
    ]
    texts = [" ".join(words[3 * i : 3 * i + 3]) for i in range(13)]
    docs = documents(spark, list(enumerate([*texts, *texts[1:], texts[0]])))
    pieces = packing.pack_documents(
        docs, VOCABULARY_PATH, 2, 8, task_bytes=3000, shard_bytes=300
    )
    pairs = pieces.toPandas().groupby("sequence_id")["ids"]
    assert pairs.size().tolist() == [2] * 13 and (pairs.nunique() == 1).all()


def brute_force_bm25_scores(texts: list[str]) -> np.ndarray:
    """Compute the BM25 score of every (seed, document) pair by brute force."""
    docs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for doc in docs for term in doc)
    avg_length = np.mean([doc.total() for doc in docs])

    def term_weight(term: str, doc: Counter) -> float:
        idf = math.log(
            1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * doc[term]
            * 2.2
            / (doc[term] + 1.2 * (0.25 + 0.75 * doc.total() / avg_length))
        )

    return np.array(
        [
            [sum(term_weight(term, doc) for term in seed) for doc in docs]
            for seed in docs
        ]
    )


def test_last_chain_ranks_by_global_corpus_statistics(spark):
    texts = [generate_text(seed, 20 + seed % 17) for seed in range(40)]
    docs = documents(spark, list(enumerate(texts)))
    scores = brute_force_bm25_scores(texts)
    pieces = packing.pack_documents(
        docs, VOCABULARY_PATH, 2, 256, task_bytes=11_000, shard_bytes=900
    )
    last_chain = (
        pieces.toPandas()
        .query("sequence_id < 2**32")
        .sort_values(["sequence_id", "offset"])
    )
    remaining_ids = set(last_chain["doc_id"])
    assert 20 < len(remaining_ids) < len(texts)
    for piece in last_chain.itertuples():
        if piece.offset == 0:
            seed = piece.doc_id
        else:
            assert piece.doc_id == max(
                sorted(remaining_ids), key=scores[seed].__getitem__
            )
        remaining_ids.discard(piece.doc_id)


@pytest.mark.parametrize("page", [3, 1024])
def test_chains_select_highest_scoring_unused_documents(spark, monkeypatch, page):
    texts = [generate_text(seed % 50, 20 + seed % 5) for seed in range(60)]
    docs = documents(spark, list(enumerate(texts)))
    scores = brute_force_bm25_scores(texts)
    assigned_ids = []
    original_append = packing._ChainAssignments._append

    def spy_append(chains, chain, doc_ids):
        assigned_ids.extend(doc_ids.tolist())
        original_append(chains, chain, doc_ids)

    monkeypatch.setattr(packing._ChainAssignments, "_append", spy_append)
    monkeypatch.setattr(packing, "PAGE", page)
    monkeypatch.setattr(packing, "CHAIN_WINDOWS", 2)
    options = {"window": 400, "task_bytes": 6000, "shard_bytes": 900}
    pieces = packing.pack_documents(docs, VOCABULARY_PATH, 2, **options).toPandas()
    seeds = pieces.query("offset == 0").set_index("sequence_id")["doc_id"]
    neighbours = pieces.query("offset > 0 and sequence_id >= 2**32")
    assert len(neighbours) > 20 and (neighbours["sequence_id"] // 2**32).nunique() > 1
    for piece in neighbours.itertuples():
        unused = sorted(
            set(range(len(texts)))
            - set(assigned_ids[: assigned_ids.index(piece.doc_id)])
        )
        assert piece.doc_id == max(
            unused, key=scores[seeds[piece.sequence_id]].__getitem__
        )
    sequence_lengths = get_sequence_lengths(pieces)
    assert sequence_lengths.sum() == sum(len(encode_text(text)) for text in texts)
    assert (sequence_lengths != 400).sum() <= 1


def test_search_is_exact_when_tasks_return_partial_pages(spark, monkeypatch):
    words = [
        np.random.default_rng(seed % 150).integers(0, 80, 12) for seed in range(200)
    ]
    scores = brute_force_bm25_scores([" ".join(map(str, doc)) for doc in words]).astype(
        "f4"
    )
    rows = [
        (
            doc_index,
            12,
            *(array.astype("<u4").tobytes() for array in np.unique_counts(doc)),
        )
        for doc_index, doc in enumerate(words)
    ]
    docs = spark.createDataFrame(
        rows, "number long, words long, terms binary, counts binary"
    )
    seeds = np.arange(20)
    candidates = np.arange(20, 200)
    expected = [
        np.argsort(-scores[seed, 20:], kind="stable")[:60].tolist() for seed in seeds
    ]
    with workspace(spark) as store:
        corpus = bm25.Corpus(docs, store)
        assert [
            page.tolist() for page in corpus.search(seeds, candidates, 60)
        ] == expected
        monkeypatch.setattr(bm25, "_DEVIATIONS", 0)
        monkeypatch.setattr(corpus, "_dealt", corpus._dealt.repartition(4))
        assert None in corpus._pages(seeds, candidates, 60, in_parts=True)
        assert [
            page.tolist() for page in corpus.search(seeds, candidates, 60)
        ] == expected


def make_random_batch(
    num_docs: int, doc_length: int, vocab_size: int
) -> pa.RecordBatch:
    docs = np.random.default_rng(0).integers(0, vocab_size, (num_docs, doc_length))
    rows = [
        [array.astype("<u4").tobytes() for array in np.unique_counts(doc)]
        for doc in docs
    ]
    terms, counts = zip(*rows)
    return pa.record_batch(
        {"words": [doc_length] * num_docs, "terms": terms, "counts": counts}
    )


def test_deserialized_query_index_scores_as_fast_as_local_index():
    docs = make_random_batch(256, 600, 15_000)
    inverted = bm25._invert_queries(docs["terms"])
    args = (*inverted, bm25.compute_idf(inverted[1], 256), 256)
    local = bm25._QueryIndex(*args)
    deserialized = bm25._QueryIndex(*pickle.loads(pickle.dumps(args)))

    def time_scoring(index: bm25._QueryIndex) -> float:
        return timeit.timeit(
            lambda: index.scores(docs, 600), timer=time.thread_time, number=1
        )

    assert (deserialized.scores(docs, 600) == local.scores(docs, 600)).all()
    assert (
        np.median([time_scoring(deserialized) / time_scoring(local) for _ in range(7)])
        < 2
    )


def test_index_build_has_low_peak_memory_overhead():
    rng = np.random.default_rng(0)
    terms = rng.choice(rng.integers(0, 2**32, 5000, np.uint32), 500_000)
    tracemalloc.start()
    try:
        index = bm25.Bm25Index(terms, lengths_to_offsets([100] * 5000))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 24 * len(terms)
    assert [index.scores(seed).argmax() for seed in (0, 77, 4999)] == [0, 77, 4999]


@pytest.mark.parametrize("size", [3, 1024, 2500])
def test_top_k_across_blocks_matches_full_sort(size):
    scores = np.random.default_rng(0).integers(0, 40, (4, size)).astype("<f4")
    top_k = bm25._TopKBuffer(4, 100)
    for start in range(0, size, 1024):
        top_k.add(
            scores[:, start : start + 1024], np.arange(size)[start : start + 1024]
        )
    indices = ~top_k.ranked()[:, :size] & 0xFFFFFFFF
    assert indices.tolist() == np.argsort(-scores, kind="stable")[:, :100].tolist()


@pytest.mark.parametrize("spread", [1, 30, 10**6])
def test_top_k_is_exact_when_few_scores_per_block_qualify(spread):
    rng = np.random.default_rng(0)
    scores = rng.integers(0, spread, (9, 20_000)).astype("<f4")
    scores[0] = np.arange(20_000)
    for order in (np.arange(20_000), rng.permutation(20_000)):
        top_k = bm25._TopKBuffer(9, 300)
        for block in np.split(order, 20):
            top_k.add(scores[:, block], block)
        indices = ~top_k.ranked() & 0xFFFFFFFF
        assert indices.tolist() == np.argsort(-scores, kind="stable")[:, :300].tolist()


def test_block_scores_match_index_when_term_low_bits_collide():
    words = (np.random.default_rng(0).zipf(1.3, (600, 40)) % 4000).astype("<u4")
    words[words % 3 == 0] <<= 20
    rows = [
        [array.astype("<u4").tobytes() for array in np.unique_counts(doc)]
        for doc in words
    ]
    terms, counts = zip(*rows)
    docs = pa.record_batch({"words": [40] * 600, "terms": terms, "counts": counts})
    unique_terms, doc_freqs, _ = bm25._invert_queries(docs["terms"])
    inverted = bm25._invert_queries(docs["terms"][:255])
    idf = bm25.compute_idf(doc_freqs[np.searchsorted(unique_terms, inverted[0])], 600)
    index = bm25.Bm25Index(words.ravel(), lengths_to_offsets([40] * 600))
    expected = np.array([index.scores(seed) for seed in range(255)])
    actual = bm25._QueryIndex(*inverted, idf, 255).scores(docs, 40)
    np.testing.assert_allclose(actual, expected, rtol=1e-7)

    keep_mask = np.arange(600) % 3 > 0
    index.narrow(keep_mask)
    assert (
        np.array([index.scores(seed) for seed in range(255)]) == expected * keep_mask
    ).all()


def test_scoring_many_rare_terms_uses_few_function_calls():
    terms = np.random.default_rng(0).integers(0, 50_000, 100_000).astype(np.uint32)
    index = bm25.Bm25Index(terms, lengths_to_offsets([5000] * 20))
    with cProfile.Profile() as profile:
        scores = index.scores(3)
    assert scores.argmax() == 3
    assert sum(entry.callcount for entry in profile.getstats()) < 500


@pytest.mark.parametrize("cells", [0, 10_000, 1 << 22])
def test_posting_lists_of_any_length_are_summed_in_term_order(monkeypatch, cells):
    monkeypatch.setattr(bm25, "_ROW_CELLS", cells)
    words = (np.random.default_rng(0).zipf(1.3, (6000, 30)) % 101 * 37 % 101).astype(
        np.uint32
    )
    counts = np.array([np.bincount(doc, minlength=101) for doc in words])
    weights = bm25.compute_saturated_tf(counts, 30, 30) * bm25.compute_idf(
        (counts > 0).sum(axis=0), 6000
    )
    index = bm25.Bm25Index(words.ravel(), lengths_to_offsets([30] * 6000))
    for step in (1, 2, 4, 6000, 12_000):
        keep_mask = np.arange(1, 6001) % step == 0
        index.narrow(keep_mask)
        for seed in range(5):
            expected = sum(weights[:, term] for term in np.unique(words[seed]))
            assert (index.scores(seed) == expected * keep_mask).all()


def test_splits_words_on_ascii_whitespace_only():
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    actual = packing._split_words(pa.array(["left out", *texts])[1:])
    assert actual.to_pylist() == [text.encode().split() for text in texts]


def test_later_passes_skip_already_packed_documents(spark, monkeypatch):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 25)) for doc_id in range(60)]
    )
    rows_scanned = []
    original_search = bm25.Corpus.search

    def spy_search(corpus, *args):
        rows_scanned.append(corpus._dealt.count())
        return original_search(corpus, *args)

    def run_packing() -> list:
        options = {"window": 400, "task_bytes": 1000, "shard_bytes": 900}
        return sorted(
            packing.pack_documents(docs, VOCABULARY_PATH, 2, **options).collect()
        )

    monkeypatch.setattr(bm25.Corpus, "search", spy_search)
    monkeypatch.setattr(packing, "CHAIN_WINDOWS", 4)
    pieces = run_packing()
    assert rows_scanned[0] == 60 and rows_scanned[-1] < 30
    monkeypatch.setattr(packing, "NARROWING_SHARE", 0)
    assert run_packing() == pieces and rows_scanned[-1] == 60


def test_handles_blank_documents_and_empty_input(spark):
    pieces = packing.pack_documents(
        documents(spark, EDGE_CASE_ROWS[:3]), VOCABULARY_PATH, 2, window=2
    )
    assert get_sequence_lengths(pieces.toPandas()).tolist() == [2, 1]
    assert packing.pack_documents(documents(spark, []), VOCABULARY_PATH, 2).isEmpty()


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        packing.build_word_cache(vocabulary_path("byte_bpe_50k.json").read_bytes())


def test_packed_pieces_match_tokenized_corpus(spark, small):
    texts = pd.read_parquet(f"{small}/documents.parquet").set_index("doc_id")["text"]
    ids = {doc_id: np.array(encode_text(text), "<u4") for doc_id, text in texts.items()}
    pieces = queries.packed_pieces(spark, small).toPandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    sequence_lengths = get_sequence_lengths(pieces)
    assert (
        sequence_lengths.sum() == sum(map(len, ids.values()))
        and (sequence_lengths != 4096).sum() <= 1
    )
