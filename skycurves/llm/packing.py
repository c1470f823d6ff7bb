"""Pack related documents into training sequences using BM25 retrieval.

The first document in a window is its seed, and the window is filled with the seed's top-ranked
unassigned BM25 neighbours from the whole corpus. A neighbour that overflows is split at the window
boundary, and its remainder seeds the next window. Windows linked in this way form a chain.

Many chains are built at once: one pass ranks the corpus for all their seeds, then documents are
assigned to each chain in turn. Once the unassigned documents fit in one task, that task packs them
and the contents of all incomplete windows into a single chain, so only the last sequence needs
padding.
"""

import string
from collections.abc import Iterator, Sequence
from contextlib import closing
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from skycurves.llm.batches import (
    ROW_BYTES,
    WordCache,
    to_list_array,
    concat_ids_with_eos,
    lengths_to_offsets,
    find_runs,
    slice_batches,
)
from skycurves.llm.bm25 import (
    NARROWING_SHARE,
    Bm25Index,
    Corpus,
    filter_by_values,
    rank_documents,
    shipped,
    compute_document_frequencies,
    unpack_binary_column,
)
from skycurves.llm.storage import (
    Store,
    collect_as_arrow,
    broadcast_vocabulary,
    materialise,
    workspace,
)
from skycurves.llm.texts import text_or_empty
from skycurves.scaling.frames import broadcast_if_small
from skycurves.session import overridden

TASK_BYTES = 64 << 20
SHARD_BYTES = 4 << 20

# Maximum number of concurrent chains, and the target minimum number of windows per chain.
CHAINS, CHAIN_WINDOWS = 1024, 6

# Number of neighbours fetched per seed per pass. A seed that needs more gets them in the next pass.
PAGE = 1024

_ENCODED_SCHEMA = (
    "number long, doc_id long, size long, tokens long, words long, ids binary, terms binary,"
    " counts binary"
)
_PUNCTUATION = string.punctuation.encode()
_WORDS_PER_CALL = 256

# Each row holds a whole document, so Spark's default batch of 4,096 rows takes tens of megabytes.
_READ_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "128"}

_WRITE_SETTINGS = {
    # Writers and readers hold a whole row group in memory.
    "parquet.block.size": str(16 << 20),
    # Token ids and counts are mostly zero bytes, which Snappy compresses poorly.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    window: int = 4096,
    cluster_by: Sequence[str] = (),
    task_bytes: int = TASK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most `window` tokens and return one row per piece.

    Each document is encoded as its token ids followed by `eos_id`, `doc_tokens` in total. A piece
    is a slice of `length` tokens from `start`, stored in `ids` as little-endian 32-bit integers and
    placed at `offset` in sequence `sequence_id`. Each task holds about `task_bytes` of text and
    encodes `shard_bytes` at a time, and rows with equal `cluster_by` values are partitioned
    together. None of these settings restricts the search, whose cost is quadratic in corpus size.

    Null or empty text is encoded as just the EOS id. Every row is packed, including rows with a
    null or duplicate id. Score ties within a cluster are broken by id. Other columns are ignored.
    The tokenizer must drop whitespace, since each distinct word is encoded once per task.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    spark = docs.sparkSession
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    with overridden(spark, _READ_SETTINGS), workspace(spark) as store:
        numbered_df = _number_documents(docs, cluster_by, task_bytes)
        with overridden(spark, _WRITE_SETTINGS):
            encoded_df = store(
                _encode_documents(numbered_df, vocabulary, eos_id, shard_bytes)
            )
        corpus = Corpus(encoded_df, store)
        chains = _ChainAssignments(
            collect_as_arrow(encoded_df.select("number", "tokens", "size")), window
        )
        with closing(corpus):
            chains.grow(corpus, task_bytes)
        spans = chains.finish(corpus, store)
        spans_df = broadcast_if_small(spark.createDataFrame(spans), len(spans))
        return materialise(
            _split_at_window_boundaries(encoded_df.join(spans_df, "number"), window),
            "pieces",
        )


def _number_documents(
    docs: DataFrame, cluster_by: Sequence[str], task_bytes: int
) -> DataFrame:
    """Give each row a byte `size` and a unique `number` that increases with id within a cluster."""
    keyed_df = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        (F.octet_length(text_or_empty()).cast("long") + ROW_BYTES).alias("size"),
        F.hash(F.lit(0), *cluster_by).alias("kin"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )
    min_partitions = (keyed_df.agg(F.sum("size")).first()[0] or 0) // task_bytes + 1
    num_partitions = (
        min_partitions
        + -min_partitions % docs.sparkSession.sparkContext.defaultParallelism
    )
    sort_keys = ("kin", "doc_id", "digest")
    return (
        keyed_df.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            F.monotonically_increasing_id().alias("number"), "doc_id", "size", "text"
        )
    )


def _encode_documents(
    rows: DataFrame, vocabulary: Broadcast, eos_id: int, shard_bytes: int
) -> DataFrame:
    """Replace each row's text with its token ids, index terms and term frequencies."""

    def to_binary(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        return [
            chunk.tobytes() for chunk in np.split(values.astype("<u4"), offsets[1:-1])
        ]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_cache = None
        for shard in slice_batches(batches, shard_bytes):
            word_cache = word_cache or build_word_cache(vocabulary.value)
            words, offsets = word_cache.look_up(shard["text"])
            ids = concat_ids_with_eos(words["ids"], offsets, eos_id)
            doc_indices = np.repeat(np.arange(len(shard)), np.diff(offsets))
            doc_term_keys = np.sort(doc_indices << 32 | words["term"].to_numpy())
            run_starts, counts = find_runs(doc_term_keys)
            term_offsets = np.searchsorted(run_starts, offsets)
            yield pa.record_batch(
                {
                    **{name: shard[name] for name in ("number", "doc_id", "size")},
                    "tokens": ids.value_lengths().cast(pa.int64()),
                    "words": np.diff(offsets),
                    "ids": to_binary(ids.values.to_numpy(), ids.offsets.to_numpy()),
                    "terms": to_binary(
                        doc_term_keys[run_starts] & 0xFFFFFFFF, term_offsets
                    ),
                    "counts": to_binary(counts, term_offsets),
                }
            )

    return rows.mapInArrow(encode_batches, _ENCODED_SCHEMA)


class _ChainAssignments:
    """Tracks each document's assigned chain and its token offset within that chain."""

    def __init__(self, docs: pa.Table, window: int) -> None:
        docs = docs.sort_by("number")
        self._numbers = docs["number"].to_numpy()
        self._tokens = docs["tokens"].to_numpy()
        self._sizes = docs["size"].to_numpy()
        self._window = window
        self._chain = np.full(len(docs), -1)
        self._place = np.zeros(len(docs), np.int64)
        self._filled = np.zeros(CHAINS, np.int64)

    def grow(self, corpus: Corpus, task_bytes: int) -> None:
        """Assign documents to chains until the unassigned documents fit in one task."""
        total_bytes = self._sizes.sum()
        if total_bytes <= task_bytes:
            return
        num_windows = self._tokens.sum() / self._window * (1 - task_bytes / total_bytes)
        num_chains = min(
            CHAINS, int(min(num_windows, len(self._numbers)) // CHAIN_WINDOWS) + 1
        )
        seeds = np.arange(num_chains) * len(self._numbers) // num_chains
        for chain in range(num_chains):
            self._append(chain, seeds[chain : chain + 1])
        scan_bytes = total_bytes
        while (
            remaining_bytes := self._sizes[
                unassigned := np.flatnonzero(self._chain < 0)
            ].sum()
        ) > task_bytes:
            if remaining_bytes < NARROWING_SHARE * scan_bytes:
                corpus.narrow(self._numbers[np.union1d(seeds, unassigned)])
                scan_bytes = remaining_bytes
            pages = corpus.search(self._numbers[seeds], self._numbers[unassigned], PAGE)
            for chain, page in enumerate(pages):
                ranked = unassigned[page]
                capacity = -self._filled[chain] % self._window
                selected = _take_until_full(
                    ranked[self._chain[ranked] < 0], self._tokens, capacity
                )
                self._append(chain, selected)
                if self._tokens[selected].sum() >= max(capacity, 1):
                    seeds[chain] = selected[-1]

    def _append(self, chain: int, selected: np.ndarray) -> None:
        offsets = self._filled[chain] + lengths_to_offsets(self._tokens[selected])
        self._chain[selected], self._place[selected], self._filled[chain] = (
            chain,
            offsets[:-1],
            offsets[-1],
        )

    def finish(self, corpus: Corpus, store: Store) -> pa.Table:
        """Pack all tokens outside full windows into chain 0 and return the spans of all chains.

        A span is `count` tokens of document `number` starting at `first`, located at offset `place`
        in `chain`.
        """
        full_windows_end = self._filled[self._chain] // self._window * self._window
        packed_tokens = np.where(
            self._chain < 0, 0, np.clip(full_windows_end - self._place, 0, self._tokens)
        )
        remaining_tokens = self._tokens - packed_tokens
        packed = np.flatnonzero(packed_tokens)
        pending = np.flatnonzero(remaining_tokens)
        if len(pending):
            pending = pending[
                _order_remaining_documents(
                    corpus,
                    store,
                    self._numbers[pending],
                    remaining_tokens[pending],
                    self._window,
                )
            ]
        return pa.table(
            {
                "number": self._numbers[np.concatenate([packed, pending])],
                "first": np.concatenate(
                    [np.zeros_like(packed), packed_tokens[pending]]
                ),
                "count": np.concatenate(
                    [packed_tokens[packed], remaining_tokens[pending]]
                ),
                "chain": np.concatenate(
                    [self._chain[packed] + 1, np.zeros_like(pending)]
                ),
                "place": np.concatenate(
                    [
                        self._place[packed],
                        lengths_to_offsets(remaining_tokens[pending])[:-1],
                    ]
                ),
            }
        )


def _order_remaining_documents(
    corpus: Corpus,
    store: Store,
    doc_numbers: np.ndarray,
    tokens: np.ndarray,
    window: int,
) -> np.ndarray:
    """Order the remaining documents in a single task, using corpus-wide BM25 statistics."""
    spark = corpus.docs.sparkSession
    mean_length = corpus.mean_length

    def order_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, lengths = [], []
        for batch in batches:
            terms.append(
                np.repeat(
                    unpack_binary_column(batch["terms"])[0],
                    unpack_binary_column(batch["counts"])[0],
                )
            )
            lengths += batch["words"].to_pylist()
        terms = np.concatenate(terms)
        pa.default_memory_pool().release_unused()
        index = Bm25Index(
            terms, lengths_to_offsets(lengths), idf_broadcast.value, mean_length
        )
        yield pa.record_batch({"document": retrieval_order(index, tokens, window)})

    # Two Python operators in one stage would double the workers that an executor keeps alive.
    with shipped(spark, doc_numbers) as numbers_broadcast:
        remaining_df = store(filter_by_values(corpus.docs, "number", numbers_broadcast))
    doc_frequencies = corpus.holders.join(
        compute_document_frequencies(remaining_df), "term", "left_semi"
    )
    with shipped(spark, corpus.rarities(doc_frequencies)) as idf_broadcast:
        sorted_df = remaining_df.repartition(1).sortWithinPartitions("number")
        return collect_as_arrow(sorted_df.mapInArrow(order_partition, "document long"))[
            "document"
        ].to_numpy()


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with ordered `doc_ids` and `lengths`, and padded `ids`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            padded.alias("ids"),
        )
    )


def retrieval_order(index: Bm25Index, tokens: np.ndarray, window: int) -> list[int]:
    """Return the order in which the indexed documents are packed into a single chain."""
    is_unassigned = np.ones(len(tokens), bool)
    order, selected, capacity = [], np.array([0]), 0
    remaining_tokens = indexed_tokens = tokens.sum()
    while True:
        order.extend(selected.tolist())
        is_unassigned[selected] = False
        capacity = (capacity - tokens[selected].sum()) % window
        remaining_tokens = remaining_tokens - tokens[selected].sum()
        unassigned = np.flatnonzero(is_unassigned)
        if not len(unassigned):
            return order
        if remaining_tokens < NARROWING_SHARE * indexed_tokens:
            index.narrow(is_unassigned)
            indexed_tokens = remaining_tokens
        scores = index.scores(order[-1])[unassigned]
        # Every document has at least one token, so the remaining capacity bounds how many can fit.
        # Try a smaller top-k first, since a window usually takes about as many as the previous one.
        for top_k in (min(4 * len(selected) + 16, capacity + 1), capacity + 1):
            selected = _take_until_full(
                rank_documents(unassigned, scores, top_k), tokens, capacity
            )
            if tokens[selected].sum() >= capacity:
                break


def _take_until_full(
    ranked: np.ndarray, tokens: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the top documents, up to and including the one that fills or exceeds `capacity`."""
    return ranked[: np.searchsorted(np.cumsum(tokens[ranked]), capacity) + 1]


def build_word_cache(vocabulary: bytes) -> WordCache:
    """Build a cache that maps each word to its token `ids` and index `term`.

    The term is a hash of the lowercased word with surrounding punctuation stripped.
    """
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if encode("one  two\n") != encode("one") + encode("two"):
        raise ValueError(
            "the tokenizer keeps white space, so its words cannot be encoded apart"
        )
    # Words never contain a newline, so a newline token can delimit each word's ids.
    tokenizer.add_tokens([AddedToken("\n", normalized=False)])
    delimiter_id = tokenizer.token_to_id("\n")

    def encode_words(words: list[bytes]) -> pa.RecordBatch:
        delimited_ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            delimited_ids += encode(
                b"\n".join([*words[start : start + _WORDS_PER_CALL], b""]).decode()
            )
        ids = np.array(delimited_ids, np.int32)
        ends = np.flatnonzero(ids == delimiter_id)
        terms = [crc32(word.lower().strip(_PUNCTUATION)) for word in words]
        return pa.record_batch(
            {
                "ids": to_list_array(
                    ids[ids != delimiter_id],
                    lengths_to_offsets(np.diff(ends, prepend=-1) - 1),
                ),
                "term": np.array(terms, np.uint32),
            }
        )

    return WordCache(_split_words, encode_words)


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace and return its non-empty words as bytes."""
    parts = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.binary_length(parts.values).to_numpy() > 0
    offsets = lengths_to_offsets(is_non_empty)[parts.offsets.to_numpy()]
    return to_list_array(parts.values.filter(is_non_empty).cast(pa.binary()), offsets)


def _split_at_window_boundaries(spans_df: DataFrame, window: int) -> DataFrame:
    """Split each document span into one piece per window it overlaps."""
    windows = F.expr(
        f"sequence(place div {window:d}, (place + count - 1) div {window:d})"
    )
    span_start = F.col("place")
    window_start = F.col("window") * window
    piece_start = F.greatest(span_start, window_start)
    doc_offset = F.col("first") + piece_start - span_start
    length = F.least(span_start + F.col("count"), window_start + window) - piece_start
    return spans_df.withColumn("window", F.explode(windows)).select(
        "doc_id",
        doc_offset.alias("start"),
        length.alias("length"),
        F.col("tokens").alias("doc_tokens"),
        (F.shiftleft("chain", 32) + F.col("window")).alias("sequence_id"),
        (piece_start - window_start).alias("offset"),
        F.substr("ids", 4 * doc_offset + 1, 4 * length).alias("ids"),
    )
