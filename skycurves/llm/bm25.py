"""Exact BM25 search over all documents in a stored table.

Each row has a unique `number`, its length in `words`, and its distinct `terms` with their `counts`,
both packed as little-endian 32-bit integers. A query is all distinct terms of a seed document.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from skycurves.llm.storage import Store, collect_as_arrow, workspace

# Standard BM25 parameters for term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75

# Limits on per-task matrix sizes: documents scored per block, and terms in the dense product.
_BLOCK_DOCUMENTS = 1024
_DENSE_TERMS = 2048
_SPARSE_PAIRS = 1 << 16

# Number of documents whose scores are accumulated at once, small enough to fit in the CPU cache.
_STRIP_DOCUMENTS = 256

# Number of leading term bits used to partition the build of an in-memory index.
_PART_BITS = 5

# Posting lists covering this fraction of documents are cached as dense rows, up to a cell budget.
_ROW_SHARE, _ROW_CELLS = 0.25, 1 << 22

# Shorter posting lists are accumulated in batches, since per-call overhead would dominate.
_LONG_POSTING_LIST_SIZE = 1024

# Maximum total word count of the documents assigned to one task.
_TASK_WORDS = 1 << 25

# A task first returns its expected share of a seed's top-k, plus this many standard deviations.
_DEVIATIONS = 6

# Ineligible documents are pruned once less than this fraction of the data remains.
NARROWING_SHARE = 0.7

_LOW_32_MASK = 0xFFFFFFFF


def compute_idf(holders: np.ndarray, n_docs: int) -> np.ndarray:
    """Compute the inverse document frequency (IDF) from the document frequencies `holders`."""
    return np.log1p((n_docs - holders + 0.5) / (holders + 0.5))


def compute_saturated_tf(
    counts: np.ndarray, lengths: np.ndarray, mean_length: float
) -> np.ndarray:
    """Compute the saturated term frequency, normalised by document length."""
    return counts * (K1 + 1) / (counts + _length_norm(lengths, mean_length))


def _length_norm(lengths: np.ndarray, mean_length: float) -> np.ndarray:
    return K1 * (1 - B + B * lengths / (mean_length or 1))


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat uint32 array and the number of values per row."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    joined = pc.binary_join(
        to_list_array(rows, [0, len(rows)]), pa.scalar(b"", rows.type)
    )[0]
    return (
        np.frombuffer(joined.as_buffer(), "<u4"),
        pc.binary_length(rows).to_numpy() // 4,
    )


def rank_documents(doc_ids: np.ndarray, scores: np.ndarray, depth: int) -> np.ndarray:
    """Return the top `depth` document ids by descending score, breaking ties by ascending id."""
    doc_ids, scores = _select_top_k(doc_ids, scores, depth)
    return doc_ids[np.lexsort((doc_ids, -scores))]


def _select_top_k(
    doc_ids: np.ndarray, scores: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) <= depth:
        return doc_ids, scores
    top_k = np.flatnonzero(scores >= np.partition(scores, -depth)[-depth])
    if len(top_k) > depth:
        top_k = top_k[np.lexsort((doc_ids[top_k], -scores[top_k]))[:depth]]
    return doc_ids[top_k], scores[top_k]


def _find_in_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `values` found in `sorted_values`, and their positions there."""
    positions = np.searchsorted(sorted_values, values)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    matches = in_bounds[sorted_values[positions[in_bounds]] == values[in_bounds]]
    return matches, positions[matches]


@contextmanager
def shipped(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast `value` and destroy the broadcast variable on exit."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def filter_by_values(rows: DataFrame, column: str, values_bc: Broadcast) -> DataFrame:
    """Keep rows whose `column` value is in the broadcast array, which must be sorted."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                _find_in_sorted(batch[column].to_numpy(), values_bc.value)[0]
            )

    return rows.mapInArrow(filter_batches, rows.schema)


def compute_document_frequencies(docs: DataFrame) -> DataFrame:
    """Return each `term` with its document frequency in the `holders` column."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, doc_freqs = np.unique(
                unpack_binary_column(batch["terms"])[0], return_counts=True
            )
            yield pa.record_batch(
                {"term": terms.astype(np.int64), "holders": doc_freqs}
            )
            pa.default_memory_pool().release_unused()

    partial_counts = docs.select("terms").mapInArrow(
        count_terms, "term long, holders long"
    )
    return partial_counts.groupBy("term").agg(F.sum("holders").alias("holders"))


class Corpus:
    """A document table with its corpus-wide document frequencies and mean document length."""

    def __init__(self, docs: DataFrame, store: Store) -> None:
        self.docs = docs.select("number", "words", "terms", "counts")
        self.size, self.mean_length = docs.agg(F.count("*"), F.avg("words")).first()
        self.holders = store(compute_document_frequencies(docs))
        cores = docs.sparkSession.sparkContext.defaultParallelism
        total_words = int(self.size * (self.mean_length or 0))
        self._tasks = cores * (total_words // (cores * _TASK_WORDS) + 1)
        self._copy = ExitStack()

    @cached_property
    def _dealt(self) -> DataFrame:
        """The documents, hash-partitioned so that each task has a similar share of any ranking."""
        partitioned = self.docs.repartition(self._tasks, "number")
        return self._copied(partitioned.sortWithinPartitions("number"))

    def narrow(self, doc_numbers: np.ndarray) -> None:
        """Prune to the sorted `doc_numbers`, which must cover all later seeds and candidates."""
        with shipped(self.docs.sparkSession, doc_numbers) as doc_numbers_bc:
            self._dealt = self._copied(
                filter_by_values(self._dealt, "number", doc_numbers_bc)
            )

    def close(self) -> None:
        """Delete the materialised copy of the documents used for searching."""
        self._copy.close()
        vars(self).pop("_dealt", None)

    def _copied(self, docs: DataFrame) -> DataFrame:
        """Materialise `docs`, then delete the previous copy."""
        with self._copy.pop_all():
            return self._copy.enter_context(workspace(docs.sparkSession))(docs)

    def rarities(self, holders: DataFrame) -> np.ndarray:
        """Return the IDF for each row of the document frequency table `holders`, in term order."""
        return compute_idf(
            collect_as_arrow(holders).sort_by("term")["holders"].to_numpy(), self.size
        )

    def search(
        self, seeds: np.ndarray, candidates: np.ndarray, depth: int
    ) -> list[np.ndarray]:
        """Return each seed's top `depth` results as indices into `candidates`.

        `candidates` is a sorted array of document numbers. Each task scores its candidates against
        all seeds, and the per-task top results are merged. A task returns only slightly more than
        its expected share of the top-k. If a document it omitted belongs in the top-k, that seed
        is retried with a full top-k from every task.
        """
        results = self._pages(seeds, candidates, depth, in_parts=True)
        if to_retry := [seed for seed, result in enumerate(results) if result is None]:
            for seed, result in zip(
                to_retry, self._pages(seeds[to_retry], candidates, depth)
            ):
                results[seed] = result
        return [np.frombuffer(result, "<u4") for result in results]

    def _pages(
        self,
        seeds: np.ndarray,
        candidates: np.ndarray,
        depth: int,
        in_parts: bool = False,
    ) -> list[bytes | None]:
        spark = self.docs.sparkSession
        seed_docs = self._dealt.where(
            f"number IN ({', '.join(map(str, seeds.tolist()))})"
        )
        seed_table = seed_docs.select("number", "terms").toArrow().sort_by("number")
        inverted = _invert_queries(
            seed_table["terms"].take(np.searchsorted(seed_table["number"], seeds))
        )
        with shipped(spark, inverted[0].astype(np.int64)) as query_terms_bc:
            idf = self.rarities(filter_by_values(self.holders, "term", query_terms_bc))
        n_seeds = len(seeds)
        mean_length = self.mean_length
        n_stddevs = _DEVIATIONS

        def get_task_limit(fraction: float) -> int:
            expected = depth * fraction
            return (
                min(depth, int(expected + n_stddevs * (expected**0.5 + 1)))
                if in_parts
                else depth
            )

        max_limit = get_task_limit(1.25 / self._tasks)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_index = None
            top_k = _TopKBuffer(n_seeds, min(depth, max_limit + 1))
            n_scored = 0
            for block in _iter_candidate_blocks(batches, candidates_bc.value):
                query_index = query_index or _QueryIndex(*queries_bc.value, n_seeds)
                top_k.add(
                    query_index.scores(block, mean_length), block["place"].to_numpy()
                )
                n_scored += len(block)
            if n_scored:
                limit = min(
                    max_limit, get_task_limit(n_scored / len(candidates_bc.value))
                )
                ranked_keys = top_k.ranked()[:, :n_scored]
                yield pa.record_batch(
                    {
                        "seed": np.arange(n_seeds),
                        "keys": [keys[:limit].tobytes() for keys in ranked_keys],
                        "kept_back": ranked_keys[:, limit:].max(axis=1, initial=-1),
                    }
                )

        def merge_top_k(key_lists: list[bytes], max_omitted_key: int) -> bytes | None:
            keys = np.sort(np.frombuffer(b"".join(key_lists), np.int64))[::-1][:depth]
            if max_omitted_key >= 0 and (
                len(keys) < depth or keys[-1] < max_omitted_key
            ):
                return None
            return (~keys & _LOW_32_MASK).astype("<u4").tobytes()

        def merge_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = map(
                    merge_top_k,
                    batch["lists"].to_pylist(),
                    batch["kept_back"].to_pylist(),
                )
                yield pa.record_batch(
                    {"seed": batch["seed"], "page": pa.array(results, pa.binary())}
                )

        with shipped(spark, (*inverted, idf)) as queries_bc, shipped(
            spark, candidates
        ) as candidates_bc:
            merged = (
                self._dealt.mapInArrow(
                    score_partition, "seed long, keys binary, kept_back long"
                )
                .groupBy("seed")
                .agg(
                    F.collect_list("keys").alias("lists"),
                    F.max("kept_back").alias("kept_back"),
                )
                .mapInArrow(merge_batches, "seed long, page binary")
            )
            return collect_as_arrow(merged).sort_by("seed")["page"].to_pylist()


def _iter_candidate_blocks(
    batches: Iterator[pa.RecordBatch], candidates: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Rebatch candidate documents into blocks, adding their index in `candidates` as `place`."""
    pending = []
    for batch in batches:
        matches, positions = _find_in_sorted(batch["number"].to_numpy(), candidates)
        rows = pa.concat_batches(
            [*pending, batch.take(matches).append_column("place", positions)]
        )
        while len(rows) >= _BLOCK_DOCUMENTS:
            yield rows.slice(0, _BLOCK_DOCUMENTS)
            rows = rows.slice(_BLOCK_DOCUMENTS)
        pending = [rows] if len(rows) else []
        pa.default_memory_pool().release_unused()
    yield from pending


class _TopKBuffer:
    """The running top `depth` documents per seed, in one array with capacity for one more block.

    Sort keys increase with the score, which is never negative. On ties, the lower candidate index
    has the higher key.
    """

    def __init__(self, n_seeds: int, depth: int) -> None:
        self._keys = np.zeros((n_seeds, _BLOCK_DOCUMENTS + depth), np.int64)
        self._depth = depth
        self._added = np.zeros(n_seeds, np.int64)

    def add(self, scores: np.ndarray, positions: np.ndarray) -> None:
        """Buffer the documents that exceed a seed's top-k threshold, overwriting evicted ones."""
        score_bits = np.ascontiguousarray(scores.T).view("<i4")
        low_bits = ~positions & _LOW_32_MASK
        thresholds = (self._keys[:, -self._depth] - low_bits.max()) >> 32
        above_threshold = score_bits > thresholds.astype(np.int32)
        if np.count_nonzero(above_threshold) > above_threshold.size // 4:
            self._settle()
            self._keys[:, : len(positions)] = (
                score_bits.T.astype(np.int64) << 32 | low_bits
            )
            self._added[:] = len(positions)
        else:
            cells = np.flatnonzero(above_threshold)
            seeds = (cells % len(thresholds)).astype(
                np.min_scalar_type(len(thresholds))
            )
            cells = cells[np.argsort(seeds, kind="stable")]
            counts = np.bincount(seeds, minlength=len(thresholds))
            if (self._added + counts).max() > _BLOCK_DOCUMENTS:
                self._settle()
            free_slots = concat_ranges(
                np.arange(len(thresholds)) * self._keys.shape[1] + self._added, counts
            )
            self._keys.put(
                free_slots,
                score_bits.take(cells).astype(np.int64) << 32
                | low_bits[cells // len(thresholds)],
            )
            self._added += counts
        if self._added.mean() > self._depth / 2:
            self._settle()

    def _settle(self) -> None:
        if self._added.any():
            self._keys.partition(-self._depth)
            self._added[:] = 0

    def ranked(self) -> np.ndarray:
        """Return each seed's keys in descending order, zero-padded to length `depth`."""
        self._settle()
        return np.sort(self._keys[:, -self._depth :])[:, ::-1]


def _invert_queries(
    queries: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct query terms, the seed count per term, and the seeds grouped by term."""
    terms, sizes = unpack_binary_column(queries)
    seeds = np.repeat(
        np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
    )
    return *np.unique(terms, return_counts=True), seeds[np.argsort(terms)]


class _QueryIndex:
    """An inverted index from query terms to the seeds that contain them."""

    def __init__(
        self,
        terms: np.ndarray,
        list_sizes: np.ndarray,
        seeds: np.ndarray,
        idf: np.ndarray,
        size: int,
    ) -> None:
        self._terms = terms
        self._seeds = seeds
        self._size = size
        self._list_starts = lengths_to_offsets(list_sizes)[:-1]
        self._list_sizes = list_sizes
        # A broadcast array carries a copy of NumPy's built-in dtype, which propagates to derived
        # arrays. Cast it back, because `np.add.at` is many times slower on such values.
        self._rarity = idf.astype(np.float64)
        # Hash table from a term's low bits to its posting list id: -1 if empty, -2 on collision.
        self._by_ending = np.full(4 << len(terms).bit_length(), -1, np.int32)
        buckets = terms & len(self._by_ending) - 1
        self._by_ending[buckets] = np.arange(len(terms))
        self._by_ending[buckets[self._by_ending[buckets] != np.arange(len(terms))]] = -2
        # Also store posting lists of similar length as rows of one table, padded with a dummy seed.
        widths = np.ceil(2 ** (np.ceil(2 * np.log2(list_sizes)) / 2)).astype(int)
        widths, table_ids = np.unique(widths, return_inverse=True)
        self._tables = []
        self._table_of = table_ids.astype(np.uint8)
        self._row_of = list_sizes.copy()
        for table_id, width in enumerate(widths):
            list_ids = np.flatnonzero(table_ids == table_id)
            self._row_of[list_ids] = np.arange(len(list_ids))
            self._tables.append(
                np.full((len(list_ids), width), size, np.min_scalar_type(size))
            )
            self._tables[-1][np.arange(width) < list_sizes[list_ids, None]] = self._of(
                list_ids
            )

    def scores(self, docs: pa.RecordBatch, mean_length: float) -> np.ndarray:
        """Return the BM25 score matrix, with one row per seed and one column per document.

        Terms shared by many seed-document pairs use a dense matrix product, and the rest use their
        posting lists. Rounding to float32 hides the summation order, so identical texts tie.
        """
        terms, sizes = unpack_binary_column(docs["terms"])
        matches, list_ids = self._lists_of(terms)
        offsets = np.searchsorted(matches, lengths_to_offsets(sizes))
        doc_indices = np.repeat(np.arange(len(docs)), np.diff(offsets))
        counts = unpack_binary_column(docs["counts"])[0][matches]
        lengths = docs["words"].to_numpy()
        weights = counts * (K1 + 1)
        weights /= counts + _length_norm(lengths, mean_length)[doc_indices]
        weights *= self._rarity[list_ids]
        del terms, matches, counts

        pair_counts = (
            np.bincount(list_ids, minlength=len(self._terms)) * self._list_sizes
        )
        dense_ids = np.flatnonzero(pair_counts > self._size * (len(docs) + 64) / 256)
        dense_ids = rank_documents(dense_ids, pair_counts[dense_ids], _DENSE_TERMS)
        slot_by_list = np.full(len(self._terms), len(dense_ids))
        slot_by_list[dense_ids] = np.arange(len(dense_ids))
        query_matrix = np.zeros((len(dense_ids), self._size + 1))
        query_matrix[
            np.repeat(np.arange(len(dense_ids)), self._list_sizes[dense_ids]),
            self._of(dense_ids),
        ] = 1

        scores = np.empty((len(docs), self._size), "<f4")
        for start in range(0, len(docs), _STRIP_DOCUMENTS):
            end = min(start + _STRIP_DOCUMENTS, len(docs))
            tile = slice(offsets[start], offsets[end])
            rows = doc_indices[tile] - start
            slots = slot_by_list[list_ids[tile]]
            doc_matrix = np.zeros((end - start, len(dense_ids) + 1))
            doc_matrix.ravel()[rows * doc_matrix.shape[1] + slots] = weights[tile]
            sums = doc_matrix[:, :-1] @ query_matrix
            sparse = np.flatnonzero(slots == len(dense_ids))
            self._add_lists(
                sums, rows[sparse], list_ids[tile][sparse], weights[tile][sparse]
            )
            scores[start:end] = sums[:, :-1]
        return scores.T

    def _lists_of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `terms` that occur in any seed, and their posting list ids."""
        list_ids = self._by_ending.take(terms & len(self._by_ending) - 1)
        bucket_hits = np.flatnonzero(list_ids != -1)
        terms = terms[bucket_hits]
        list_ids = list_ids[bucket_hits].astype(np.intp)
        collisions = np.flatnonzero(list_ids == -2)
        list_ids[collisions] = np.searchsorted(self._terms[:-1], terms[collisions])
        matches = np.flatnonzero(self._terms[list_ids] == terms)
        return bucket_hits[matches], list_ids[matches]

    def _add_lists(
        self,
        sums: np.ndarray,
        rows: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Scatter-add each weight into its row of `sums`, for every seed in its posting list."""
        table_ids = self._table_of[list_ids]
        order = np.argsort(table_ids, kind="stable")
        table_rows = self._row_of[list_ids[order]]
        row_offsets = rows[order] * sums.shape[1]
        table_ids = table_ids[order]
        weights = weights[order]
        for run_start, run_length in zip(*find_runs(table_ids)):
            table = self._tables[table_ids[run_start]]
            chunk_size = _SPARSE_PAIRS // table.shape[1] + 1
            for chunk_start in range(run_start, run_start + run_length, chunk_size):
                chunk = slice(
                    chunk_start, min(chunk_start + chunk_size, run_start + run_length)
                )
                cells = table.take(table_rows[chunk], axis=0).astype(np.intp)
                cells += row_offsets[chunk, None]
                np.add.at(
                    sums.ravel(),
                    cells.ravel(),
                    np.repeat(weights[chunk], table.shape[1]),
                )

    def _of(self, list_ids: np.ndarray) -> np.ndarray:
        return self._seeds[
            concat_ranges(self._list_starts[list_ids], self._list_sizes[list_ids])
        ]


class Bm25Index:
    """An in-memory inverted index, built from the concatenated terms of its documents.

    If the documents are a subset of a larger corpus, pass that corpus's `idf` (one value per
    distinct term of the subset, in term order) and `mean_length`.
    """

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        idf: np.ndarray | None = None,
        mean_length: float | None = None,
    ) -> None:
        lengths = np.diff(offsets)
        mean_length = lengths.mean() if mean_length is None else mean_length
        self._words = terms
        self._offsets = offsets
        self._size = len(lengths)
        self._documents = np.empty(len(terms), np.int32)
        self._weights = np.empty(len(terms))
        unique_terms = []
        list_sizes = []
        n_terms = 0
        n_postings = 0
        partition_ids = (terms >> 32 - _PART_BITS).astype(np.uint8)
        for partition_id in range(1 << _PART_BITS):
            positions = np.flatnonzero(partition_ids == partition_id)
            term_doc_ids = np.repeat(
                np.arange(self._size), np.diff(np.searchsorted(positions, offsets))
            )
            postings, term_freqs = np.unique(
                terms[positions].astype(np.int64) << 31 | term_doc_ids,
                return_counts=True,
            )
            doc_ids, (starts, doc_freqs) = postings & 0x7FFFFFFF, find_runs(
                postings >> 31
            )
            partition_idf = (
                compute_idf(doc_freqs, self._size) if idf is None else idf[n_terms:]
            )
            weights = compute_saturated_tf(term_freqs, lengths[doc_ids], mean_length)
            weights *= np.repeat(partition_idf[: len(doc_freqs)], doc_freqs)
            self._documents[n_postings : n_postings + len(postings)] = doc_ids
            self._weights[n_postings : n_postings + len(postings)] = weights
            unique_terms.append(postings[starts] >> 31)
            list_sizes.append(doc_freqs)
            n_terms = n_terms + len(doc_freqs)
            n_postings = n_postings + len(postings)
        self._terms = np.concatenate(unique_terms).astype(terms.dtype)
        self._bounds = lengths_to_offsets(np.concatenate(list_sizes))
        self._members = np.arange(self._size)
        self._rows = {}

    def narrow(self, wanted: np.ndarray) -> None:
        """Prune the posting lists to documents in the mask `wanted`. All others then score 0."""
        wanted = wanted[self._members]
        self._members, self._rows, new_ids = (
            self._members[wanted],
            {},
            lengths_to_offsets(wanted),
        )
        starts, lengths = find_runs(self._bounds[:-1] // _SPARSE_PAIRS)
        list_sizes = np.empty(len(self._terms), np.int64)
        n_postings = 0
        for start, end in zip(starts, starts + lengths):
            offsets = self._bounds[start : end + 1]
            retained = offsets[0] + np.flatnonzero(
                wanted[self._documents[offsets[0] : offsets[-1]]]
            )
            self._documents[n_postings : n_postings + len(retained)] = new_ids[
                self._documents[retained]
            ]
            self._weights[n_postings : n_postings + len(retained)] = self._weights[
                retained
            ]
            list_sizes[start:end], n_postings = np.diff(
                np.searchsorted(retained, offsets)
            ), n_postings + len(retained)
        self._bounds = lengths_to_offsets(list_sizes)

    def scores(self, seed: int) -> np.ndarray:
        """Score every document, using the seed's distinct terms as the query.

        A document's weights are summed in term order regardless of posting list length, so
        pruning with `narrow` does not affect rounding or ties.
        """
        seed_terms = np.sort(self._words[self._offsets[seed] : self._offsets[seed + 1]])
        list_ids = np.searchsorted(self._terms, seed_terms[find_runs(seed_terms)[0]])
        starts = self._bounds[list_ids]
        ends = self._bounds[list_ids + 1]
        is_long = ends - starts >= _LONG_POSTING_LIST_SIZE
        short_sizes = np.where(is_long, 0, ends - starts)
        short_postings = concat_ranges(starts, short_sizes)
        doc_ids = self._documents[short_postings].astype(np.intp)
        weights = self._weights[short_postings]
        sums, n_added = np.zeros(len(self._members)), 0
        for start, end, short_end in np.column_stack(
            [starts, ends, short_sizes.cumsum()]
        )[is_long].tolist():
            if n_added < short_end:
                np.add.at(sums, doc_ids[n_added:short_end], weights[n_added:short_end])
                n_added = short_end
            self._add_list(sums, start, end)
        np.add.at(sums, doc_ids[n_added:], weights[n_added:])
        scores = np.zeros(self._size)
        scores[self._members] = sums
        return scores

    def _add_list(self, sums: np.ndarray, start: int, end: int) -> None:
        """Add one long posting list to `sums`, using its cached dense row if available."""
        if start in self._rows:
            sums += self._rows[start]
            return
        doc_ids = self._documents[start:end].astype(np.intp)
        weights = self._weights[start:end]
        np.add.at(sums, doc_ids, weights)
        if (
            len(doc_ids) >= _ROW_SHARE * len(sums)
            and len(self._rows) * len(sums) < _ROW_CELLS
        ):
            self._rows[start] = np.bincount(doc_ids, weights, len(sums))
