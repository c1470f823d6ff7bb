"""Shared utilities for Python operators: size-bounded Arrow batches and a per-task word cache."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
LEXICON_WORDS = 1_000_000

# Per-row overhead added to the text length when sizing a slice.
ROW_BYTES = 128


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with roughly `size` bytes of `text`."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        n_slices = max(round(offsets[-1] / size), 1)
        for start, length in zip(*find_runs(offsets[:-1] * n_slices // offsets[-1])):
            yield batch.slice(start, length)
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array without copying the values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_string_array(utf8: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets without copying the bytes."""
    buffers = [*pa.array(offsets, pa.int32()).buffers(), pa.py_buffer(utf8)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def flatten_lists(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


class WordCache:
    """Cache of per-word features, so that a task computes them only once.

    `tokenize` splits each text into words, and `featurize` returns one feature row per word.
    The cache is cleared once it exceeds `LEXICON_WORDS` words, which bounds memory usage.
    """

    def __init__(
        self,
        tokenize: Callable[[pa.Array], pa.ListArray],
        featurize: Callable[[list], pa.RecordBatch],
    ) -> None:
        self._split, self._describe = tokenize, featurize
        self._forget()

    def _forget(self) -> None:
        self._words, self._facts = pa.array([], pa.binary()), self._describe([])

    def look_up(self, texts: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the feature row of every word, in order, and each text's offset in those rows."""
        words = self._split(texts)
        encoded = words.flatten().dictionary_encode()
        row_indices = self._rows_of(encoded.dictionary).take(encoded.indices.to_numpy())
        return self._facts.take(row_indices), lengths_to_offsets(
            words.value_lengths().to_numpy()
        )

    def _rows_of(self, unique_words: pa.Array) -> np.ndarray:
        """Return each word's row index in the cache, computing features for cache misses."""
        if len(self._words) > LEXICON_WORDS:
            self._forget()
        words = unique_words.cast(pa.binary())
        row_indices = np.full(len(unique_words), -1, np.int32)
        positions = pc.index_in(self._words, words)
        row_indices[positions.drop_null()] = pc.indices_nonzero(positions.is_valid())
        misses = np.flatnonzero(row_indices < 0)
        row_indices[misses] = len(self._words) + np.arange(len(misses))
        new_features = self._describe(unique_words.take(misses).to_pylist())
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._facts = pa.concat_batches([self._facts, new_features])
        return row_indices


def concat_ids_with_eos(
    word_ids: pa.ListArray, offsets: np.ndarray, eos_id: int
) -> pa.ListArray:
    """Concatenate the token ids of each text's words and append `eos_id` to each text."""
    token_ids, lengths = flatten_lists(word_ids)
    token_offsets = lengths_to_offsets(lengths)[offsets]
    return to_list_array(
        np.insert(token_ids, token_offsets[1:], eos_id),
        token_offsets + np.arange(len(token_offsets)),
    )
