"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

Each word starts as single characters. A priority queue holds every adjacent symbol pair that forms
a vocabulary piece, highest score first and leftmost on ties. The top pair is merged until the queue
is empty. Each task does this once per distinct word, vectorised across words, and validates the new
words in every Arrow batch against the sentencepiece library. No shuffle is needed.
"""

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skycurves.llm.batches import (
    WordCache,
    to_list_array,
    to_string_array,
    concat_ids_with_eos,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    slice_batches,
)
from skycurves.llm.storage import broadcast_vocabulary
from skycurves.llm.texts import text_or_empty

SPACE = "▁"

# In normalised text, a word includes its leading spaces.
WORD = re.compile(f"{SPACE}*+[^{SPACE}]+|{SPACE}+")

_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")

# Maximum cells and minimum words per merge table. With fewer words, a heap per word is faster.
_TABLE_CELLS, _TABLE_WORDS = 1 << 16, 64

# Sentinel for an empty table cell. Characters use their code points; pieces are numbered above it.
_NO_SYMBOL = 0x110000

_ID_LIST_TYPE = pa.list_(pa.int32())


def encode(docs: DataFrame, model_path: str | Path, decoded: bool = False) -> DataFrame:
    """Return each row's `doc_id` and `ids`: the piece ids of its full text, then the EOS id.

    If `decoded` is set, the same pass adds a `decoded` column with the text `decode` would return.
    Null or empty text is encoded as just the EOS id. Rows are encoded independently regardless of
    id, and other columns are ignored. The job fails if BPE merging cannot reproduce the model's
    output, as with a unigram model.
    """
    model_proto = broadcast_vocabulary(docs.sparkSession, model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model_proto.value)
        encoder = PieceEncoder(processor)
        decoder = PieceDecoder(processor) if decoded else None
        for batch in slice_batches(batches):
            ids = encoder.encode(batch["text"])
            extra_columns = {"decoded": decoder.decode(ids)} if decoded else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, **extra_columns}
            )

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    input_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return input_df.mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Return each row's `doc_id` and the `text` decoded from its `ids`.

    Control ids and nulls are skipped. A byte piece that is not part of a valid UTF-8 character
    decodes to U+FFFD, and an out-of-vocabulary id is treated as the unknown piece.
    """
    model_proto = broadcast_vocabulary(encoded_df.sparkSession, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(SentencePieceProcessor(model_proto=model_proto.value))
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decoder.decode(batch["ids"])}
            )

    ids = F.array_compact(F.coalesce(F.col("ids").cast("array<int>"), F.array()))
    input_df = encoded_df.select(F.col("doc_id").cast("long"), ids.alias("ids"))
    return input_df.mapInArrow(decode_batches, "doc_id long, text string")


def get_text_piece_ids(processor: SentencePieceProcessor) -> dict[str, int]:
    """Map each text piece to its id, excluding control, unknown, byte and unused pieces."""
    ids = list(range(processor.vocab_size()))
    predicates = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    is_special = np.any([predicate(ids) for predicate in predicates], axis=0)
    text_ids = np.flatnonzero(~is_special).tolist()
    return dict(zip(processor.id_to_piece(text_ids), text_ids))


def get_byte_piece_ids(processor: SentencePieceProcessor) -> list[int]:
    """Return the piece ids for bytes 0-255, or an empty list if the model has no byte fallback."""
    ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    return ids if all(processor.is_byte(ids)) else []


def split_normalised_words(
    processor: SentencePieceProcessor, texts: pa.Array
) -> pa.ListArray:
    """Normalise each text and split it into `WORD` matches without a Python object per word."""
    normalised = [processor.normalize(text).encode() for text in texts.to_pylist()]
    utf8 = b"".join(normalised)
    text_offsets = lengths_to_offsets(list(map(len, normalised)))
    byte_values, (first, second, third) = np.frombuffer(utf8, np.uint8), SPACE.encode()
    is_space = (
        (byte_values[:-2] == first)
        & (byte_values[1:-1] == second)
        & (byte_values[2:] == third)
    )
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[:-3] = is_space
    is_boundary[3:] &= ~is_space
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_list_array(
        to_string_array(utf8, word_offsets), np.searchsorted(word_offsets, text_offsets)
    )


def merged_symbols(word: str, costs: dict[str, float]) -> list[str]:
    """Apply BPE to a word by repeatedly merging the lowest-cost adjacent pair."""
    size, get_cost = len(word), costs.get
    # The symbol starting at i ends at ends[i], which is 0 once it merges into its left neighbour.
    ends = list(range(1, size + 2))
    starts = list(range(-1, size))
    heap = [
        (cost, left, left + 2)
        for left in range(size - 1)
        if (cost := get_cost(word[left : left + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        right = ends[left]
        if not right or ends[right] != end:
            continue
        ends[left], ends[right], starts[end] = end, 0, left
        if left and (cost := get_cost(word[starts[left] : end])) is not None:
            heappush(heap, (cost, starts[left], end))
        if end < size and (cost := get_cost(word[left : ends[end]])) is not None:
            heappush(heap, (cost, left, ends[end]))
    symbols, start = [], 0
    while start < size:
        symbols.append(word[start : ends[start]])
        start = ends[start]
    return symbols


class BatchMerger:
    """Applies vectorised BPE merges to a batch of words, with the same output as `merged_symbols`.

    Words of similar length share a table with one row of pair costs per word, and each step merges
    the lowest-cost pair in every row. Words too long or too few for a table are merged one by one.
    """

    def __init__(self, costs: dict[str, float]) -> None:
        symbol_ids = {
            piece: symbol_id for symbol_id, piece in enumerate(costs, _NO_SYMBOL + 1)
        }
        symbol_ids |= {char: ord(char) for char in set("".join(costs))}
        pair_to_piece = {
            symbol_ids[piece[:split]] << 32 | symbol_ids[piece[split:]]: piece
            for piece in costs
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        self._costs = costs
        self._pairs = pd.Index(list(pair_to_piece), np.int64)
        # The last entries are sentinels for pairs that do not form a piece (index -1).
        self._pair_costs = np.array([*map(costs.get, pair_to_piece.values()), np.inf])
        self._pair_pieces = np.array(
            [*map(symbol_ids.get, pair_to_piece.values()), _NO_SYMBOL]
        )

    def merged(self, words: list[str]) -> pa.ListArray:
        """Return each word's symbols after BPE merging."""
        text = "".join(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        word_offsets = lengths_to_offsets(lengths)
        is_boundary = np.zeros(len(text) + 1, bool)
        for bucket in _bucket_by_length(lengths):
            if len(bucket) >= _TABLE_WORDS:
                positions = concat_ranges(word_offsets[bucket], lengths[bucket])
                is_boundary[positions] = self._openings(
                    code_points[positions], lengths[bucket]
                )
            else:
                for word_index in bucket.tolist():
                    symbols = merged_symbols(words[word_index], self._costs)
                    is_boundary[
                        word_offsets[word_index]
                        + lengths_to_offsets(list(map(len, symbols)))
                    ] = True
        is_boundary[-1] = True
        utf8_sizes = (
            1 + (code_points > 0x7F) + (code_points > 0x7FF) + (code_points > 0xFFFF)
        )
        symbols = to_string_array(
            text.encode(), lengths_to_offsets(utf8_sizes)[is_boundary]
        )
        return to_list_array(symbols, lengths_to_offsets(is_boundary)[word_offsets])

    def _openings(self, points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the code points that start a symbol after all merges are applied."""
        # Every row ends in an empty cell, so that no pair spans two words.
        rows = np.arange(len(lengths))
        width = lengths.max() + 1
        cells = concat_ranges(rows * width, lengths)
        symbols = np.full(len(rows) * width, _NO_SYMBOL)
        symbols[cells] = points
        prev_cell = np.arange(len(symbols)) - 1
        next_cell = np.arange(len(symbols)) + 1
        pairs = self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
        merge_costs = self._pair_costs[pairs]
        while len(rows):
            left = rows * width + merge_costs.reshape(-1, width).take(
                rows, axis=0
            ).argmin(axis=1)
            can_merge = merge_costs[left] < np.inf
            rows, left = rows[can_merge], left[can_merge]
            right = next_cell[left]
            end = next_cell[right]
            symbols[left], symbols[right] = self._pair_pieces[pairs[left]], _NO_SYMBOL
            next_cell[left], prev_cell[end], merge_costs[right] = end, left, np.inf
            new_left = np.concatenate([prev_cell[left], left])
            new_right = np.concatenate([left, end])
            pairs[new_left] = self._pairs.get_indexer(
                symbols[new_left] << 32 | symbols[new_right]
            )
            merge_costs[new_left] = self._pair_costs[pairs[new_left]]
        return symbols[cells] != _NO_SYMBOL


def _bucket_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield word indices in power-of-two length buckets, each split to fit one merge table."""
    bit_lengths = np.frexp(lengths)[1]
    for bit_length in np.unique(bit_lengths).tolist():
        bucket = np.flatnonzero(bit_lengths == bit_length)
        yield from np.array_split(
            bucket, -(-len(bucket) // max(_TABLE_CELLS >> bit_length, 1))
        )


class PieceEncoder:
    """Encodes texts as piece ids, using the processor's vocabulary and normalisation rules."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        self._library = processor
        self._ids = get_text_piece_ids(processor)
        self._byte_ids = get_byte_piece_ids(processor)
        if any(SPACE in piece.lstrip(SPACE) for piece in self._ids):
            raise ValueError("the model has pieces that span several words")
        scores = processor.get_score(list(self._ids.values()))
        self._agendas = BatchMerger(
            {piece: -score for piece, score in zip(self._ids, scores)}
        )
        self._added_prefix = processor.normalize("a").removesuffix("a")
        self._lexicon = WordCache(
            lambda texts: split_normalised_words(processor, texts), self._checked
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's piece ids followed by the EOS id."""
        words, offsets = self._lexicon.look_up(texts)
        return concat_ids_with_eos(words["ids"], offsets, self._library.eos_id())

    def _checked(self, words: list[str]) -> pa.RecordBatch:
        word_ids = self._word_ids(words)
        unprefixed_words = [word.removeprefix(self._added_prefix) for word in words]
        reference_ids = self._library.encode(unprefixed_words, num_threads=1)
        # A standalone space cannot be validated, since sentencepiece adds a prefix space itself.
        if self._added_prefix in words:
            space_index = words.index(self._added_prefix)
            reference_ids[space_index] = word_ids[space_index].as_py()
        if not word_ids.equals(pa.array(reference_ids, _ID_LIST_TYPE)):
            comparisons = zip(words, word_ids.to_pylist(), reference_ids)
            word, ids, expected = next(
                entry for entry in comparisons if entry[1] != entry[2]
            )
            raise ValueError(
                f"sentencepiece encodes {word!r} as {expected}, merging as {ids}"
            )
        return pa.record_batch({"ids": word_ids})

    def _word_ids(self, words: list[str]) -> pa.ListArray:
        merged = self._agendas.merged(words)
        symbols = merged.values.dictionary_encode()
        ids_by_symbol = pa.array(
            map(self._symbol_ids, symbols.dictionary.to_pylist()), _ID_LIST_TYPE
        )
        ids, lengths = flatten_lists(ids_by_symbol.take(symbols.indices))
        offsets = lengths_to_offsets(lengths)[merged.offsets.to_numpy()]
        # Collapse consecutive unknown symbols within a word into a single id.
        keep_mask = ids != self._library.unk_id()
        keep_mask[find_runs(ids)[0]] = keep_mask[offsets[:-1]] = True
        return to_list_array(ids[keep_mask], lengths_to_offsets(keep_mask)[offsets])

    def _symbol_ids(self, symbol: str) -> list[int]:
        if symbol in self._ids:
            return [self._ids[symbol]]
        if self._byte_ids:
            return [self._byte_ids[byte] for byte in symbol.encode()]
        return [self._library.unk_id()]


class PieceDecoder:
    """Decodes piece ids to text by looking up and concatenating each piece's bytes."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        self._size = processor.vocab_size()
        self._unknown = processor.unk_id()
        piece_bytes = [b""] * self._size
        piece_bytes[self._unknown] = processor.decode([self._unknown]).encode()
        for byte, piece_id in enumerate(get_byte_piece_ids(processor)):
            piece_bytes[piece_id] = bytes([byte])
        # Strip the prefix space added during encoding from the first piece of a text.
        first_piece_bytes = list(piece_bytes)
        added_prefix = processor.normalize("a").removesuffix("a")
        for piece, piece_id in get_text_piece_ids(processor).items():
            piece_bytes[piece_id] = piece.replace(SPACE, " ").encode()
            first_piece_bytes[piece_id] = (
                piece.removeprefix(added_prefix).replace(SPACE, " ").encode()
            )
        self._spells = np.array(list(map(bool, piece_bytes)))
        self._spellings = pa.array(piece_bytes + first_piece_bytes, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to a string."""
        ids, lengths = flatten_lists(id_lists)
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        has_text = self._spells[ids]
        ids = ids[has_text]
        offsets = lengths_to_offsets(has_text)[lengths_to_offsets(lengths)]
        ids[offsets[:-1][np.diff(offsets) > 0]] += self._size
        concatenated = pc.binary_join(
            to_list_array(self._spellings.take(ids), offsets), b""
        )
        return pa.array(map(_decode_utf8, concatenated.to_pylist()), pa.string())


def _decode_utf8(spelled: bytes) -> str:
    try:
        return spelled.decode()
    except UnicodeDecodeError:
        return _UNDECODED_BYTE.sub("\ufffd", spelled.decode(errors="surrogateescape"))
