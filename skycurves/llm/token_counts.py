"""Count tokens under a unigram model without materializing the tokens.

The best segmentation of a word's prefix depends only on that prefix. Each task therefore inserts
its distinct pre-tokens into a trie that stores a Viterbi forward score and a token count per node.
Words with a common prefix share that computation, and a word's count is read from its terminal
node. No shuffle is required.
"""

from array import array
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skycurves.llm.batches import WordCache, slice_batches
from skycurves.llm.pieces import (
    get_byte_piece_ids,
    split_normalised_words,
    get_text_piece_ids,
)
from skycurves.llm.storage import broadcast_vocabulary
from skycurves.llm.texts import text_or_empty

TRIE_NODES = 600_000

# Subtracted from the lowest piece score to get the score of an out-of-vocabulary token.
UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Return `doc_id`, `n_pretokens`, `n_tokens` and `log_prob` for each row's best segmentation.

    Pieces come from a SentencePiece model; see `unigram_scores`. The most likely segmentation is
    used, with ties broken by fewest tokens. Null or empty text yields zeros. Rows are counted
    independently, regardless of id, and other columns are ignored.
    """
    model_broadcast = broadcast_vocabulary(docs.sparkSession, model_path)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = SentencePieceProcessor(model_proto=model_broadcast.value)
        trie = ForwardTrie(
            unigram_scores(tokenizer), byte_fallback=bool(get_byte_piece_ids(tokenizer))
        )
        cache = WordCache(
            lambda texts: split_normalised_words(tokenizer, texts), trie.terminals
        )
        for batch in slice_batches(batches):
            words, offsets = cache.look_up(batch["text"])
            row_ids = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            scores, counts = (
                np.bincount(row_ids, col, batch.num_rows) for col in words.columns
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pretokens": np.diff(offsets),
                    "n_tokens": counts.astype(np.int64),
                    "log_prob": scores.astype(np.float64),
                }
            )

    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        count_batch_tokens,
        "doc_id long, n_pretokens long, n_tokens long, log_prob double",
    )


def unigram_scores(tokenizer: SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probability of each piece.

    Unigram models store these directly. BPE models store integer scores that only rank the pieces,
    so their probabilities are derived from the ranks using Zipf's law.
    """
    piece_ids = get_text_piece_ids(tokenizer)
    scores = np.array(tokenizer.get_score(list(piece_ids.values())))
    if np.array_equal(scores, scores.round()):
        weights = 1 / (1 + np.searchsorted(np.sort(-scores), -scores))
        scores = np.log(weights / weights.sum())
    return dict(zip(piece_ids, scores.tolist()))


class ForwardTrie:
    """A word trie that caches the score and token count of each prefix's best segmentation.

    An out-of-vocabulary character counts as one token, or one per UTF-8 byte with `byte_fallback`.
    The trie is cleared once it exceeds `TRIE_NODES` nodes, to bound memory usage.
    """

    def __init__(self, piece_scores: Mapping[str, float], byte_fallback: bool) -> None:
        # Index every suffix of each piece so the search for longer ones can stop at the first miss.
        suffixes = (
            piece[start:] for piece in piece_scores for start in range(1, len(piece))
        )
        self._endings = dict.fromkeys(suffixes, -np.inf) | dict(piece_scores)
        self._unknown_score = min(piece_scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._clear()

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])

    def __len__(self) -> int:
        return len(self._children)

    def terminals(self, words: list[str]) -> pa.RecordBatch:
        """Insert words and return the `score` and `count` at each word's terminal node."""
        results = np.fromiter(
            map(self.insert, words), np.dtype((np.float64, 2)), len(words)
        )
        return pa.record_batch({"score": results[:, 0], "count": results[:, 1]})

    def insert(self, word: str) -> tuple[float, int]:
        """Insert a word and return its best score and token count, computing only new nodes."""
        if len(self._children) > TRIE_NODES:
            self._clear()
        children, node, path = self._children, 0, [0]
        for character in word:
            edge = node << 21 | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._new_node(word, path)
            path.append(node)
        return self._scores[node], self._counts[node]

    def _new_node(self, word: str, path: list[int]) -> int:
        """Add a node extending `path` by one character, scored over its possible final pieces."""
        scores = self._scores
        counts = self._counts
        get_suffix_score = self._endings.get
        end = len(path)
        best_score = get_suffix_score(word[end - 1], -np.inf)
        best_count = 1
        if best_score < self._unknown_score:
            best_count = len(word[end - 1].encode()) if self._byte_fallback else 1
            best_score = best_count * self._unknown_score
        best_score = scores[path[-1]] + best_score
        best_count = counts[path[-1]] + best_count
        start = end - 2
        while (
            start >= 0
            and (piece_score := get_suffix_score(word[start:end])) is not None
        ):
            prefix_node = path[start]
            score = scores[prefix_node] + piece_score
            if score > best_score or (
                score == best_score and counts[prefix_node] < best_count
            ):
                best_score = score
                best_count = counts[prefix_node] + 1
            start -= 1
        scores.append(best_score)
        counts.append(best_count)
        return len(scores) - 1
