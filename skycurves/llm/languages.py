"""Language identification for multilingual documents.

Each language is modelled as a distribution over hashed character n-grams, estimated from labelled
documents. A document is split into short spans, each assumed to be monolingual.
Expectation-maximisation (EM) estimates the maximum-likelihood mixture weights, and a language is
added to the mixture only if the likelihood gain exceeds a penalty (Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents", 2014).

Training shuffles only pre-aggregated counts, and prediction requires no shuffle.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.llm.batches import lengths_to_offsets, slice_batches
from skycurves.llm.texts import text_or_empty
from skycurves.scaling.frames import materialize

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
SPAN_LENGTH = 16
SMOOTHING = 0.01
EM_STEPS = 50
EM_TOLERANCE = 1e-3

# Together these limit the model size to 128 MB.
BUCKET_BITS = 17
MAX_LANGUAGES = 256

# An odd multiplier that spreads character codes over all 32 bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each n-gram bucket (rows) in each language (columns)."""

    languages: list[str]
    log_probs: np.ndarray


def fit_languages(labelled_docs: DataFrame) -> LanguageModel:
    """Fit an n-gram distribution for each `lang`, using the full `text` of every row.

    Rows with a null `lang` or no letters are ignored, and duplicate rows are counted each time.
    If no rows remain, the model has no languages.
    """
    rows = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    ngram_counts = materialize(
        rows.mapInArrow(_count_ngrams, "lang string, bucket long, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("bucket", "count")).alias("grams"))
        .select("lang", "grams.bucket", "grams.count")
    )
    if ngram_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    table = ngram_counts.toArrow().sort_by("lang")
    probs = np.full(
        (1 << BUCKET_BITS, table.num_rows), SMOOTHING / (1 << BUCKET_BITS), np.float32
    )
    for column, (buckets, bucket_counts) in enumerate(
        zip(table["bucket"], table["count"])
    ):
        counts = bucket_counts.values.to_numpy()
        probs[buckets.values.to_numpy(), column] += (
            (1 - SMOOTHING) * counts / counts.sum()
        )
    return LanguageModel(table["lang"].to_pylist(), np.log(probs))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Predict the languages of each row, returning `doc_id`, `lang_pred`, `score` and `mixture`.

    `lang_pred` is the dominant language, `score` is its weight, and `mixture` maps each selected
    language to its weight. Each additional language must improve the log-likelihood by `penalty`
    times the log of the text length. Ties are broken by language sort order.

    Null texts and texts without letters get `und`, a score of 0 and an empty mixture, as do all
    texts if the model has no languages. Rows are scored independently; other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_probs)
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log_probs = broadcast_model.value
        labels = pa.array([UNDETERMINED, *languages])
        for batch in slice_batches(batches):
            texts = batch["text"].to_pylist()
            valid_rows = [
                row for row, text in enumerate(texts) if any(map(str.isalpha, text))
            ]
            weights = np.zeros((len(texts), len(labels)))
            if valid_rows and languages:
                scored_spans = _span_log_likelihoods(
                    [texts[row] for row in valid_rows], log_probs
                )
                weights[valid_rows, 1:] = select_mixtures(*scored_spans, penalty)
            selected = weights > 0
            mixtures = pa.MapArray.from_arrays(
                lengths_to_offsets(selected.sum(axis=1)),
                labels.take(selected.nonzero()[1]),
                weights[selected],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(weights.argmax(axis=1)),
                    "score": weights.max(axis=1),
                    "mixture": mixtures,
                }
            )

    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        predict_batches,
        "doc_id long, lang_pred string, score double, mixture map<string, double>",
    )


def select_mixtures(
    log_likelihoods: np.ndarray, span_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the mixture weights (documents by languages) with the best penalised likelihood.

    `log_likelihoods` has one row per language and one column per span. `span_counts` gives the
    number of consecutive spans in each document. Languages are added in descending order of their
    weight in the full mixture, until even the full mixture's likelihood cannot offset the penalty.
    """
    n_languages = len(log_likelihoods)
    relative_ll = log_likelihoods - log_likelihoods.max(axis=0)
    monolingual_ll = np.add.reduceat(
        relative_ll, lengths_to_offsets(span_counts)[:-1], axis=1, dtype=np.float64
    )
    best_weights = np.eye(n_languages)[:, monolingual_ll.argmax(axis=0)]
    best_score = monolingual_ll.max(axis=0)

    likelihoods = np.exp(np.maximum(relative_ll, -50))
    full_weights, upper_bound = _fit_mixture_weights(
        likelihoods, span_counts, np.ones_like(best_weights)
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    for size in range(2, n_languages + 1):
        cost = (size - 1) * penalty * np.log(span_counts * SPAN_LENGTH)
        can_improve = upper_bound - cost > best_score
        if not can_improve.any():
            break
        weights, mixture_ll = _fit_mixture_weights(
            likelihoods, span_counts, (ranks < size) & can_improve
        )
        improved = can_improve & (mixture_ll - cost > best_score)
        best_weights[:, improved], best_score[improved] = (
            weights[:, improved],
            (mixture_ll - cost)[improved],
        )
    return best_weights.T


def _fit_mixture_weights(
    likelihoods: np.ndarray, span_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's allowed languages and return the weights and log-likelihoods."""
    weights = allowed / np.maximum(allowed.sum(axis=0), 1)
    mixture_ll = np.zeros(len(span_counts))
    doc_indices = np.arange(len(span_counts))
    active = allowed.any(axis=0)
    for _ in range(EM_STEPS):
        if not active.any():
            break
        likelihoods = likelihoods.compress(np.repeat(active, span_counts), axis=1)
        doc_indices = doc_indices[active]
        span_counts = span_counts[active]
        starts = lengths_to_offsets(span_counts)[:-1]
        joint = likelihoods * np.repeat(weights[:, doc_indices], span_counts, axis=1)
        marginal = joint.sum(axis=0)
        expected_counts = np.add.reduceat(joint / marginal, starts, axis=1)
        new_weights = expected_counts / expected_counts.sum(axis=0)
        active = (
            np.abs(new_weights - weights[:, doc_indices]).max(axis=0) > EM_TOLERANCE
        )
        weights[:, doc_indices], mixture_ll[doc_indices] = new_weights, np.add.reduceat(
            np.log(marginal), starts
        )
    return weights, mixture_ll


def _span_log_likelihoods(
    texts: list[str], log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihoods (languages by spans) and the span count of each text.

    Log-likelihoods are averaged over the n-gram lengths.
    """
    letters, span_counts = _encode_letters(texts)
    totals = np.zeros((span_counts.sum(), log_probs.shape[1]), np.float32)
    for buckets in _hash_ngrams(letters):
        for column in buckets.reshape(-1, SPAN_LENGTH).T:
            totals += log_probs.take(column, axis=0)
    return np.ascontiguousarray(totals.T) / MAX_NGRAM_LENGTH, span_counts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(1 << BUCKET_BITS, np.int64)
            for rows in slice_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                for buckets in _hash_ngrams(
                    _encode_letters(rows["text"].to_pylist())[0]
                ):
                    counts += np.bincount(buckets, minlength=len(counts))
            seen_buckets = np.flatnonzero(counts[1:]) + 1
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen_buckets)),
                    "bucket": seen_buckets,
                    "count": counts[seen_buckets],
                }
            )


def _encode_letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as lower-case code points, along with the span count of each text.

    Characters other than letters and combining marks are encoded as 0. Each text is padded to a
    whole number of spans, with enough padding that no n-gram crosses into the next text.
    """
    span_counts = np.array(
        [(len(text) + MAX_NGRAM_LENGTH) // SPAN_LENGTH + 1 for text in texts]
    )
    padded = "".join(
        text.ljust(count * SPAN_LENGTH)
        for text, count in zip(texts, span_counts.tolist())
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lowercase_lookup = np.zeros(code_points.max() + 1, np.uint32)
    for character in map(chr, np.flatnonzero(np.bincount(code_points))):
        if unicodedata.category(character)[0] in "LM":
            lowercase_lookup[ord(character)] = ord(character.lower()[0])
    return lowercase_lookup.take(code_points), span_counts


def _hash_ngrams(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, yield the bucket of the n-gram ending at each position (0 if it has no letters)."""
    hashes = np.zeros_like(letters)
    for _ in range(MAX_NGRAM_LENGTH):
        hashes = (np.roll(hashes, 1) + letters) * _HASH_MULTIPLIER
        yield hashes >> (32 - BUCKET_BITS)
