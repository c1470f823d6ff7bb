"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.llm import (
    jaccard_join,
    languages,
    line_dedup,
    neighbours,
    packing,
    pieces,
    quality,
    secret_scan,
    sharding,
    token_counts,
)
from skycurves.llm.storage import vocabulary_path
from skycurves.llm.texts import text_or_empty

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
SEQUENCE_TOKENS = 4096
SHARDS = 40
FOLDS = 5
QUERY_STRIDE = 100


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return pieces.encode(docs, vocabulary_path(PIECE_MODEL), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by byte size."""
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    return sharding.assign_shards(
        read_documents(spark, data_dir), SHARDS, checksum
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, using 5-word shingles."""
    return jaccard_join.similar_documents(read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector among all other vectors."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    query_vectors = embeddings.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(neighbours.build_graph(embeddings), query_vectors)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier corpus lines removed."""
    return line_dedup.drop_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation."""
    return token_counts.count_tokens(
        read_documents(spark, data_dir), vocabulary_path(PIECE_MODEL)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a hash of its strong matches.

    Strong matches come from detectors that need no surrounding context.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    strong_kinds = [
        detector.kind for detector in secret_scan.DETECTORS if not detector.weak
    ]
    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures, a too-short-or-repetitive flag and overall result."""
    basic_rules = F.array(F.lit("length"), F.lit("repeated_phrases"))
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", basic_rules).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def pack(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return each piece with its ids and checksum."""
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER)
    packed_df = packing.pack_documents(
        docs, tokenizer_path, PACKING_END_ID, SEQUENCE_TOKENS, ["lang"]
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return pack(read_documents(spark, data_dir)).drop("ids")


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language, holding out one of five folds from training."""
    docs = read_documents(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    model = languages.fit_languages(docs.where(fold != 0))
    return languages.identify_languages(docs, model).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        "lang_pred",
        "score",
        F.array_join(F.map_keys("mixture"), ",").alias("languages"),
    )
