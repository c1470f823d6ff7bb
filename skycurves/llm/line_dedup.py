"""Corpus-wide removal of near-duplicate lines using an exact set similarity join.

Each line is treated as a set of words. With words sorted by ascending frequency, two similar lines
must share a word in their prefixes. Only the prefixes are joined, with length and positional
filters (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008),
and candidate pairs are verified against the actual words. Only built-in Spark functions are used.

One earlier match is enough to mark a line as a duplicate, so large groups never need an all-pairs
comparison. Identical sets are deduplicated first. Every line then probes a small index of the
earliest lines in each hot group, and only the lines still unmatched probe the full index.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.llm.storage import Store, materialise, workspace
from skycurves.llm.texts import bind_once, text_or_empty
from skycurves.scaling.frames import broadcast_if_small, top_n_per_key, suffix_columns

# Number of hash bits in the word frequency table, which every task holds. Hash collisions
# overestimate a word's frequency, which slows the join but never loses a match.
RARITY_BITS = 20

# Lines with more words than this use 128 parity bits instead of 64.
LONG_LINE_THRESHOLD = 80

# A group is hot if more than this many lines share the same two prefix words.
HOT_GROUP_THRESHOLD = 8

# Number of lines from each hot group to keep in the hot group index.
HOT_GROUP_REPRESENTATIVES = 4

_PAGE_SIZE = 4096

# Composite key that identifies a line and defines its sort order.
_LINE_KEY = ["doc", "line"]
_OTHER_LINE_KEY = ["doc_b", "line_b"]
_A_IS_LATER = "doc_a > doc_b OR doc_a = doc_b AND line_a > line_b"


def drop_repeated_lines(
    docs: DataFrame, percent: int = 80, rarity_bits: int = RARITY_BITS
) -> DataFrame:
    """Remove lines of `text` that match an earlier line, preserving all rows and columns.

    Lines are split on line feeds and words on ASCII whitespace. Two lines match if the Jaccard
    similarity of their word sets is at least `percent`. Lines are ordered by `doc_id` (nulls last),
    then by position; an earlier line counts as a match even if it is itself removed. The added
    columns `n_lines` and `n_removed` count non-blank lines and overwrite columns of the same name.

    Blank lines and null texts are preserved. Different texts with the same id are ordered by hash.
    Rows with the same id and text are treated as one document and all get the same result.
    """
    if not 0 < percent <= 100:
        raise ValueError("the similarity lies from 1 to 100 percent")
    texts = docs.select(*_document_key(), text_or_empty().alias("text"))
    retained = _find_retained_lines(texts, percent, rarity_bits)

    def filter_lines(lines: Column) -> Column:
        blank_indices = F.array_compact(
            F.transform(lines, lambda line, i: F.when(~line.rlike(r"\S"), i))
        )
        return bind_once(blank_indices, lambda indices: rebuild_row(lines, indices))

    def rebuild_row(lines: Column, blank_indices: Column) -> Column:
        retained_indices = F.coalesce("numbers", F.array())
        output_lines = F.transform(
            F.sort_array(F.concat(blank_indices, retained_indices)), lambda i: lines[i]
        )
        n_lines = F.coalesce(
            F.array_size(lines) - F.array_size(blank_indices), F.lit(0)
        ).cast("long")
        return (
            F.col("row")
            .withField("text", F.array_join(output_lines, "\n"))
            .withField("n_lines", n_lines)
            .withField("n_removed", n_lines - F.size(retained_indices))
        )

    rows = docs.select(F.struct("*").alias("row"), *_document_key())
    joined = rows.join(retained, ["doc", "first_line"], "left")
    return joined.select(
        F.inline(F.array(bind_once(F.split("row.text", "\n"), filter_lines)))
    )


def _document_key() -> list[Column]:
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [
        doc.alias("doc"),
        F.shiftright(F.xxhash64(text_or_empty()), 1).alias("first_line"),
    ]


def _find_retained_lines(docs: DataFrame, percent: int, rarity_bits: int) -> DataFrame:
    """Return, per document, the `numbers` of the non-blank lines that match no earlier line."""
    lines = _split_lines(docs.withColumn("text", _normalise_whitespace())).withColumn(
        "text", F.trim("text")
    )
    with workspace(docs.sparkSession) as store:
        rarity = store(_rarity(docs, rarity_bits)).scalar()
        word_sets = store(
            _deduplicate_word_sets(
                lines.where("text != ''"), rarity, rarity_bits, percent
            )
        )
        hot_index = broadcast_if_small(_build_hot_group_index(word_sets, store))
        candidates = _find_earlier_candidates(
            _build_prefix_postings(word_sets), hot_index, percent
        )
        best_candidates = top_n_per_key(
            candidates, _LINE_KEY, ["differing", *_OTHER_LINE_KEY]
        )
        hot_duplicates = _find_verified_duplicates(
            best_candidates, docs, percent, store
        )

        matched_keys = broadcast_if_small(hot_duplicates)
        matched, unmatched = (
            word_sets.join(matched_keys, _LINE_KEY, how)
            for how in ("left_semi", "left_anti")
        )
        probes = _build_prefix_postings(unmatched)
        index = broadcast_if_small(store(_build_prefix_postings(matched)))
        pairs = _self_join_candidates(probes, percent).unionByName(
            _find_earlier_candidates(probes, index, percent)
        )
        other_duplicates = _find_verified_duplicates(
            pairs.distinct(), docs, percent, store
        )
        retained = (
            word_sets.join(
                broadcast_if_small(hot_duplicates.unionByName(other_duplicates)),
                _LINE_KEY,
                "left_anti",
            )
            .groupBy("doc", (F.col("line") - F.col("number")).alias("first_line"))
            .agg(F.collect_list("number").alias("numbers"))
        )
        return materialise(retained, "kept-lines")


def _split_lines(docs: DataFrame) -> DataFrame:
    exploded = docs.selectExpr(
        "doc", "first_line", r"posexplode(split(text, '\n')) AS (number, text)"
    )
    return exploded.selectExpr("doc", "first_line + number AS line", "number", "text")


def _normalise_whitespace() -> Column:
    """Collapse whitespace within each line of `text`, so words can be split without a regex."""
    text = F.col("text")
    separators = (F.lit(sep.encode()) for sep in ["  ", *"\t\v\f\r"])
    needs_normalising = reduce(
        or_, (F.contains(text.cast("binary"), sep) for sep in separators)
    )
    return F.when(
        needs_normalising, F.regexp_replace(text, r"[^\S\n]+", " ")
    ).otherwise(text)


def _rarity(docs: DataFrame, bits: int) -> DataFrame:
    """Build a single array holding the log-scaled word frequency of each hash bucket.

    Any word ordering gives the same matches, so splitting on spaces and line feeds is enough here.
    """
    words = docs.selectExpr(r"explode(split(replace(text, '\n', ' '), ' ')) AS word")
    counts = words.groupBy(F.expr(f"hash(word) & {2**bits - 1}").alias("id")).count()
    # Add empty buckets after aggregating, since an earlier union would copy each word into a row.
    all_buckets = docs.sparkSession.range(2**bits).withColumn("count", F.lit(1))
    level = F.least(F.log2(F.sum("count")) * 4, F.lit(127)).cast("tinyint")
    return (
        counts.unionByName(all_buckets)
        .groupBy("id")
        .agg(level.alias("level"))
        .groupBy(F.floor(F.col("id") / _PAGE_SIZE).alias("page"))
        .agg(
            F.sort_array(F.collect_list(F.struct("id", "level")))["level"].alias(
                "levels"
            )
        )
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("page", "levels")))["levels"]
            )
        )
        .toDF("levels")
    )


def _deduplicate_word_sets(
    lines: DataFrame, rarity: Column, bits: int, percent: int
) -> DataFrame:
    """Return the earliest line for each word set, with the set's `size`, `prefix` and parity bits.

    Each word flips one bit of `parity`. In long lines, half of the words also flip that bit of
    `half_parity`. The Hamming distance is a lower bound on the number of differing words, which
    prunes nearly all pairs that share a rare word by chance (Sandes, Teodoro and Melo, "Bitmap
    Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations", 2017).
    """
    level = f"shiftleft(bigint(levels[hash(word) & {2**bits - 1}]), 56)"
    # Non-nullable tokens let Spark sort primitives instead of boxed objects.
    token = f"coalesce({level} | shiftrightunsigned(xxhash64(word), 8), 0L)"
    tokens = f"transform(split(text, ' '), word -> {token})"
    parity = "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft({}, hash(token)))"
    half_parity = parity.format("token & 1")
    prefix = f"slice(tokens, 1, int(size(tokens) * {100 - percent:d}L DIV 100) + 1)"
    # Spark collapses the first two projections, so `levels` is never copied into a row. Exploding a
    # one-element array stops it from collapsing the later ones, which would recompute the tokens.
    return (
        lines.withColumn("levels", rarity)
        .selectExpr(*_LINE_KEY, "number", f"{tokens} AS tokens")
        .selectExpr(
            *_LINE_KEY,
            "number",
            "explode(array(sort_array(array_distinct(tokens)))) tokens",
        )
        .selectExpr(
            "xxhash64(tokens) AS fingerprint",
            "size(tokens) AS size",
            f"{parity.format('1L')} AS parity",
            f"if(size(tokens) > {LONG_LINE_THRESHOLD}, {half_parity}, NULL) AS half_parity",
            f"struct(doc, line, number, transform({prefix}, t -> hash(t)) AS prefix) AS holder",
        )
        .groupBy("fingerprint", "size", "parity", "half_parity")
        .agg(F.min("holder").alias("holder"))
        .select("holder.*", "size", "parity", "half_parity")
    )


def _build_prefix_postings(word_sets: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one posting per prefix token; `rest` counts that token and all later ones in the set."""
    return word_sets.selectExpr("*", "posexplode(prefix) AS (place, token)").selectExpr(
        "token",
        *_LINE_KEY,
        "size",
        "size - place AS rest",
        "parity",
        "half_parity",
        *extra_cols,
    )


def _build_hot_group_index(word_sets: DataFrame, store: Store) -> DataFrame:
    """Build postings for the earliest lines of the largest hot group per token and size bucket."""
    keyed_sets = word_sets.withColumn(
        "anchor", F.xxhash64(F.array_min("prefix"), F.array_max("prefix"))
    )
    hot_groups = store(
        keyed_sets.groupBy("anchor").count().where(F.col("count") > HOT_GROUP_THRESHOLD)
    )
    hot_sets = keyed_sets.join(broadcast_if_small(hot_groups), "anchor")
    postings = _build_prefix_postings(
        top_n_per_key(hot_sets, ["anchor"], _LINE_KEY, HOT_GROUP_REPRESENTATIVES),
        "count",
    )
    bucketed = postings.withColumn("scale", F.floor(F.log2("size") * 2))
    index = top_n_per_key(
        bucketed,
        ["token", "scale"],
        [F.desc("count"), *_LINE_KEY],
        HOT_GROUP_REPRESENTATIVES,
    )
    return store(index.drop("count", "scale"))


def _self_join_candidates(postings: DataFrame, percent: int) -> DataFrame:
    """Self-join the postings to generate candidate pairs.

    The first token shared by two matching lines occurs early in the shorter line's prefix. Late
    postings, which hold the most frequent tokens, are therefore never joined to each other. The
    early and late postings are each shuffled once.
    """
    is_early = F.expr(f"rest * {100 + percent:d}L >= size * {2 * percent:d}L")
    early = postings.where(is_early)
    late = postings.where(~is_early)
    late_early_pairs = _join_and_filter_postings(late, early, percent).where(
        "doc_a != doc_b OR line_a != line_b"
    )
    return _find_earlier_candidates(early, early, percent).unionByName(
        _orient_later_first(late_early_pairs)
    )


def _find_earlier_candidates(
    probes: DataFrame, index: DataFrame, percent: int
) -> DataFrame:
    """Return candidate pairs in which the indexed line precedes the probe line."""
    return _orient_later_first(
        _join_and_filter_postings(probes, index, percent).where(_A_IS_LATER)
    )


def _orient_later_first(pairs: DataFrame) -> DataFrame:
    later = (f"if({_A_IS_LATER}, {name}_a, {name}_b) AS {name}" for name in _LINE_KEY)
    earlier = (
        f"if({_A_IS_LATER}, {name}_b, {name}_a) AS {name}_b" for name in _LINE_KEY
    )
    return pairs.selectExpr(*later, *earlier, "differing")


def _join_and_filter_postings(
    probes: DataFrame, index: DataFrame, percent: int
) -> DataFrame:
    """Join postings on token and apply the positional, length and bitmap filters.

    From their first shared token onwards, both lines must have enough tokens to reach the required
    overlap. `differing`, a lower bound on the number of differing words derived from the set sizes
    and parity bits, must also be within what the similarity threshold allows.
    """
    full_xor = "parity_a ^ parity_b"
    half_xor = "half_parity_a ^ half_parity_b"
    hamming = f"coalesce(bit_count({half_xor}) + bit_count({half_xor} ^ {full_xor}), bit_count({full_xor}))"
    min_difference = f"greatest(abs(size_a - size_b), {hamming})"
    join_condition = f"""token_a = token_b
        AND least(rest_a, rest_b) * {100 + percent:d}L >= (size_a + size_b) * {percent:d}L
        AND {min_difference} * {100 + percent:d}L <= (size_a + size_b) * {100 - percent:d}L"""
    pairs = suffix_columns(probes, "_a").join(
        suffix_columns(index, "_b"), F.expr(join_condition)
    )
    return pairs.withColumn("differing", F.expr(min_difference))


def _find_verified_duplicates(
    pairs: DataFrame, docs: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and return the later line of each match."""
    pairs = store(pairs.select(*_LINE_KEY, *_OTHER_LINE_KEY))
    line_keys = store(
        pairs.select(*_LINE_KEY).union(pairs.select(*_OTHER_LINE_KEY)).distinct()
    )
    candidate_docs = docs.join(
        broadcast_if_small(line_keys.select("doc")), "doc", "left_semi"
    )
    lines = _split_lines(candidate_docs).join(
        broadcast_if_small(line_keys), _LINE_KEY, "left_semi"
    )
    texts = store(
        lines.select(*_LINE_KEY, F.trim(_normalise_whitespace()).alias("text"))
    )
    # Split after the joins, since a line is smaller as a string than as an array.
    word_sets = "array_distinct(split(text, ' ')) words, array_distinct(split(text_b, ' ')) words_b"
    text_pairs = pairs.join(suffix_columns(texts, "_b"), _OTHER_LINE_KEY).join(
        texts, _LINE_KEY
    )
    is_similar = f"""size(array_intersect(words, words_b)) * {100 + percent:d}L
        >= (size(words) + size(words_b)) * {percent:d}L"""
    verified = text_pairs.selectExpr(
        *_LINE_KEY, f"inline(array(struct({word_sets})))"
    ).where(is_similar)
    return store(verified.select(*_LINE_KEY).distinct())
