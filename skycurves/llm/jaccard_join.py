"""Exact near-duplicate clustering by Jaccard similarity of word shingle sets.

All links (pairs of similar documents) come from the metric-space join in `metric_join`. However,
nearly all pairs share no shingle and are at distance 1, where pivots cannot separate them. The
initial regions are therefore derived from the shingles, in two steps with no false negatives:

1. Prune isolated documents. A document with too many shingles that occur nowhere else is outside
   the join radius of every other. Counting packed hashes identifies these documents, which make up
   most of a corpus.
2. Deduplicate the remaining sets and apply prefix filtering. Each shared shingle uses one of the
   sets containing it as its pivot. A set is assigned to the pivot regions of its rarest shingles,
   taking enough of them that two linked sets always share a region.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from skycurves.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    find_runs,
    slice_batches,
)
from skycurves.llm.metric_join import MetricJoin
from skycurves.llm.storage import Store, materialise, workspace
from skycurves.llm.texts import text_or_empty
from skycurves.scaling.components import connected_components
from skycurves.scaling.frames import broadcast_if_small, top_n_per_key, spread

# Bytes of text that a task hashes per slice, and bytes of input text per shingle bucket. A slice of
# this size has few enough rows for 16-bit row indices.
SHINGLE_COUNT_BYTES = 4 << 20

# An odd multiplier that mixes a word's hash across all 64 bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def similar_documents(
    docs: DataFrame, width: int = 5, join: MetricJoin = MetricJoin()
) -> DataFrame:
    """Return the `doc_id`, `n_shingles`, `component_id` and `n_links` of each row.

    A text's shingle set is its distinct n-grams of `width` words, with A-Z lowercased; a shorter
    text forms a single shingle. Two rows are linked if the Jaccard similarity of their sets is at
    least `join.percent`. `component_id` is the smallest id in the row's connected component.
    `n_links` counts the other rows linked to it directly, and is null unless `join.count_links`.

    A text that is null or has no words has no links. The input is not deduplicated, so duplicate
    rows link to each other. `component_id` is null only if all ids in the component are null. Other
    columns are ignored.
    """
    keyed_docs = docs.select("doc_id", _row_key())
    return keyed_docs.join(_label_rows(docs, width, join), "key").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.when(F.lit(join.count_links), F.col("n_links")).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, join: MetricJoin = MetricJoin()
) -> DataFrame:
    """Keep one row with the smallest id per `similar_documents` component, with all its columns.

    Rows without words are singleton components and are always kept.
    """
    labels = _label_rows(docs, width, replace(join, count_links=False))
    clustered_keys = labels.where(F.isnotnull("first_key")).select("key")
    canonical_keys = labels.where(F.col("key") == F.col("first_key")).select("key")
    keyed_docs = docs.select(F.struct("*").alias("row"), _row_key())
    singletons = keyed_docs.join(broadcast_if_small(clustered_keys), "key", "left_anti")
    canonical_docs = keyed_docs.join(
        broadcast_if_small(canonical_keys), "key", "left_semi"
    )
    deduplicated = top_n_per_key(canonical_docs, ["key"], [F.col("row").cast("string")])
    return singletons.unionByName(deduplicated).select("row.*")


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's shingles."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    shingles = np.zeros(len(words) - width + bool(words), np.uint64)
    for offset in range(width):
        shingles = (shingles ^ shingles >> 29) * _HASH_MULTIPLIER + hashes[
            offset : offset + len(shingles)
        ]
    shingles = np.sort(shingles.view(np.int64))
    return shingles[find_runs(shingles)[0]]


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty()).alias("key")


def _label_rows(docs: DataFrame, width: int, join: MetricJoin) -> DataFrame:
    """Return the results per row key; `first_key` and `component_id` are null for singletons."""
    if width < 1 or not 0 < join.percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity lies from 1 to 100 percent"
        )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        _row_key(),
        text_or_empty().cast("binary").alias("text"),
    )
    with workspace(docs.sparkSession) as store:
        isolated = store(_find_isolated_rows(texts.drop("doc_id"), width, join.percent))
        candidates = texts.join(
            broadcast_if_small(isolated.select("key")), "key", "left_anti"
        )
        shingled = store(_with_shingle_sets(candidates, width))
        first_row = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
        )
        digest_groups = store(
            shingled.where("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("key").alias("node"),
                F.count("*").alias("copies"),
                first_row.alias("first"),
            )
        )
        shingle_sets = store(
            top_n_per_key(shingled, ["digest"], ["key"]).selectExpr(
                "key AS node", "shingles"
            )
        )
        assignments = _assign_initial_regions(shingle_sets, join.percent, store).join(
            digest_groups, "node"
        )
        region_members = (
            shingle_sets.join(
                store(assignments.select("node", "copies", "regions")), "node"
            )
            .selectExpr("*", "posexplode(regions) AS (place, region)")
            .selectExpr(
                "region",
                "node",
                "copies",
                "shingles",
                "slice(regions, 1, place) AS marks",
            )
        )
        links = store(join.run(store(region_members), store))
        labelled = shingled.select("key", "digest", "n_shingles").distinct()
        labelled = labelled.join(
            _label_components(digest_groups, links, store), "digest", "left"
        )
        all_labels = labelled.drop("digest").unionByName(
            isolated, allowMissingColumns=True
        )
        return materialise(all_labels.fillna(0, "n_links"), "similar-documents")


def _find_isolated_rows(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the `key` and `n_shingles` of rows that share too few shingles to have a link.

    Each slice's shingles are shuffled to hash buckets, and the unshared ones are regrouped by
    slice. They are shuffled as 32-bit hashes; a collision makes a shingle look shared, which is
    safe. Shingles are deduplicated within a slice, so a frequent shingle does not skew its bucket.
    """
    n_buckets = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // SHINGLE_COUNT_BYTES + 1

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SHINGLE_COUNT_BYTES):
            yield from _bucket_shingles(batch, width, n_buckets)

    def select_isolated(parcels: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(parcels["rows"].drop_null()[0].values)
        sizes = rows["n_shingles"].to_numpy()
        n_unshared = np.bincount(
            _unpack_binary(parcels["owners"], np.uint16), minlength=len(sizes)
        )
        return rows.filter(100 * (sizes - n_unshared) < percent * sizes)

    slice_schema = (
        "slice binary, rows array<struct<key: long, n_shingles: long>>, owners binary"
    )
    bucketed = texts.mapInArrow(
        bucket_batches, f"bucket long, repeated binary, once binary, {slice_schema}"
    )
    unshared = (
        spread(bucketed, "bucket")
        .groupBy("bucket")
        .applyInArrow(_keep_unshared_shingles, slice_schema)
    )
    by_slice = spread(unshared, "slice").groupBy("slice")
    return by_slice.applyInArrow(
        select_isolated, "key long, n_shingles long"
    ).distinct()


def _bucket_shingles(
    batch: pa.RecordBatch, width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition a slice's shingles into one record per bucket.

    `repeated` holds the shingles found in multiple rows of the slice. `once` holds the rest, with
    their row indices in `owners`. Exactly one record also carries the slice's `rows`.
    """
    shingle_sets = [shingle_set(text, width) for text in batch["text"].to_pylist()]
    sizes = list(map(len, shingle_sets))
    hashes = np.concatenate(shingle_sets) % (n_buckets << 32)
    if not len(hashes):
        return
    order = np.argsort(hashes)
    starts, counts = find_runs(hashes[order])
    repeated = order[starts[counts > 1]]
    once = order[starts[counts == 1]]
    row_indices = np.repeat(np.arange(len(shingle_sets), dtype=np.uint16), sizes)
    bucket_ids = np.unique(hashes >> 32)

    def pack_by_bucket(values: np.ndarray, indices: np.ndarray) -> pa.Array:
        return _packed(
            values[indices], np.searchsorted(hashes[indices] >> 32, bucket_ids)
        )

    slice_id = xxh3_128_digest(batch["key"].to_numpy().tobytes())
    rows = pa.StructArray.from_arrays([batch["key"], sizes], ["key", "n_shingles"])
    has_rows = np.arange(len(bucket_ids)) == int.from_bytes(slice_id) % len(bucket_ids)
    yield pa.record_batch(
        {
            "bucket": bucket_ids,
            "repeated": pack_by_bucket(hashes.astype(np.uint32), repeated),
            "once": pack_by_bucket(hashes.astype(np.uint32), once),
            "slice": pa.repeat(slice_id, len(bucket_ids)),
            "rows": to_list_array(rows, [0, len(rows)]).take(
                pa.array(0 * bucket_ids, mask=~has_rows)
            ),
            "owners": pack_by_bucket(row_indices, once),
        }
    )


def _keep_unshared_shingles(parcels: pa.Table) -> pa.Table:
    """Filter the `owners` in a bucket's records to shingles that occur in exactly one row."""
    once, repeated = (
        _unpack_binary(parcels[column], np.uint32) for column in ("once", "repeated")
    )
    hashes = np.concatenate([once, repeated])
    order = np.argsort(hashes)
    starts, counts = find_runs(hashes[order])
    unshared = np.sort(order[starts[counts == 1]])
    unshared = unshared[unshared < len(once)]
    offsets = lengths_to_offsets(
        pc.binary_length(parcels["once"]).to_numpy() // once.itemsize
    )[:-1]
    row_indices = _packed(
        _unpack_binary(parcels["owners"], np.uint16)[unshared],
        np.searchsorted(unshared, offsets),
    )
    return parcels.select(["slice", "rows"]).append_column("owners", row_indices)


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.array(
        [chunk.tobytes() for chunk in np.split(values, starts[1:])], pa.binary()
    )


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _with_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = [
                shingle_set(text, width) for text in batch["text"].to_pylist()
            ]
            sizes = list(map(len, shingle_sets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "key": batch["key"],
                    "digest": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                    ],
                    "n_shingles": sizes,
                    "shingles": to_list_array(
                        np.concatenate(shingle_sets), lengths_to_offsets(sizes)
                    ),
                }
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id long, key long, digest binary, n_shingles long, shingles array<long>",
    )


def _assign_initial_regions(
    shingle_sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Return the sorted `regions` of each `node`: the pivot regions of its rarest shared shingles.

    This is prefix filtering. With shingles ordered rarest first, the suffix starting at the first
    shingle two linked sets share contains their whole intersection, which is at least `percent` of
    each set. Regions with only one set are dropped.
    """
    postings = shingle_sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    pivots = store(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("region"))
        .where("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "region")
    assignments = store(
        postings.join(pivots, "shingle")
        .groupBy("node", "size", "holders", "region")
        .count()
        .withColumn("following", F.sum("count").over(frequency_window))
        .where(100 * F.col("following") >= percent * F.col("size").cast("long"))
        .select("node", "region")
        .distinct()
    )
    shared_regions = assignments.groupBy("region").count().where("count > 1")
    return (
        assignments.join(shared_regions, "region", "left_semi")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("region")).alias("regions"))
    )


def _label_components(
    digest_groups: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    """Return the component label and link count of each `digest` in a multi-row component."""
    edges = links.selectExpr("0L AS scope", "node AS node_a", "root AS node_b")
    labels = connected_components(edges.where("node_a != node_b").distinct()).drop(
        "scope"
    )
    labelled = store(
        digest_groups.join(labels, "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .where("component IS NOT NULL OR copies > 1")
        .withColumn("component", F.coalesce("component", "node"))
    )
    canonical_rows = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    return labelled.join(canonical_rows, "component").selectExpr(
        "digest",
        "leader.doc_id AS component_id",
        "leader.key AS first_key",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
