"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles.

Documents are compared with the metric-space join in :mod:`tickbars.llm.voronoi`. Unrelated texts are all at a
distance of about 1 from each other, so randomly sampled pivots would put every text in every window. The initial
regions are therefore built by prefix filtering: two similar sets must share several of their rarest shingles (Wang,
Li and Feng, 2012), and each such shingle assigns the documents containing it to the region of the smallest id among
them. This has no false negatives, and a document that shares too few rare shingles is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tickbars.llm.arrays import ngram_hashes
from tickbars.llm.corpus import (
    join_entry_lists,
    quoted_column_names,
    deduplicate_documents,
)
from tickbars.llm.tasks import (
    ColumnArrays,
    map_text_chunks,
    share,
    sum_partition_vectors,
    text_bytes,
    iter_text_chunks,
)
from tickbars.llm.voronoi import join_regions
from tickbars.llm.words import split_words
from tickbars.operators.graph import find_component_roots
from tickbars.operators.joins import broadcast_if_small, join_summary
from tickbars.scratch import materialize, tidied

_PREFIX_EXTENSION_DIVISOR = 4


@tidied
def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_load: int = 1024,
    cell_bits: int = 20,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (smallest id in the connected component) and ``n_links`` per ``doc_id``.

    Each document is represented as its set of shingles: n-grams of ``shingle_words`` whitespace-separated words, with
    A-Z lowercased. A shorter text is a single shingle. Shingles are compared by 64-bit hash. Two documents are linked
    if their exact similarity is at least ``threshold``. Documents with identical sets are collapsed for the join, and
    links are counted rather than listed. Each task compares about ``max_load`` documents, and shingle frequencies are
    estimated in tables of ``2 ** cell_bits`` counters; neither setting affects the result.

    Null and empty texts have no shingles and no links, and long texts are not truncated. Ids are handled as in
    :func:`deduplicate_documents`, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = deduplicate_documents(docs.select(col("doc_id").cast("long"), "text"))
    signatures = materialize(
        _build_prefix_signatures(texts, shingle_words, min_similarity, cell_bits),
        "shingle-profiles",
    )
    digest_groups = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    doc_nodes = materialize(
        join_summary(signatures.drop("rarest"), digest_groups, ["digest"]).drop(
            "digest"
        ),
        "equal-sets",
    )
    duplicate_ids = broadcast_if_small(
        doc_nodes.filter("doc_id != node").select("doc_id")
    )
    assignments = _assign_initial_regions(
        signatures.join(duplicate_ids, "doc_id", "anti"), min_similarity
    )
    assignments = materialize(
        assignments.join(doc_nodes.select("doc_id", "copies"), "doc_id"),
        "first-regions",
    )
    shingle_sets = materialize(
        _with_shingle_sets(
            join_entry_lists(texts, assignments, "places"), shingle_words
        ),
        "region-members",
    )
    cell_links = materialize(
        join_regions(_explode_regions(shingle_sets), min_similarity, max_load),
        "cell-links",
    )
    link_counts = cell_links.groupBy("node").agg(F.sum("links").alias("links"))
    components = link_counts.join(
        find_component_roots(cell_links.select("node", "root")), "node", "left"
    )
    return join_summary(doc_nodes, components, ["node"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("lower", "node").alias("component_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_join` component, preserving all columns."""
    components = jaccard_join(docs, shingle_words, threshold)
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    return (
        deduplicate_documents(docs)
        .join(broadcast_if_small(duplicate_ids), "doc_id", "anti")
        .select(quoted_column_names(docs))
    )


@dataclass(frozen=True)
class _ShingleFrequencySketch:
    """Corpus-wide hashed counts that define a global ordering of shingles, rarest first.

    A shingle's frequency is estimated from its word frequencies. If its own bucket is well above the median count,
    as with boilerplate, the excess is used instead. Both tables store log2 relative frequencies in units of 1/8 bit.
    """

    by_word: np.ndarray
    by_shingle: np.ndarray

    @classmethod
    def count(
        cls, texts: DataFrame, shingle_words: int, num_buckets: int
    ) -> _ShingleFrequencySketch:
        def count_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            counts = np.zeros((2, num_buckets), np.int64)
            for chunk, _ in iter_text_chunks(batches):
                word_hashes = split_words(chunk).hashes()
                for table, hashes in zip(
                    counts, (word_hashes, ngram_hashes(word_hashes, shingle_words))
                ):
                    table += np.bincount(
                        _cells(hashes, num_buckets), minlength=num_buckets
                    )
            return counts.ravel()

        counts = sum_partition_vectors(
            texts.select(text_bytes().alias("text")), count_partition, 2 * num_buckets
        ).reshape(2, num_buckets)
        median_count = np.median(counts[1])
        counts[1] -= 1.25 * median_count + 4 * np.sqrt(median_count) + 8
        frequencies = np.maximum(counts, 1e-300) / max(counts[0].sum(), 1)
        return cls(*(8 * np.log2(frequencies)).astype(np.int16))

    def keys(self, word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
        """Return a sort key for the shingle at each position: its estimated frequency, then its top 52 hash bits."""
        shingles = ngram_hashes(word_hashes, shingle_words)
        prefix_sums = np.cumulative_sum(
            self.by_word[_cells(word_hashes, len(self.by_word))], include_initial=True
        )
        unigram_estimates = prefix_sums[shingle_words:] - prefix_sums[:-shingle_words]
        estimates = np.maximum(
            unigram_estimates, self.by_shingle[_cells(shingles, len(self.by_shingle))]
        ).clip(-2048, 0)
        return estimates << 52 | (shingles >> 12).astype(np.int64)


def _cells(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return hashes.view(np.int64) & (num_buckets - 1)


def _build_shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_words: int
) -> Iterable[tuple[np.ndarray, ...]]:
    """Yield each text's sorted distinct shingles and one position for each. Positions are None for a short text."""
    shingles = ngram_hashes(word_hashes, shingle_words).view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        if end - start < shingle_words:
            text_hash = ngram_hashes(word_hashes[start:end], max(end - start, 1)).view(
                np.int64
            )
            yield text_hash ^ (end - start), None
            continue
        order = np.argsort(shingles[start : end - shingle_words + 1]) + start
        sorted_shingles = shingles[order]
        is_first = np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
        yield sorted_shingles[is_first], order[is_first]


def _build_prefix_signatures(
    texts: DataFrame, shingle_words: int, threshold: Fraction, cell_bits: int
) -> DataFrame:
    """Compute the size, digest and prefix (the ``rarest`` shingles) of each document's shingle set.

    The prefix length is the maximum number of shingles a matching document can be missing, plus one, plus an
    extension. A matching document therefore contains more prefix shingles than the length of the extension.
    """
    broadcast_sketch = share(
        texts.sparkSession,
        _ShingleFrequencySketch.count(texts, shingle_words, 1 << cell_bits),
    )
    distance_numerator, denominator = (1 - threshold).as_integer_ratio()

    def compute_signatures(chunk: list[bytes], batch: pa.RecordBatch) -> ColumnArrays:
        words = split_words(chunk)
        word_hashes = words.hashes()
        sort_keys = broadcast_sketch.value.keys(word_hashes, shingle_words)
        shingle_sets = _build_shingle_sets(word_hashes, words.bounds, shingle_words)
        sizes, digests, prefixes = [], [], []
        for doc_id, (shingles, positions) in zip(
            batch["doc_id"].to_numpy(), shingle_sets
        ):
            sizes.append(len(shingles))
            # Use the id as the digest of an empty set so that empty documents are not treated as duplicates.
            digests.append(
                xxhash.xxh3_128_digest(shingles) if len(shingles) else doc_id.tobytes()
            )
            sorted_keys = (
                shingles if positions is None else np.sort(sort_keys[positions])
            )
            max_missing = len(shingles) * distance_numerator // denominator
            prefixes.append(
                sorted_keys[
                    : max_missing + max_missing // _PREFIX_EXTENSION_DIVISOR + 1
                ]
            )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "digest": digests,
            "rarest": prefixes,
        }

    return map_text_chunks(
        texts,
        compute_signatures,
        "doc_id long, n_shingles long, digest binary, rarest array<long>",
    )


def _assign_initial_regions(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``doc_id``, ``region``) pairs such that any two linked documents share a region.

    Each document skips its most frequent shared shingles, up to the prefix extension length of its smallest possible
    match. Two matching documents still both keep the least frequent shingle they have in common.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_match_size_sql = (
        f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
    )
    min_extension = expr(
        f"int({min_match_size_sql} * {denominator - numerator} div {denominator} div {_PREFIX_EXTENSION_DIVISOR}) as surplus"
    )
    postings = signatures.select("doc_id", explode("rarest").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("region")
    )
    shared_postings = postings.join(
        materialize(shingle_stats.filter("holders > 1"), "shared-shingles"), "shingle"
    )
    regions_by_frequency = sort_array(
        collect_list(struct("holders", "region")), asc=False
    )["region"].alias("all")
    candidates = (
        shared_postings.groupBy("doc_id")
        .agg(regions_by_frequency)
        .join(signatures.select("doc_id", min_extension), "doc_id")
    )
    assignments = candidates.withColumn(
        "all", array_distinct(F.slice("all", col("surplus") + 1, size("all")))
    )
    assignments = assignments.select(
        "doc_id", array_min("all").alias("least"), explode("all").alias("region")
    )
    assignments = materialize(assignments, "places")
    # A region is redundant if it has a single member, or if all its members also share a region with a smaller id.
    is_required = (F.min("least") < F.max("least")) | (F.min("least") == col("region"))
    regions = (
        assignments.groupBy("region")
        .agg((is_required & (F.count("*") > 1)).alias("needed"))
        .filter("needed")
    )
    return join_summary(assignments, regions, ["region"]).select("doc_id", "region")


def _with_shingle_sets(assigned_docs: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_chunk(chunk: list[bytes], batch: pa.RecordBatch) -> ColumnArrays:
        words = split_words(chunk)
        shingle_sets = [
            shingles.tobytes()
            for shingles, _ in _build_shingle_sets(
                words.hashes(), words.bounds, shingle_words
            )
        ]
        return {
            "node": batch["doc_id"],
            "copies": batch["copies"],
            "regions": batch["regions"],
            "elements": shingle_sets,
        }

    regions = sort_array("places.region").alias("regions")
    copies = col("places.copies")[0].alias("copies")
    schema = "node long, copies long, regions array<long>, elements binary"
    return map_text_chunks(
        assigned_docs.select("doc_id", "text", regions, copies), shingle_chunk, schema
    )


def _explode_regions(shingle_sets: DataFrame) -> DataFrame:
    """Emit a row per region, with earlier regions in ``marks`` so a pair is compared in its first shared region."""
    hashed = shingle_sets.withColumn(
        "regions", transform("regions", lambda region: xxhash64(region))
    )
    exploded = hashed.select("*", posexplode("regions").alias("earlier", "region"))
    return exploded.select(
        "region",
        "node",
        "copies",
        F.slice("regions", 1, "earlier").alias("marks"),
        "elements",
    )
