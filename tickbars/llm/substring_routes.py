"""Candidate generation for substring deduplication: route each document piece to the earlier pieces it may match.

Matching every document against every shard of the corpus would be quadratic. Winnowing (Schleimer, Wilkerson and
Aiken, 2003) assigns each window of words an anchor, the minimum hash of the short n-grams within it. Adjacent
windows usually share an anchor and form a segment, and only one row per segment is shuffled. Identical windows have
identical anchors, so no duplicate is missed. Windows are looked up individually only where segments share an anchor
but have different fingerprints, such as at the boundaries of a copied passage.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct

from tickbars.llm.arrays import ngram_hashes, concat_ranges, sliding_minimum
from tickbars.llm.corpus import join_entry_lists
from tickbars.llm.tasks import ColumnArrays, map_text_chunks
from tickbars.llm.words import split_words
from tickbars.operators.joins import join_summary
from tickbars.scratch import materialize, tidied


@tidied
def find_routes(texts: DataFrame, min_words: int, piece_words: int) -> DataFrame:
    """Return candidate pairs as ``doc_id``, ``piece`` and ``reference`` (an earlier text's ``doc_id`` and ``piece``).

    Piece ``p`` contains the next ``piece_words`` windows of ``min_words`` words, starting at word ``p * piece_words``.
    Any window that also occurs in a document with a smaller id is guaranteed to occur in one of the piece's references.
    """
    schema = "doc_id long, start int, stop int, anchor long, fingerprint long"
    segments = materialize(
        map_text_chunks(
            texts, partial(_fingerprint_segments, min_words, piece_words), schema
        ),
        "segments",
    )
    anchors = segments.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min("fingerprint") < F.max("fingerprint")).alias("varied"),
    )
    shared_segments = segments.join(
        materialize(anchors.filter("shared").drop("shared"), "anchors"), "anchor"
    ).drop("anchor")
    shared_segments = materialize(
        _with_first_occurrence(shared_segments, piece_words), "shared-segments"
    )
    unresolved_spans = materialize(
        merge_spans(shared_segments.filter("varied and doc_id = reference.doc_id")),
        "unsettled",
    )
    schema = "doc_id long, start int, fingerprint long"
    windows = map_text_chunks(
        join_entry_lists(texts, unresolved_spans, "segments"),
        partial(_fingerprint_windows, min_words),
        schema,
    )
    windows = _with_first_occurrence(materialize(windows, "windows"), piece_words)
    routes = shared_segments.unionByName(windows, allowMissingColumns=True).filter(
        "reference.doc_id < doc_id"
    )
    return routes.select("doc_id", "piece", "reference").distinct()


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` spans within each ``doc_id``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.select(
        "doc_id", "start", "stop", (col("start") > prev_max_stop).alias("opens")
    )
    runs = flagged.withColumn("run", count_if("opens").over(doc_window)).groupBy(
        "doc_id", "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop(
        "run"
    )


def _with_first_occurrence(rows: DataFrame, piece_words: int) -> DataFrame:
    pieces = rows.withColumn("piece", expr(f"start div {piece_words}"))
    first_occurrences = pieces.groupBy("fingerprint").agg(
        F.min(struct("doc_id", "piece")).alias("reference")
    )
    return join_summary(pieces, first_occurrences, ["fingerprint"]).drop("fingerprint")


def _fingerprint_segments(
    min_words: int, piece_words: int, texts: list[bytes], rows: pa.RecordBatch
) -> ColumnArrays:
    """Group consecutive windows with the same anchor and piece into segments, each with a combined fingerprint."""
    words = split_words(texts, lower=False)
    hashes = words.hashes()
    window_counts = np.maximum(words.counts() - min_words + 1, 0)
    positions = concat_ranges(words.bounds[:-1], window_counts)
    starts = concat_ranges(np.zeros_like(window_counts), window_counts)
    ngram_size = (min_words + 2) // 3
    anchors = sliding_minimum(
        ngram_hashes(hashes, ngram_size), min_words - ngram_size + 1
    )[positions]
    segment_offsets = np.flatnonzero(
        (starts % piece_words == 0) | (anchors != np.roll(anchors, 1))
    )
    return {
        "doc_id": rows["doc_id"].take(words.owners_at(positions[segment_offsets])),
        "start": starts[segment_offsets],
        "stop": starts[segment_offsets] + np.diff(segment_offsets, append=len(starts)),
        "anchor": anchors[segment_offsets].view(np.int64),
        "fingerprint": np.add.reduceat(
            ngram_hashes(hashes, min_words)[positions], segment_offsets
        ).view(np.int64),
    }


def _fingerprint_windows(
    min_words: int, texts: list[bytes], rows: pa.RecordBatch
) -> ColumnArrays:
    """Compute a fingerprint for every window in each row's ``segments``."""
    words = split_words(texts, lower=False)
    segments = rows["segments"].flatten()
    window_counts = (
        segments.field("stop").to_numpy() - segments.field("start").to_numpy()
    )
    row_indices = np.repeat(
        np.repeat(np.arange(len(rows)), rows["segments"].value_lengths()), window_counts
    )
    starts = concat_ranges(segments.field("start").to_numpy(), window_counts)
    fingerprints = ngram_hashes(words.hashes(), min_words)[
        words.bounds[row_indices] + starts
    ]
    return {
        "doc_id": rows["doc_id"].take(row_indices),
        "start": starts,
        "fingerprint": fingerprints.view(np.int64),
    }
