"""Exact substring deduplication: remove long passages seen in earlier documents, using sharded suffix automata.

Documents are streamed through an automaton to compute their matching statistics, and every maximal match of at
least the threshold length is removed. The reference is the corpus itself, split into pieces of bounded length, and
:mod:`tickbars.llm.substring_routes` determines which reference shards each piece has to probe.

Automata for the most frequently referenced pieces are broadcast, so boilerplate and heavily duplicated text are
matched map-side, avoiding a shuffle and task skew. The full reference grows with the corpus and must not pass through
a single machine, so each remaining shard is shuffled together with its probes and its automaton built on an executor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from tickbars.llm.corpus import (
    join_entry_lists,
    quoted_column_names,
    deduplicate_documents,
)
from tickbars.llm.substring_routes import find_routes, merge_spans
from tickbars.llm.suffix_automaton import SuffixAutomaton
from tickbars.llm.tasks import (
    ColumnArrays,
    with_text_annotations,
    map_groups,
    map_text_chunks,
    share,
    unique_column_name,
)
from tickbars.llm.words import split_words
from tickbars.operators.joins import join_summary
from tickbars.scratch import materialize, tidied

_SPANS_DDL = "doc_id long, start long, stop long"
_PIECES_DDL = "doc_id long, start long, shard long, is_reference boolean, words binary"
# A shard with more probes than this is salted across several tasks to limit skew.
_PROBES_PER_TASK = 256


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = 50,
    piece_words: int = 1024,
    shard_pieces: int = 16,
    broadcast_pieces: int = 256,
) -> DataFrame:
    """Remove from ``text`` every run of at least ``min_words`` words found in a document with a smaller ``doc_id``.

    Words are split on whitespace and compared by 64-bit hash, without normalization. Matches are computed against
    the original input, so the first document containing a passage keeps it, and repeats within a single document are
    not removed. Whitespace outside the removed spans is preserved. Adds ``n_words``, ``n_removed`` and
    ``removed_spans`` (``start`` and ``stop`` as zero-based word offsets).

    Each shard has about ``shard_pieces`` pieces of ``piece_words`` words, and at most ``broadcast_pieces`` pieces are
    broadcast; these tuning parameters do not affect the result. Null and empty texts are unchanged, and long texts
    are not truncated. Ids are handled as in :func:`deduplicate_documents`. Existing columns with the output names are
    overwritten, other columns are preserved, and empty input gives empty output.
    """
    docs = deduplicate_documents(docs)
    texts = docs.select(col("doc_id").cast("long"), "text")
    spans = _repeated_spans(
        texts, min_words, piece_words, shard_pieces, broadcast_pieces
    )
    spans_col = unique_column_name(docs, "found")
    remaining_col = unique_column_name(docs, "rest")
    with_spans = join_entry_lists(docs, spans, spans_col, "left")
    with_spans = with_spans.select(
        *quoted_column_names(docs),
        coalesce(sort_array(spans_col), array()).alias(spans_col),
    )
    annotated = with_text_annotations(
        with_spans,
        partial(_remove_spans, remaining_col),
        f"{remaining_col} binary, n_words long, n_removed long",
        col(spans_col),
    )
    output_columns = {
        "text": coalesce(col(remaining_col).cast("string"), "text"),
        "removed_spans": col(spans_col),
    }
    return annotated.withColumns(output_columns).drop(spans_col, remaining_col)


@tidied
def _repeated_spans(
    texts: DataFrame,
    min_words: int,
    piece_words: int,
    shard_pieces: int,
    broadcast_pieces: int,
) -> DataFrame:
    routes = find_routes(texts, min_words, piece_words)
    reference_counts = materialize(routes.groupBy("reference").count(), "references")
    hot_references = reference_counts.orderBy(desc("count"), "reference").limit(
        broadcast_pieces
    )
    hot_references = materialize(
        hot_references.select(
            "reference", _reference_shard_id(broadcast_pieces // shard_pieces + 1)
        ),
        "popular",
    )
    extract_pieces = partial(_extract_pieces, min_words, piece_words)
    broadcast_spans = _match_broadcast(
        texts,
        routes.join(broadcast(hot_references), "reference"),
        extract_pieces,
        min_words,
    )
    shuffle_routes = routes.join(broadcast(hot_references), "reference", "anti")
    shuffle_routes = shuffle_routes.select(
        "*", _reference_shard_id(reference_counts.count() // shard_pieces + 1)
    )
    return merge_spans(
        broadcast_spans.union(
            _match_shuffled(texts, shuffle_routes, extract_pieces, min_words)
        )
    )


def _reference_shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("reference"), lit(n_shards)).alias("shard")


def _assign_pieces_to_shards(routes: DataFrame) -> DataFrame:
    """Return the distinct reference pieces and probe pieces of each shard."""
    references = routes.select("reference.*", "shard", lit(True).alias("is_reference"))
    return materialize(
        references.union(
            routes.select("doc_id", "piece", "shard", lit(False))
        ).distinct(),
        "parts",
    )


def _match_broadcast(
    texts: DataFrame, routes: DataFrame, extract_pieces: partial, min_words: int
) -> DataFrame:
    assignments = _assign_pieces_to_shards(routes)
    references = map_text_chunks(
        join_entry_lists(texts, assignments.filter("is_reference"), "parts"),
        extract_pieces,
        _PIECES_DDL,
    ).collect()
    automata = {
        shard: SuffixAutomaton(
            (row.doc_id, _unpack_word_hashes(row.words))
            for row in references
            if row.shard == shard
        )
        for shard in {row.shard for row in references}
    }
    broadcast_automata = share(texts.sparkSession, automata)

    def match_chunk(chunk: list[bytes], rows: pa.RecordBatch) -> ColumnArrays:
        pieces = extract_pieces(chunk, rows)
        piece_automata = map(broadcast_automata.value.get, pieces["shard"])
        return _match_spans(
            zip(piece_automata, pieces["doc_id"], pieces["start"], pieces["words"]),
            min_words,
        )

    return map_text_chunks(
        join_entry_lists(texts, assignments.filter("not is_reference"), "parts"),
        match_chunk,
        _SPANS_DDL,
    )


def _match_shuffled(
    texts: DataFrame, routes: DataFrame, extract_pieces: partial, min_words: int
) -> DataFrame:
    salt_counts = routes.groupBy("shard").agg(
        ceil(count("*") / _PROBES_PER_TASK).alias("lanes")
    )
    salted_shard = xxhash64("shard", pmod(xxhash64("doc_id", "piece"), "lanes"))
    assignments = _assign_pieces_to_shards(
        join_summary(routes, salt_counts, ["shard"]).withColumn("shard", salted_shard)
    )

    def match_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        automaton = SuffixAutomaton(
            (row["doc_id"], _unpack_word_hashes(row["words"]))
            for row in rows
            if row["is_reference"]
        )
        probes = [
            (automaton, row["doc_id"], row["start"], row["words"])
            for row in rows
            if not row["is_reference"]
        ]
        yield _match_spans(probes, min_words)

    return map_groups(
        map_text_chunks(
            join_entry_lists(texts, assignments, "parts"), extract_pieces, _PIECES_DDL
        ),
        "shard",
        [],
        match_shard,
        _SPANS_DDL,
    )


def _extract_pieces(
    min_words: int, piece_words: int, texts: list[bytes], rows: pa.RecordBatch
) -> ColumnArrays:
    """Extract packed word hashes for each row's ``parts``. Pieces overlap so that every window fits entirely in one."""
    words = split_words(texts, lower=False)
    hashes_by_doc = np.split(words.hashes(), words.bounds[1:-1])
    pieces = {"doc_id": [], "start": [], "shard": [], "is_reference": [], "words": []}
    for doc_id, parts, doc_hashes in zip(
        rows["doc_id"].to_pylist(), rows["parts"].to_pylist(), hashes_by_doc
    ):
        for part in parts:
            start = part["piece"] * piece_words
            packed_hashes = doc_hashes[
                start : start + piece_words + min_words - 1
            ].tobytes()
            for column, value in zip(
                pieces.values(),
                (doc_id, start, part["shard"], part["is_reference"], packed_hashes),
            ):
                column.append(value)
    return pieces


def _unpack_word_hashes(packed_hashes: bytes) -> list[int]:
    return np.frombuffer(packed_hashes, np.int64).tolist()


def _match_spans(
    probes: Iterable[tuple[SuffixAutomaton, int, int, bytes]], min_words: int
) -> ColumnArrays:
    spans = [np.empty((3, 0), np.int64)]
    for automaton, doc_id, offset, packed_hashes in probes:
        starts, stops = automaton.repeated_spans(
            _unpack_word_hashes(packed_hashes), doc_id, min_words
        )
        spans.append([np.full(len(starts), doc_id), starts + offset, stops + offset])
    return dict(zip(("doc_id", "start", "stop"), np.concatenate(spans, axis=1)))


def _remove_spans(
    rest_name: str, texts: list[bytes], found: pa.ListArray
) -> ColumnArrays:
    """Remove each span with its trailing whitespace, plus its leading whitespace if the span ends the text."""
    words = split_words(texts, lower=False)
    spans_by_text = found.to_pylist()
    remaining_texts = []
    for text, spans, word_start, word_stop, text_offset in zip(
        texts, spans_by_text, words.bounds, words.bounds[1:], words.origins
    ):
        if not spans:
            remaining_texts.append(None)
            continue
        offsets = np.append(words.starts[word_start:word_stop] - text_offset, len(text))
        boundaries = [
            0,
            *offsets[[span[field] for span in spans for field in ("start", "stop")]],
            len(text),
        ]
        remaining = b"".join(
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
        remaining_texts.append(
            remaining.rstrip()
            if spans[-1]["stop"] == word_stop - word_start
            else remaining
        )
    removed_counts = [
        sum(span["stop"] - span["start"] for span in spans) for spans in spans_by_text
    ]
    return {
        rest_name: remaining_texts,
        "n_words": words.counts(),
        "n_removed": removed_counts,
    }
