"""Deduplicate repeated passages using relative Lempel-Ziv parsing.

Text is greedily factorized against reference blocks of earlier text (Kuruppu, Puglisi and Zobel, 2010), and factors
at least one window long are duplicates. Parsing every document against every block would take quadratic time, so
blocks are built such that each span of text can match in only one of them:

1. A window's anchor is its word n-gram with the minimum hash (its minimizer), so equal windows have equal anchors.
   Consecutive windows that share an anchor form a segment. A segment whose anchor occurs only once cannot match.
2. The remaining segments are sorted by anchor and then by corpus position. A contiguous run of them forms a block.
3. Each block is indexed, and each of its segments is parsed against the preceding ones by comparing words.

Hashes only determine partitioning, never whether text matches. To limit skew, segments with a hot anchor are split
into individual windows, and each task shuffles only the earliest of the identical segments it sees.

Words are delimited by ASCII whitespace, and a null text has none. Documents are deduplicated with `deduplicate_by_id`,
and an empty table produces no rows. Texts are never truncated, and parsing one takes roughly twenty times its size in
memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.llm.arrays import (
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)
from weighbridge.llm.batches import Batches, batch_column, map_batches
from weighbridge.llm.corpus import deduplicate_by_id
from weighbridge.llm.words import Words, split_bytes
from weighbridge.sources.scratch import Stage, stage, workspace

WINDOW = 20
MAX_SEGMENTS_PER_ANCHOR = 1_000

_MAX_CACHED_SEGMENTS = 100_000
_FACTOR_COLUMNS = ("doc_id", "start", "length", "source_doc_id", "source_start")
_ROUTED_COLUMNS = {
    "key": pa.int64(),
    **dict.fromkeys(_FACTOR_COLUMNS, pa.int64()),
    "words": pa.binary(),
}
_FACTOR_SCHEMA = ", ".join(f"{name} bigint" for name in _FACTOR_COLUMNS)
_ROUTED_SCHEMA = f"key bigint, {_FACTOR_SCHEMA}, words binary"
_REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW,
    max_segments_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove from each `text` every sequence of `window` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Adds `n_words`,
    `n_removed` and `removed_spans`, the half-open word ranges [`start`, `end`). Whitespace in the remaining text is
    preserved, and null texts stay null.
    """
    with_removals = _with_removals(documents, window, max_segments_per_anchor)
    return _apply_removals(
        with_removals, *with_removals.schema["removal"].dataType.names
    )


def drop_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Deduplicate `text` like `remove_repeats` without adding columns, dropping documents that lose all their words."""
    with_removals = _with_removals(documents, window, MAX_SEGMENTS_PER_ANCHOR)
    return _apply_removals(
        with_removals.filter(
            "removal.n_removed = 0 OR removal.n_removed < removal.n_words"
        ),
        "text",
    )


def find_repeated_factors(
    documents: DataFrame,
    window: int = WINDOW,
    max_segments_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return the factors that map each repeated passage to an earlier occurrence.

    The `length` words at `start` in `doc_id` equal those at `source_start` in `source_doc_id`. Factors may overlap,
    and together they cover exactly the words that `remove_repeats` removes.
    """
    with workspace(documents.sparkSession) as materialize:
        return stage(
            _compute_factors(
                deduplicate_by_id(documents),
                window,
                max_segments_per_anchor,
                materialize,
            ),
            "factors",
        )


def _with_removals(
    documents: DataFrame, window: int, max_segments_per_anchor: int
) -> DataFrame:
    """Compute each document's `removal` struct, nesting the input columns in `row` to avoid name collisions."""
    documents = deduplicate_by_id(documents)
    with workspace(documents.sparkSession) as materialize:
        factors_by_doc = _compute_factors(
            documents, window, max_segments_per_anchor, materialize
        ).groupBy("doc_id")
        spans = stage(
            factors_by_doc.agg(
                F.collect_list(F.struct("start", "length")).alias("spans")
            ),
            "spans",
        )
    joined = documents.select("doc_id", F.struct("*").alias("row")).join(
        spans, "doc_id", "left"
    )
    return joined.select(
        "row",
        batch_column(joined, _remove_spans, _REMOVAL_SCHEMA, "row.text", "spans").alias(
            "removal"
        ),
    )


def _apply_removals(with_removals: DataFrame, *field_names: str) -> DataFrame:
    row = F.col("row")
    for name in field_names:
        row = row.withField(name, F.col("removal")[name])
    return with_removals.select(row.alias("row")).select("row.*")


def _compute_factors(
    documents: DataFrame, window: int, max_segments_per_anchor: int, materialize: Stage
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    candidates = _find_repeated_segments(
        texts, window, max_segments_per_anchor, materialize
    )
    # A task's output depends on its input order, so sort the rows to keep task retries deterministic.
    routed = map_batches(
        texts.join(candidates, "doc_id").sortWithinPartitions("doc_id"),
        partial(_route_segments, window),
        _ROUTED_SCHEMA,
    )
    blocks = routed.repartition("key").sortWithinPartitions("key", "doc_id", "start")
    return map_batches(blocks, partial(_parse_blocks, window), _FACTOR_SCHEMA)


def _find_repeated_segments(
    texts: DataFrame, window: int, max_segments_per_anchor: int, materialize: Stage
) -> DataFrame:
    """Return each document's `segments` with a repeated anchor. The temporary table of all segments is then deleted."""
    with workspace(texts.sparkSession) as materialize_temp:
        schema = "anchor bigint, doc_id bigint, start bigint, n_windows bigint"
        segments = materialize_temp(
            map_batches(texts, partial(_find_segments, window), schema), "segments"
        )
        repeated_anchors = materialize_temp(
            segments.groupBy("anchor").count().filter("count > 1"), "anchors"
        )
        is_hot_anchor = (F.col("count") > max_segments_per_anchor).alias("is_crowded")
        segment_list = F.sort_array(
            F.collect_list(F.struct("start", "n_windows", "anchor", is_hot_anchor))
        )
        return materialize(
            segments.join(repeated_anchors, "anchor")
            .groupBy("doc_id")
            .agg(segment_list.alias("segments")),
            "wanted",
        )


def _find_segments(window: int, batches: Batches) -> Batches:
    """Split texts into segments by anchor. Longer anchors repeat less often by chance, but produce more segments."""
    anchor_words = max(1, 2 * window // 5)
    for batch in batches:
        words = Words(batch["text"])
        if not (
            starts := ranges(
                words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
            )
        ).size:
            continue
        hashes = words.gram_hashes(anchor_words)
        # Store the position in the low 32 bits so that ties between hashes resolve to the leftmost one.
        sort_keys = hashes >> 32 << 32 | np.arange(len(words), dtype=np.uint64)
        anchor_positions = _sliding_minimum(sort_keys, window - anchor_words + 1)[
            starts
        ].astype(np.uint32)
        first_windows = np.flatnonzero(
            np.append(True, anchor_positions[1:] != anchor_positions[:-1])
        )
        doc_indices = np.searchsorted(words.bounds, starts[first_windows], "right") - 1
        yield pa.record_batch(
            {
                "anchor": hashes[anchor_positions[first_windows]].view(np.int64),
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts[first_windows] - words.bounds[doc_indices],
                "n_windows": np.diff(first_windows, append=len(starts)),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _route_segments(window: int, batches: Batches) -> Batches:
    """Emit each segment's `words` with its block `key`, or emit a factor directly if the task has already seen it.

    Documents must arrive sorted by id. A factor points to the most recent earlier copy and is extended when the next
    factor continues it, so a heavily duplicated passage or a run of the same few words costs one row per occurrence.
    """
    last_seen: dict[bytes, tuple[int, int]] = {}
    for batch in batches:
        rows: list[_RoutedRecord] = []
        for anchor, doc_id, start, length, text in _iter_segment_texts(batch, window):
            source, last_seen[text] = last_seen.get(text), (doc_id, start)
            if source is None:
                key = xxhash.xxh3_64_intdigest(text) >> 1 if anchor is None else anchor
                rows.append(_RoutedRecord(key, doc_id, start, length, None, None, text))
            elif rows and rows[-1].is_continued_by(doc_id, start, source):
                rows[-1] = rows[-1]._replace(length=start + length - rows[-1].start)
            else:
                rows.append(_RoutedRecord(doc_id, doc_id, start, length, *source, None))
        yield pa.record_batch(list(zip(*rows, strict=True)), pa.schema(_ROUTED_COLUMNS))
        if len(last_seen) > _MAX_CACHED_SEGMENTS:
            last_seen.clear()


class _RoutedRecord(NamedTuple):
    """A segment with its `words`, or a factor with its source."""

    key: int
    doc_id: int
    start: int
    length: int
    source_doc_id: int | None
    source_start: int | None
    words: bytes | None

    def is_continued_by(self, doc_id: int, start: int, source: tuple[int, int]) -> bool:
        """Return whether the factor at `start` in `doc_id` overlaps or adjoins this one and their sources align."""
        offset = start - self.start
        is_contiguous = (
            self.words is None and doc_id == self.doc_id and offset <= self.length
        )
        return is_contiguous and source == (
            self.source_doc_id,
            self.source_start + offset,
        )


def _iter_segment_texts(
    batch: pa.RecordBatch, window: int
) -> Iterator[tuple[int | None, int, int, int, bytes]]:
    """Iterate over segments as (anchor, doc_id, start, length, text) tuples.

    Segments with a hot anchor are split into individual windows, whose anchor is None.
    """
    words = Words(batch["text"])
    starts, n_windows, anchors, is_hot_anchor = (
        np.asarray(field) for field in batch["segments"].flatten().flatten()
    )
    n_parts = np.where(is_hot_anchor, n_windows, 1)
    segment_indices = lengths_to_segment_ids(n_parts)
    doc_indices = lengths_to_segment_ids(list_lengths(batch["segments"]))[
        segment_indices
    ]
    starts = ranges(starts, n_parts)
    lengths = np.where(is_hot_anchor, window, n_windows + window - 1)[segment_indices]

    joined_text = pc.binary_join(
        to_list_array(words.values().cast(pa.binary()), [len(words)]), b" "
    )[0].as_py()
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    first_words = words.bounds[doc_indices] + starts
    slices = map(
        slice,
        offsets[first_words].tolist(),
        (offsets[first_words + lengths] - 1).tolist(),
    )
    return zip(
        np.ma.masked_array(anchors, is_hot_anchor)[segment_indices].tolist(),
        batch["doc_id"].to_numpy()[doc_indices].tolist(),
        starts.tolist(),
        lengths.tolist(),
        (joined_text[byte_slice] for byte_slice in slices),
        strict=True,
    )


def _parse_blocks(window: int, batches: Batches) -> Batches:
    """Parse each batch as one reference block and yield its factors.

    Segments from earlier batches are prepended if they share the batch's first key and introduced new windows.
    """
    carryover = pa.RecordBatch.from_pylist([], pa.schema(_ROUTED_COLUMNS))
    for batch in batches:
        is_segment = batch["words"].is_valid()
        yield batch.filter(pc.invert(is_segment)).select(_FACTOR_COLUMNS)
        if is_segment.true_count:
            segments = pa.concat_batches(
                [carryover, batch.filter(is_segment).cast(carryover.schema)]
            )
            block = _ReferenceBlock(segments, window)
            yield from block.factors(first_segment=len(carryover))
            keys = segments["key"].to_numpy()
            carryover = segments.filter(block.has_new_window & (keys == keys[-1]))


class _ReferenceBlock:
    """Segments in corpus order, encoded as one sequence of word codes and indexed by each window's first position."""

    def __init__(self, segments: pa.RecordBatch, window: int) -> None:
        words = Words(segments["words"])
        self._window = window
        self._bounds = words.bounds
        self._owners = words.owners()
        self._doc_ids = segments["doc_id"].to_numpy()
        self._starts = segments["start"].to_numpy()
        self._codes, _ = words.coded()

        positions = ranges(words.bounds[:-1], words.counts - window + 1)
        windows = sliding_window_view(self._codes, window)[positions]
        encoded_windows = split_bytes(
            windows.ravel(), np.arange(len(positions) + 1) * windows.strides[0]
        ).dictionary_encode()
        window_codes = encoded_windows.indices.to_numpy()
        first_positions = positions[np.unique(window_codes, return_index=True)[1]]
        self._first_place = np.zeros(len(words), np.int64)
        self._first_place[positions] = first_positions[window_codes]
        self.has_new_window = (
            np.bincount(self._owners[first_positions], minlength=len(segments)) > 0
        )

    def factors(self, first_segment: int) -> Batches:
        """Yield the factors of all segments from `first_segment` onward, vectorized across segments.

        If the window at the cursor occurs earlier in the block, the match is extended as far as the words agree.
        Otherwise the word is a literal. A greedy parse would resume after the factor and miss a repeat that straddles
        its end, so the cursor resumes at the first window that crosses that boundary.
        """
        cursors = self._bounds[first_segment:-1].copy()
        ends = self._bounds[first_segment + 1 :]
        while cursors.size:
            is_match = self._first_place[cursors] < cursors
            targets = cursors[is_match]
            sources = self._first_place[cursors[is_match]]
            lengths = self._extended(targets, sources)
            yield pa.record_batch(
                [*self._in_corpus(targets), lengths, *self._in_corpus(sources)],
                _FACTOR_COLUMNS,
            )
            cursors[is_match] += lengths - self._window
            has_next_window = cursors + self._window < ends
            cursors = cursors[has_next_window] + 1
            ends = ends[has_next_window]

    def _extended(self, targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
        max_lengths = np.minimum(
            *[
                self._bounds[self._owners[positions] + 1] - positions
                for positions in (targets, sources)
            ]
        )
        lengths = np.full(len(targets), self._window)
        active = np.arange(len(targets))
        while (active := active[lengths[active] < max_lengths[active]]).size:
            offsets = lengths[active]
            active = active[
                self._codes[targets[active] + offsets]
                == self._codes[sources[active] + offsets]
            ]
            lengths[active] += 1
        return lengths

    def _in_corpus(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segment_indices = self._owners[positions]
        return (
            self._doc_ids[segment_indices],
            self._starts[segment_indices] + positions - self._bounds[segment_indices],
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove each span of words with its trailing whitespace, or its leading whitespace if no words follow it."""
    words = Words(texts)
    first_words, last_words = _merge_overlapping_spans(words, spans)
    doc_indices = np.searchsorted(words.bounds, first_words, "right") - 1
    starts = first_words - words.bounds[doc_indices]
    ends = last_words + 1 - words.bounds[doc_indices]

    is_suffix = ends == words.counts[doc_indices]
    byte_starts = np.where(
        is_suffix & (starts > 0), words.ends[first_words - 1], words.starts[first_words]
    )
    byte_ends = np.where(
        is_suffix,
        words.ends[last_words],
        words.starts.take(last_words + 1, mode="clip"),
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(doc_indices, weights, len(texts)).astype(np.int64)

    cleaned_texts = split_bytes(
        retained_bytes,
        words.offsets - lengths_to_offsets(sum_per_text(byte_ends - byte_starts)),
    ).cast(texts.type)
    removal = {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, texts),
        "n_words": words.counts,
        "n_removed": sum_per_text(ends - starts),
        "removed_spans": to_list_array(
            pa.record_batch({"start": starts, "end": ends}).to_struct_array(),
            sum_per_text(None),
        ),
    }
    return pa.record_batch(removal).to_struct_array()


def _merge_overlapping_spans(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text and return their first and last word indices."""
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    first_words = words.bounds[lengths_to_segment_ids(list_lengths(spans))] + starts
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words) + 1)
        for positions in (first_words, first_words + lengths)
    )
    is_covered = np.cumsum(start_counts - end_counts) > 0
    is_continuation = np.append(False, is_covered[1:] & is_covered[:-1])
    is_continuation[words.bounds] = False
    return np.flatnonzero(is_covered & ~is_continuation), np.flatnonzero(
        is_covered[:-1] & ~is_continuation[1:]
    )
