"""Remove lines shared by many documents, such as menus and licences, from an incrementally updated corpus.

A `LineIndex` tracks the exact document frequency of each line and stores the common lines in sharded cuckoo filters.
Inserting documents increments the counts and deleting them decrements the counts. Only lines that cross the threshold
are added to or removed from the filters, so a delete undoes an insert, and a line that is no longer common is retained.

Lines are delimited by line feeds. A line's key is the line with ASCII whitespace trimmed and A to Z lowercased, stored
as a 128-bit digest. Blank lines have no key and are always retained. A null or empty text is one blank line, and an
empty input produces no rows. A text of any length is a single row, of which a task holds a few copies in memory.
Documents count once per id, as in `deduplicate_by_id`; identical texts with different ids are counted separately.
"""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weighbridge.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from weighbridge.llm.batches import Batches, map_batches
from weighbridge.llm.corpus import deduplicate_by_id
from weighbridge.llm.cuckoo import (
    FILTERS_SCHEMA,
    KEY_COLUMNS,
    MAX_BROADCAST_BYTES,
    FilterLayout,
    update_filters,
    probe_filters,
)
from weighbridge.sources.scratch import Stage, stage, workspace
from weighbridge.sources.store import Store
from weighbridge.sources.tables import empty_table

MIN_DOCUMENTS = 10
DEFAULT_LAYOUT = FilterLayout()

_KEYED_LINES_SCHEMA = (
    "doc_id bigint, line_no int, hash_a bigint, hash_b bigint, is_first boolean"
)


class LineIndex:
    """An index of the lines in a corpus, stored under `root` or in scratch space. Each change commits atomically.

    A line is common once it appears in `min_documents` documents. An existing index keeps its stored layout and rejects
    a different threshold. Its tables are `references` (document-to-key mapping), `counts` and `filters`. A change
    appends signed deltas to the first two instead of rewriting them, and `compact` aggregates those deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        min_documents: int = MIN_DOCUMENTS,
        layout: FilterLayout = DEFAULT_LAYOUT,
    ) -> None:
        self.store = Store(spark, root)
        self.min_documents = min_documents
        if (
            min_documents < 1
            or self.store.notes.get("min_documents", min_documents) != min_documents
        ):
            raise ValueError(
                "the limit must be at least 1, and the one that the index was made with"
            )
        self.layout = FilterLayout(**self.store.notes.get("layout", asdict(layout)))

    def insert(self, documents: DataFrame) -> None:
        """Upsert documents into the index. An existing id has its text replaced, so reruns are idempotent."""
        documents = deduplicate_by_id(documents.select("doc_id", "text"))
        with workspace(self.store.spark) as stage_temp:
            deltas = (
                _hash_lines(documents)
                .filter("is_first")
                .select("doc_id", *KEY_COLUMNS, F.lit(1).alias("step"))
            )
            if "references" in self.store:
                deltas = _aggregate_net_changes(
                    deltas.union(self._withdrawn(documents)),
                    ["doc_id", *KEY_COLUMNS],
                    "step",
                )
            self._apply(deltas, stage_temp)

    def delete(self, documents: DataFrame) -> None:
        """Remove documents from the index by `doc_id`. Unknown ids are ignored."""
        if "references" in self.store:
            with workspace(self.store.spark) as stage_temp:
                self._apply(
                    _aggregate_net_changes(
                        self._withdrawn(documents), ["doc_id", *KEY_COLUMNS], "step"
                    ),
                    stage_temp,
                )

    def compact(self) -> None:
        """Replace the signed deltas with their sums, which purges deleted documents from the current tables."""
        if "references" in self.store:
            self.store.write(
                "references",
                _aggregate_net_changes(
                    self.store.read("references"), ["doc_id", *KEY_COLUMNS], "step"
                ),
            )
            self.store.write(
                "counts",
                _aggregate_net_changes(
                    self.store.read("counts"), KEY_COLUMNS, "n_documents"
                ),
            )
            self.store.commit()

    def deduplicate(
        self, documents: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Remove common lines from each document's `text`, whether or not it is indexed. A null text stays null.

        Adds `n_lines` (the count before removal), `n_dropped`, and `dropped_lines` with zero-based line numbers.
        """
        documents = deduplicate_by_id(documents)
        with workspace(self.store.spark) as stage_temp:
            common_lines = self._common_lines(
                _hash_lines(documents), max_broadcast_bytes, stage_temp
            )
            line_numbers = F.sort_array(F.collect_list("line_no")).alias(
                "dropped_lines"
            )
            dropped = stage(
                common_lines.groupBy("doc_id").agg(line_numbers), "dropped-lines"
            )
        base = documents.drop("dropped_lines")
        # Avoid a broadcast: line numbers grow with the corpus and compress so well that file size understates memory use.
        joined = base.join(dropped.hint("shuffle_hash"), "doc_id", "left")
        return _remove_dropped_lines(
            joined.select(*[f"`{name}`" for name in base.columns], "dropped_lines")
        )

    def _common_lines(
        self, lines: DataFrame, max_broadcast_bytes: int, stage_temp: Stage
    ) -> DataFrame:
        """Return the lines that match the filters, using the exact counts to exclude false positives.

        Only distinct keys are joined to the counts, and the few false positives are rare lines, so no common line
        becomes a hot key.
        """
        if "filters" not in self.store:
            return lines.limit(0)
        lines = stage_temp(lines.drop("is_first"), "lines")
        candidates = stage_temp(
            probe_filters(
                lines, self.store.read("filters"), self.layout, max_broadcast_bytes
            ),
            "claimed",
        )
        keys = stage_temp(candidates.select(*KEY_COLUMNS).distinct(), "keys")
        false_positives = keys.join(
            self._counts_of(keys).filter(self._is_common("n_documents")),
            KEY_COLUMNS,
            "anti",
        )
        return candidates.join(
            stage_temp(false_positives, "false-claims"), KEY_COLUMNS, "anti"
        )

    def _withdrawn(self, documents: DataFrame) -> DataFrame:
        existing_references = self.store.read("references").join(
            documents.select("doc_id"), "doc_id", "semi"
        )
        return existing_references.withColumn("step", -F.col("step"))

    def _apply(self, references: DataFrame, stage_temp: Stage) -> None:
        """Apply reference deltas to the counts and update the filters for keys that cross the threshold."""
        references = stage_temp(
            references.withColumn("step", F.col("step").cast("bigint")), "references"
        )
        deltas = stage_temp(
            _aggregate_net_changes(references, KEY_COLUMNS, "step"), "steps"
        )
        if "counts" in self.store:
            with_counts = deltas.join(
                self._counts_of(deltas), KEY_COLUMNS, "left"
            ).fillna(0, "n_documents")
        else:
            with_counts = deltas.withColumn("n_documents", F.lit(0))
        was_common = self._is_common("n_documents")
        is_common = self._is_common("n_documents + step")
        updates = stage_temp(
            with_counts.filter(was_common != is_common).select(
                *KEY_COLUMNS, is_common.alias("is_added")
            ),
            "crossings",
        )
        n_added, n_updates = updates.agg(F.count_if("is_added"), F.count("*")).first()
        n_common = self.store.notes.get("n_common", 0) + n_added - (n_updates - n_added)

        layout = self.layout.with_room_for(n_common)
        pending = Store(self.store.spark, self.store.root, self.store.version)
        pending.append("references", references)
        pending.append("counts", deltas.withColumnRenamed("step", "n_documents"))
        filters = empty_table(pending.spark, StructType.fromDDL(FILTERS_SCHEMA))
        if "filters" in pending and layout == self.layout:
            filters = pending.read("filters")
        elif "filters" in pending:
            # A key's new shard can't be derived from its fingerprint, so resized filters are rebuilt from the counts.
            common_keys = _aggregate_net_changes(
                pending.read("counts"), KEY_COLUMNS, "n_documents"
            ).filter(self._is_common("n_documents"))
            updates = common_keys.withColumn("is_added", F.lit(True))
        pending.write("filters", update_filters(filters, updates, layout))
        pending.commit(
            min_documents=self.min_documents, layout=asdict(layout), n_common=n_common
        )
        self.store, self.layout = pending, layout

    def _counts_of(self, keys: DataFrame) -> DataFrame:
        return _aggregate_net_changes(
            self.store.read("counts").join(keys, KEY_COLUMNS, "semi"),
            KEY_COLUMNS,
            "n_documents",
        )

    def _is_common(self, count_expr: str) -> Column:
        return F.expr(count_expr) >= self.min_documents


def drop_common_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, root: str | None = None
) -> DataFrame:
    """Insert the documents into the index at `root`, or a new one, and deduplicate them against the whole index."""
    index = LineIndex(documents.sparkSession, root, min_documents)
    index.insert(documents)
    return index.deduplicate(documents)


def restore_lines(deduplicated: DataFrame) -> DataFrame:
    """Undo `LineIndex.deduplicate`, so that stored results can be deduplicated again after the index changes."""
    line_numbers = _retained_line_numbers(
        F.col("n_lines"), F.col("dropped_lines.line_no")
    )
    retained = F.zip_with(
        line_numbers,
        F.slice(_split_lines("text"), 1, F.col("n_lines") - F.col("n_dropped")),
        _line_struct,
    )
    original_text = F.array_join(
        F.sort_array(F.concat(retained, "dropped_lines"))["line"], "\n"
    )
    restored = deduplicated.withColumn(
        "text", F.when(F.col("n_dropped") > 0, original_text).otherwise(F.col("text"))
    )
    return restored.drop("n_lines", "n_dropped", "dropped_lines")


def _aggregate_net_changes(
    deltas: DataFrame, keys: list[str], delta_column: str
) -> DataFrame:
    return (
        deltas.groupBy(*keys)
        .agg(F.sum(delta_column).alias(delta_column))
        .filter(F.col(delta_column) != 0)
    )


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its key. `is_first` flags the key's first occurrence in its document."""
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return map_batches(texts, _hash_line_batches, _KEYED_LINES_SCHEMA)


def _hash_line_batches(batches: Batches) -> Batches:
    for batch in batches:
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        line_counts = list_lengths(lines)
        non_blank = np.flatnonzero(pc.binary_length(keys).to_numpy())
        doc_indices = lengths_to_segment_ids(line_counts)[non_blank]
        encoded = keys.take(non_blank).cast(pa.binary()).dictionary_encode()
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        codes = encoded.indices.to_numpy()
        is_first = np.zeros(len(non_blank), bool)
        is_first[np.unique(doc_indices << 32 | codes, return_index=True)[1]] = True
        hashes = np.frombuffer(digests, "<i8").reshape(-1, 2)[codes].T
        line_numbers = (
            non_blank - lengths_to_offsets(line_counts)[doc_indices]
        ).astype(np.int32)
        columns = [batch["doc_id"].take(doc_indices), line_numbers, *hashes, is_first]
        yield pa.record_batch(columns, ["doc_id", "line_no", *KEY_COLUMNS, "is_first"])


def _remove_dropped_lines(documents: DataFrame) -> DataFrame:
    """Remove the lines whose numbers are in `dropped_lines`. The text is split only once, into a separate column."""
    with_lines = documents.withColumn("n_lines", _split_lines("text"))
    lines = with_lines["n_lines"]
    dropped = F.coalesce(with_lines["dropped_lines"], F.array())
    retained = F.transform(
        _retained_line_numbers(F.size(lines), dropped), lambda number: lines[number]
    )
    return with_lines.withColumns(
        {
            "text": F.when(F.size(dropped) > 0, F.array_join(retained, "\n")).otherwise(
                F.col("text")
            ),
            "n_lines": F.size(lines).cast("bigint"),
            "n_dropped": F.size(dropped).cast("bigint"),
            "dropped_lines": F.transform(
                dropped, lambda number: _line_struct(number, lines[number])
            ),
        }
    )


def _split_lines(text_column: str) -> Column:
    return F.split(F.coalesce(text_column, F.lit("")), "\n")


def _retained_line_numbers(n_lines: Column, dropped: Column) -> Column:
    return F.array_except(F.sequence(F.lit(0), n_lines.cast("int") - 1), dropped)


def _line_struct(number: Column, line: Column) -> Column:
    return F.struct(number.alias("line_no"), line.alias("line"))
