"""Detect and redact benchmark passages in training documents.

Each task builds an FM-index over one shard of its documents at a time and searches it for every
word window (n-gram) in the benchmark. Documents aren't shuffled, and search cost is independent of
how often a passage occurs. The windows are also built on executors and written to shared storage.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import batched, chain
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import unique_column_name
from orderlake.llm.batches import (
    add_columns,
    lists_by_row,
    concat_ranges,
    text_digest,
    text_or_empty,
)
from orderlake.llm.fm_index import ABSENT, PADDING, FmIndex
from orderlake.llm.words import ALPHANUMERIC, Words, count_values_per_text
from orderlake.operators.joins import join_lookup
from orderlake.session import scoped_settings
from orderlake.sources.object_store import open_store
from orderlake.sources.workspace import materialize

# Matches the same words as ALPHANUMERIC tokenization, but in the original text.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

# Replaces a redacted passage. It counts as a word, so the text around it can't join into a window.
REDACTION_MARKER = "[…]"

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_HITS_SCHEMA = f"n_words long, item_ids array<string>, spans {_SPANS_TYPE}"
_BLOCK_SCHEMA = (
    "vocabulary array<string>, ids array<int>, starts array<int>, ends array<int>, "
    "owners array<array<int>>, item_ids array<string>"
)


@dataclass(frozen=True)
class SearchConfig:
    """Window length and size limits for document shards and benchmark blocks.

    A shard's index is built once per ``blocks_per_pass`` benchmark blocks; additional blocks need
    additional passes over the documents. The size limits bound memory and never affect results. A
    shard or block exceeds its limit by at most one text.
    """

    window_words: int = 10
    shard_bytes: int = 1024**2
    block_chars: int = 2_000_000
    blocks_per_pass: int = 8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``n_words``, ``item_ids``, ``n_hit``, the redaction ``spans`` and ``clean_text``.

    A window is ``window_words`` consecutive words from a benchmark item's ``text``, or the entire
    item if it is shorter. Matching ignores ASCII case and punctuation. ``n_hit`` counts the document
    words covered by any matching window, and ``item_ids`` lists the matched items as sorted strings.
    ``spans`` holds the code point offsets of each run of matched words. ``clean_text`` replaces
    those runs with ``REDACTION_MARKER``, and is null if there is nothing to redact.

    Null and empty texts have no words, in either input. Items may be duplicated or share an
    ``item_id``. An item with a null id still matches but is omitted from ``item_ids``.
    """
    first_pass, *extra_passes = _prepare_passes(benchmark, search)
    compute = partial(_search_and_redact_shard, first_pass)
    hits_col = unique_column_name(docs, "other_hits")
    with_hits = _with_stored_hits(docs, hits_col, extra_passes, search)
    schema = f"{_HITS_SCHEMA}, n_hit long, clean_text string"
    spans = F.col(f"{hits_col}.spans")
    item_ids = F.coalesce(F.concat("item_ids", f"{hits_col}.item_ids"), "item_ids")
    return (
        add_columns(
            with_hits, schema, compute, "text", spans, chunk_bytes=search.shard_bytes
        )
        .withColumn(
            "item_ids", F.sort_array(F.array_distinct(F.array_compact(item_ids)))
        )
        .drop(hits_col)
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Redact benchmark passages from ``text`` and drop fully contaminated documents.

    All other rows, including those with null or empty text, and all other columns are unchanged.
    """
    packed = docs.select(F.struct("*").alias("row"), "text")
    cleaned = F.col("row").withField("text", F.coalesce("clean_text", "text"))
    return (
        find_contamination(packed, benchmark, search)
        .filter((F.col("n_hit") == 0) | (F.col("n_hit") < F.col("n_words")))
        .select(cleaned.alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _Windows:
    """The distinct windows in a block of items, as word ranges from ``starts`` to ``ends``.

    ``ids`` encodes the items' words as indices into ``vocabulary``. For each window, ``owners``
    lists the items that contain it, as indices into ``item_ids``.
    """

    vocabulary: pa.StringArray
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: pa.ListArray
    item_ids: pa.StringArray

    @classmethod
    def of(cls, items: list[tuple[str | None, str]], window_words: int) -> _Windows:
        item_ids, texts = (
            pa.array([item[i] for item in items], pa.string()) for i in (0, 1)
        )
        words = Words.split(texts, ALPHANUMERIC)
        lengths = np.minimum(words.counts, window_words)
        starts = concat_ranges(
            words.offsets[:-1], np.where(lengths > 0, words.counts - lengths + 1, 0)
        )
        item_idx = words.text_of[starts]
        bounds = np.stack([starts, starts + lengths[item_idx]]).astype(np.int32)
        phrases = _padded_phrases(words.ids, *bounds)
        _, unique_idx, inverse = np.unique(
            phrases, axis=0, return_index=True, return_inverse=True
        )
        window_idx, owner_idx, _ = count_values_per_text(inverse, item_idx)
        owners = lists_by_row(
            window_idx, pa.array(owner_idx, pa.int32()), len(unique_idx)
        )
        return cls(
            words.vocabulary, words.ids, *bounds[:, unique_idx], owners, item_ids
        )

    @classmethod
    def from_row(cls, row: pa.RecordBatch) -> _Windows:
        vocabulary, *int_arrays, owners, item_ids = (
            column.flatten() for column in row.columns
        )
        return cls(
            vocabulary, *(array.to_numpy() for array in int_arrays), owners, item_ids
        )

    def as_row(self) -> pa.RecordBatch:
        """Serialize to a single-row batch with one list column per array."""
        arrays = vars(self).items()
        return pa.record_batch(
            {n: pa.ListArray.from_arrays([0, len(a)], a) for n, a in arrays}
        )

    def find(
        self, words: Words, index: FmIndex
    ) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        """Return the start and end offsets of a shard's matches, and its ``(text, item_id)`` pairs."""
        ids = words.ids_of(self.vocabulary)[self.ids]
        absent_cumsum = np.append(0, np.cumsum(ids == ABSENT))
        candidates = np.flatnonzero(
            absent_cumsum[self.starts] == absent_cumsum[self.ends]
        )
        first, counts = index.search(
            _padded_phrases(ids, self.starts[candidates], self.ends[candidates])
        )
        window_idx = np.repeat(candidates, counts)
        starts = index.locate(concat_ranges(first, counts))

        text_idx, distinct_windows, _ = count_values_per_text(
            words.text_of[starts], window_idx
        )
        owners = self.owners.take(distinct_windows)
        text_idx, item_idx, _ = count_values_per_text(
            np.repeat(text_idx, owners.value_lengths()), owners.flatten().to_numpy()
        )
        matched_items = pa.table(
            {"text": text_idx, "item_id": self.item_ids.take(item_idx)}
        )
        return (
            starts,
            starts + self.ends[window_idx] - self.starts[window_idx],
            matched_items,
        )


@dataclass(frozen=True)
class _StoredBlocks:
    """The blocks for one pass (at least one), loaded lazily and cached once per task."""

    uris: Sequence[str]
    open_file: Callable[[str], pa.NativeFile]

    def __iter__(self) -> Iterator[_Windows]:
        return iter(self._blocks)

    @cached_property
    def _blocks(self) -> list[_Windows]:
        rows = []
        for uri in self.uris:
            with self.open_file(uri) as file:
                rows += pq.ParquetFile(file).iter_batches(
                    batch_size=1, use_threads=False
                )
        return list(map(_Windows.from_row, rows)) or [_Windows.of([], 1)]


def _padded_phrases(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the given ranges of ``ids`` as rows, left-padded to the same length."""
    indices = ends[:, None] + np.arange(
        -(ends - starts).max(initial=1), 0, dtype=np.int32
    )
    return np.where(indices >= starts[:, None], ids[np.maximum(indices, 0)], PADDING)


def _prepare_passes(benchmark: DataFrame, search: SearchConfig) -> list[_StoredBlocks]:
    """Write the benchmark windows, one block per file, and group them into one or more passes."""
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    # Size each partition to about one pass of text, so that many small partitions don't add passes.
    n_chars = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    n_partitions = -(-n_chars // (search.block_chars * search.blocks_per_pass))
    blocks = items.repartition(n_partitions).mapInArrow(
        partial(_iter_block_batches, search), _BLOCK_SCHEMA
    )
    with scoped_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        uris = sorted(materialize(blocks).inputFiles())
    open_file = _make_file_opener(spark, uris)
    passes = list(batched(uris, search.blocks_per_pass))
    return [_StoredBlocks(pass_uris, open_file) for pass_uris in passes or [()]]


def _iter_block_batches(
    search: SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the windows for one partition's items, one block at a time."""
    items, n_chars = [], 0
    for item in chain.from_iterable(
        zip(*batch.to_pydict().values()) for batch in batches
    ):
        if n_chars >= search.block_chars:
            yield _Windows.of(items, search.window_words).as_row()
            items, n_chars = [], 0
        items.append(item)
        n_chars += len(item[1]) + 1
    yield _Windows.of(items, search.window_words).as_row()


def _make_file_opener(
    spark: SparkSession, uris: Sequence[str]
) -> Callable[[str], pa.NativeFile]:
    """Return an opener that reads directly, or via ``SparkFiles`` if Arrow can't reach the store."""

    def open_direct(uri: str) -> pa.NativeFile:
        store, path = open_store(unquote(uri))
        return store.open_input_file(path)

    def is_reachable(uri: str) -> bool:
        try:
            open_direct(uri).close()
        except (OSError, pa.ArrowException):
            return False
        return True

    if all(spark.sparkContext.parallelize(uris[:1], 1).map(is_reachable).collect()):
        return open_direct
    for uri in uris:
        spark.sparkContext.addFile(uri)
    return lambda uri: pa.OSFile(SparkFiles.get(uri.rpartition("/")[2]))


def _with_stored_hits(
    docs: DataFrame,
    output_col: str,
    passes: Sequence[_StoredBlocks],
    search: SearchConfig,
) -> DataFrame:
    """Add a struct column of the ``item_ids`` and ``spans`` found by ``passes``; null if no hits.

    Each pass materializes only its hits, keyed by text digest.
    """
    digest_col = unique_column_name(docs, "digest")
    array_cols = ["item_ids", "spans"]
    keyed = docs.withColumn(digest_col, text_digest("text"))

    def materialize_hits(blocks: Iterable[_Windows]) -> DataFrame:
        compute = partial(_search_shard, blocks)
        hits = add_columns(
            keyed, _HITS_SCHEMA, compute, "text", chunk_bytes=search.shard_bytes
        )
        return materialize(
            hits.filter(F.size("spans") > 0).select(digest_col, *array_cols).distinct()
        )

    hits_per_pass = list(map(materialize_hits, passes))
    if not hits_per_pass:
        null_hits = F.lit(None).cast(
            f"struct<item_ids: array<string>, spans: {_SPANS_TYPE}>"
        )
        return docs.withColumn(output_col, null_hits)
    merged = F.struct(
        *(F.flatten(F.collect_list(column)).alias(column) for column in array_cols)
    )
    hits_by_digest = (
        reduce(DataFrame.union, hits_per_pass)
        .groupBy(digest_col)
        .agg(merged.alias(output_col))
    )
    return join_lookup(keyed, hits_by_digest, [digest_col], "left").drop(digest_col)


def _search_shard(
    blocks: Iterable[_Windows], texts: pa.StringArray
) -> dict[str, object]:
    """Search one shard. Spans use word offsets; overlapping or adjacent spans are merged."""
    words = Words.split(texts, ALPHANUMERIC)
    index = FmIndex(words)
    starts, ends, matched_items = zip(*(block.find(words, index) for block in blocks))
    text_idx, item_ids = pa.concat_tables(matched_items).sort_by("text").columns
    return {
        "n_words": words.counts,
        "item_ids": lists_by_row(
            text_idx.to_numpy(), item_ids.combine_chunks(), len(texts)
        ),
        "spans": _merge_spans(words, np.concatenate(starts), np.concatenate(ends)),
    }


def _merge_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_idx = words.text_of[starts]
    is_start = (starts > np.append(-1, max_ends[:-1])) | (
        np.diff(text_idx, prepend=-1) > 0
    )
    text_idx = text_idx[is_start]
    is_end = np.roll(is_start, -1)
    offset = words.offsets[text_idx]
    spans = pa.record_batch(
        {"start": starts[is_start] - offset, "end": max_ends[is_end] - offset}
    )
    return lists_by_row(text_idx, spans.to_struct_array(), len(words.counts))


def _search_and_redact_shard(
    blocks: Iterable[_Windows], texts: pa.StringArray, other_spans: pa.ListArray
) -> dict[str, object]:
    """Search one shard, merge in the spans from other passes, and redact all matches."""
    hits = _search_shard(blocks, texts)
    word_spans = hits["spans"], other_spans.fill_null([])
    n_hit = np.zeros(len(texts), np.int64)
    spans = [[]] * len(texts)
    clean_texts = [None] * len(texts)
    for row in np.flatnonzero(
        np.add(*(span_lists.value_lengths() for span_lists in word_spans))
    ):
        text = texts[row].as_py()
        char_offsets = np.array([word.span() for word in WORD.finditer(text)])
        hit_mask = np.zeros(len(char_offsets), np.int8)
        for span in chain.from_iterable(
            span_lists[row].as_py() for span_lists in word_spans
        ):
            hit_mask[span["start"] : span["end"]] = 1
        run_starts, run_ends = (
            np.flatnonzero(np.diff(hit_mask, prepend=0, append=0)).reshape(-1, 2).T
        )
        starts, ends = (
            char_offsets[run_starts, 0].tolist(),
            char_offsets[run_ends - 1, 1].tolist(),
        )
        n_hit[row], spans[row] = hit_mask.sum(), list(zip(starts, ends))
        clean_texts[row] = REDACTION_MARKER.join(
            text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
        )
    return hits | {"n_hit": n_hit, "spans": spans, "clean_text": clean_texts}
