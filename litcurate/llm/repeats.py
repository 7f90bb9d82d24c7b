"""Remove long repeated substrings using a suffix array built in independent shards.

A byte is removed if it lies in a window of `length` bytes that also occurs at another position.
Identical windows must reach the same task, but one row per window would be far too many. Instead,
each window is keyed by its minimizer (the `core` column): the substring of about a third of its
length with the smallest hash. Identical windows have identical minimizers, and adjacent windows
usually share one, so they are shuffled together as a single excerpt.

1. Count only the minimizer hashes. If a minimizer occurs once, its windows are unique.
2. Extract the remaining excerpts and partition them by minimizer.
3. Run a deep-shallow suffix sort on the excerpts in each task. Adjacent suffixes with a common
   prefix of `length` bytes are repeats. Hashes are only used for partitioning; matches are decided
   by comparing bytes.

To handle skew, the excerpts of a very frequent minimizer are salted across several shards. Each
shard splits its distinct excerpts into smaller pieces for the next round. The windows of a piece
have a longer common substring, so the pieces fall into smaller groups.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcurate.llm.batches import (
    SubstringHasher,
    to_binary_array,
    to_list_array,
    get_byte_buffers,
    with_small_arrow_batches,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    split_batches,
)
from litcurate.llm.documents import ROW_KEY, select_id_and_text, with_row_key
from litcurate.llm.expressions import let
from litcurate.llm.suffix_sort import SHALLOW_DEPTH, find_lcp_intervals, sort_suffixes
from litcurate.operators.joins import lookup_join, prefilter
from litcurate.scratch import materialize, measure
from litcurate.sizing import task_count

MIN_REPEAT_BYTES = 400
# A minimizer with more excerpts than this is salted into shards of about this size.
EXCERPTS_PER_SHARD = 1024

_PIECES_PER_EXCERPT = 8
_WINDOWS_PER_CHUNK = 1 << 16
_SORT_BATCH_SIZE = 8192
_KEY_SCHEMA = ", ".join(f"{name} long" for name in ROW_KEY)
_SPAN_COLUMNS = (*ROW_KEY, "spans")
_LOCATION_FIELDS = {
    "start": "int32",
    "windows": "int32",
    "lead": "int32",
    "core": "int64",
    "copies": "int32",
}


def _core_length(length: int) -> int:
    return max(SHALLOW_DEPTH, length * 3 // 8)


def _select_minimizers(
    data: np.ndarray, length: int, hasher: SubstringHasher
) -> tuple[np.ndarray, ...]:
    """Return the first window, minimizer position and hash of each run sharing a minimizer."""
    core_length = _core_length(length)
    prefix_sums = hasher.prefix_sums(data)
    hashes = hasher.between(
        prefix_sums, slice(0, len(prefix_sums) - core_length), slice(core_length, None)
    )
    position_mask = np.uint64((1 << (_WINDOWS_PER_CHUNK + length).bit_length()) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, length - core_length + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    run_starts = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
    core_starts = (minima[run_starts] & position_mask).astype(np.int64)
    return run_starts, core_starts, hashes[core_starts].view(np.int64)


def _find_excerpts(
    data: np.ndarray, offsets: np.ndarray, length: int, hasher: SubstringHasher
) -> np.ndarray:
    """Find the excerpts in a chunk of concatenated texts that start at `offsets`.

    Each result row holds the text's index followed by `_LOCATION_FIELDS`. A short periodic pattern
    produces the same excerpt once per period; these copies are collapsed into one row.
    """
    run_starts, core_starts, core_hashes = _select_minimizers(data, length, hasher)
    n_windows = len(data) - length + 1
    starts = np.union1d(run_starts, offsets[(offsets > 0) & (offsets < n_windows)])
    run_idx, text_idx = (
        np.searchsorted(bounds, starts, "right") - 1 for bounds in (run_starts, offsets)
    )
    counts = (
        np.minimum(np.append(starts[1:], n_windows), offsets[text_idx + 1] - length + 1)
        - starts
    )

    maybe_duplicate = (np.diff([core_hashes[run_idx], counts, text_idx]) == 0).all(
        axis=0
    )
    is_new = np.ones(len(starts), bool)
    text = data.tobytes()
    for i, pos, period in np.column_stack([np.arange(len(starts)), starts, counts])[1:][
        maybe_duplicate
    ].tolist():
        is_new[i] = not text.startswith(
            text[pos : pos + period + length - 1], pos - period
        )
    copies = np.diff(np.flatnonzero(is_new), append=len(starts))
    columns = [
        text_idx,
        starts - offsets[text_idx],
        counts,
        core_starts[run_idx] - starts,
        core_hashes[run_idx],
    ]
    return np.column_stack([*(column[is_new] for column in columns), copies])[
        counts[is_new] > 0
    ]


def _locate_excerpts(keyed_docs: DataFrame, length: int) -> DataFrame:
    """Return excerpt locations covering every window once: `start`, number of `windows`, minimizer
    offset (`lead`), minimizer hash (`core`) and number of consecutive `copies`."""

    def find_locations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SubstringHasher()
        chunk_bytes = _WINDOWS_PER_CHUNK + length - 1
        for batch in split_batches(batches):
            offsets, data = get_byte_buffers(batch["text"])
            locations = [
                _find_excerpts(
                    data[pos : pos + chunk_bytes], offsets - pos, length, hasher
                )
                for pos in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK)
            ]
            text_idx, *columns = np.concatenate(locations).T
            keys = {name: batch[name].take(text_idx) for name in ROW_KEY}
            arrays = map(pa.array, columns, _LOCATION_FIELDS.values())
            yield pa.record_batch(keys | dict(zip(_LOCATION_FIELDS, arrays)))

    eligible_docs = keyed_docs.filter(F.octet_length("text") >= length).select(
        *ROW_KEY, "text"
    )
    return with_small_arrow_batches(eligible_docs).mapInArrow(
        find_locations,
        f"{_KEY_SCHEMA}, start int, windows int, lead int, core long, copies int",
    )


def _with_shard_counts(excerpts: DataFrame, shard_size: int) -> tuple[DataFrame, bool]:
    """Keep excerpts with a repeated minimizer and add its shard count as `shares`.

    Also return whether any minimizer needs more than one shard.
    """
    shard_count = F.ceil(F.count("*") / shard_size).cast("int").alias("shares")
    core_counts = excerpts.groupBy("core").agg(
        shard_count, F.sum("copies").alias("copies")
    )
    repeated_cores, metrics = measure(
        core_counts.filter("copies > 1").drop("copies"),
        most=F.zeroifnull(F.max("shares")),
    )
    return lookup_join(excerpts, repeated_cores, ["core"]), metrics["most"] > 1


def _extract_excerpts(
    keyed_docs: DataFrame, places: DataFrame, length: int
) -> DataFrame:
    """Replace the window count of each location in `places` with the `excerpt` bytes."""
    location = F.struct(*_LOCATION_FIELDS, "shares")
    doc_locations = materialize(
        places.groupBy(*ROW_KEY).agg(F.collect_set(location).alias("places"))
    )
    texts = prefilter(keyed_docs, doc_locations, ROW_KEY[0]).select(
        *ROW_KEY, F.col("text").cast("binary")
    )
    excerpt = F.substring("text", F.col("start") + 1, F.col("windows") + length - 1)
    return (
        texts.join(doc_locations.hint("shuffle_hash"), list(ROW_KEY))
        .select(*ROW_KEY, "text", F.inline("places"))
        .select(
            *ROW_KEY,
            "start",
            "lead",
            "core",
            "copies",
            "shares",
            excerpt.alias("excerpt"),
        )
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. Spans that are only adjacent are not merged."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_first = starts >= np.append(0, max_ends)[:-1]
    return starts[is_first], max_ends[np.roll(is_first, -1)]


def _find_shared_spans(
    data: bytes, offsets: np.ndarray, core_ends: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of `data` that two of its excerpts share around their minimizers.

    A repeat starts where two excerpts diverge when read backwards from the ends of their
    minimizers. Sorting the reversed excerpts finds these positions, so only the suffixes that start
    there need to be sorted.
    """
    size = len(data)
    order, lcp = sort_suffixes(data[::-1], size - core_ends, size - offsets[:-1])
    interval_starts, counts, depths = find_lcp_intervals(lcp, _core_length(length)).T
    excerpt_idx = order[concat_ranges(interval_starts, counts)]
    starts = core_ends[excerpt_idx] - np.repeat(depths, counts)
    ends = offsets[excerpt_idx + 1]
    starts, ends = starts[ends - starts >= length], ends[ends - starts >= length]

    order, lcp = sort_suffixes(data, starts, ends)
    max_lcp = np.maximum(lcp, np.roll(lcp, -1))
    starts = starts[order][max_lcp >= length]
    max_lcp = max_lcp[max_lcp >= length]
    return starts, starts + max_lcp


def _process_excerpt_batch(excerpts: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return each excerpt's repeated spans, plus one copy of it if it needs cross-shard comparison.

    At most two copies of each distinct excerpt are sorted, which is enough to detect its repeats.
    """
    encoded = excerpts["excerpt"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    copies = excerpts["copies"].to_numpy()
    unique_codes, first_rows = np.unique(codes, return_index=True)
    codes_to_sort = np.append(
        unique_codes, np.flatnonzero(np.bincount(codes, copies) > 1)
    )
    offsets, data = get_byte_buffers(encoded.dictionary.take(codes_to_sort))
    core_ends = (
        offsets[:-1]
        + excerpts["lead"].to_numpy()[first_rows[codes_to_sort]]
        + _core_length(length)
    )
    starts, ends = _merge_spans(
        *_find_shared_spans(data.tobytes(), offsets, core_ends, length)
    )

    span_offsets = np.searchsorted(starts, offsets)
    counts = np.diff(span_offsets)[codes]
    span_idx = concat_ranges(span_offsets[codes], counts)
    shift = np.repeat(excerpts["start"].to_numpy() - offsets[codes], counts)
    # Consecutive copies of an excerpt form a single span, so extend its end to cover them all.
    extension = np.repeat((copies - 1) * (np.diff(offsets)[codes] - length + 1), counts)
    bounds = [
        (pos + shift).astype(np.int32)
        for pos in (starts[span_idx], ends[span_idx] + extension)
    ]
    row_idx = np.arange(len(excerpts))
    needs_next_round = (first_rows[codes] == row_idx) & (
        excerpts["shares"].to_numpy() > 1
    )
    columns = {name: excerpts[name] for name in (*ROW_KEY, "start", "lead")} | {
        "spans": to_list_array(
            lengths_to_offsets(counts),
            pa.StructArray.from_arrays(bounds, ["start", "end"]),
        ),
        "excerpt": excerpts["excerpt"].take(pa.array(row_idx, mask=~needs_next_round)),
    }
    return pa.record_batch(columns).filter(needs_next_round | (counts > 0))


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup a sorted partition into bounded batches without splitting any shard."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        shard_starts = np.flatnonzero(np.diff(rows["share"].to_numpy())) + 1
        bounds = np.concatenate([[0], shard_starts, [len(rows)]])
        slices = slice_by_size(np.diff(bounds), _SORT_BATCH_SIZE)
        *complete, last = (
            rows[bounds[part.start] : bounds[part.stop]] for part in slices
        )
        yield from complete
        pending = [last]
    yield from pending


def _find_repeats_by_shard(excerpts: DataFrame, length: int) -> DataFrame:
    salt = F.pmod(F.xxhash64(*ROW_KEY, "start"), F.col("shares"))
    return (
        excerpts.withColumn("share", F.xxhash64("core", salt))
        .drop("core")
        .repartition(task_count(excerpts.sparkSession), "share")
        .sortWithinPartitions("share")
        .mapInArrow(
            lambda batches: (
                _process_excerpt_batch(batch, length)
                for batch in _rebatch_by_shard(batches)
            ),
            f"{_KEY_SCHEMA}, start int, lead int,"
            " spans array<struct<start: int, end: int>>, excerpt binary",
        )
    )


def _split_excerpts(excerpts: DataFrame, length: int, step: int) -> DataFrame:
    """Split excerpts into pieces of up to `step` windows, on a grid aligned to the minimizer.

    A piece's new `core` is the hash of its grid cell and the substring common to all windows in
    that cell, so identical windows still get the same key.
    """
    lead, cell = F.col("lead"), F.col("cell")
    last_window = F.length("excerpt") - length
    cells = F.sequence(
        ((lead - last_window) / step).cast("int"), (lead / step).cast("int")
    )
    cell_end = lead - cell * step
    first = F.greatest(cell_end - step + 1, F.lit(0))
    last = F.least(cell_end, last_window)
    cell_start = F.greatest(cell_end - step + 1, lead - (length - _core_length(length)))
    common_substring = F.substring(
        "excerpt", cell_end + 1, cell_start + length - cell_end
    )
    return excerpts.select("*", F.explode(cells).alias("cell")).select(
        *ROW_KEY,
        (F.col("start") + first).alias("start"),
        (lead - first).alias("lead"),
        F.xxhash64(cell, common_substring).alias("core"),
        F.lit(1).alias("copies"),
        F.substring("excerpt", first + 1, last - first + length).alias("excerpt"),
    )


def _find_repeated_spans(
    keyed_docs: DataFrame, length: int, shard_size: int
) -> DataFrame:
    """Return `ROW_KEY` and possibly overlapping `spans` for each text that contains repeats."""
    locations = materialize(_locate_excerpts(keyed_docs, length))
    candidates, has_salted_keys = _with_shard_counts(locations, shard_size)
    repeats = materialize(
        _find_repeats_by_shard(
            _extract_excerpts(keyed_docs, candidates, length), length
        )
    )
    spans = repeats.select(*_SPAN_COLUMNS)
    step = length - _core_length(length) + 1
    while has_salted_keys:
        step = -(-step // _PIECES_PER_EXCERPT)
        pieces = _split_excerpts(repeats.filter("excerpt IS NOT NULL"), length, step)
        pieces, has_salted_keys = _with_shard_counts(pieces, shard_size)
        repeats = materialize(_find_repeats_by_shard(pieces, length))
        spans = spans.union(repeats.select(*_SPAN_COLUMNS))
    return spans.groupBy(*ROW_KEY).agg(F.flatten(F.collect_set("spans")).alias("spans"))


def _merge_span_boundaries(spans: Column) -> Column:
    """Merge spans and return their boundaries as a sorted array of alternating starts and ends."""

    def extract_boundaries(sorted_bounds: Column) -> Column:
        def keep_outer_bounds(bounds: Column, index: Column) -> Column:
            previous, following = (
                F.get(sorted_bounds, index + offset) for offset in (-1, 1)
            )
            is_start = previous.isNull() | (previous["end"] < bounds["start"])
            is_end = following.isNull() | (bounds["end"] < following["start"])
            return F.array(
                F.when(is_start, bounds["start"]), F.when(is_end, bounds["end"])
            )

        return F.array_compact(F.flatten(F.transform(sorted_bounds, keep_outer_bounds)))

    # With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    bounds = F.zip_with(
        F.sort_array(spans["start"]),
        F.sort_array(spans["end"]),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return let(bounds, extract_boundaries)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        offsets, data = get_byte_buffers(batch["text"])
        counts = batch["edges"].value_lengths().to_numpy()
        boundaries = batch["edges"].flatten().to_numpy()
        segment_lengths = np.diff(
            boundaries + np.repeat(offsets[:-1], counts), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        span_offsets = lengths_to_offsets(counts // 2)
        spans = pa.StructArray.from_arrays(
            [boundaries[::2], boundaries[1::2]], ["start", "end"]
        )
        remaining = to_binary_array(
            offsets - lengths_to_offsets(segment_lengths[1::2])[span_offsets],
            data[keep_mask],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(span_offsets, spans),
                "remaining": remaining.cast(pa.binary()),
            }
        )


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    share_size: int = EXCERPTS_PER_SHARD,
) -> DataFrame:
    """Remove repeated substrings and return `(doc_id, n_bytes, spans, remaining)` for every row.

    `spans` are the maximal end-exclusive ranges of UTF-8 bytes covered by a repeated window, and
    `remaining` holds the other bytes. A span boundary may fall inside a multi-byte character. Every
    occurrence is removed, including overlapping ones and those within a single text. `share_size`
    is the target number of excerpts per shard.

    Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows of at least `length` bytes lose all their text. Empty input returns no rows. Each
    task holds a few copies of its longest text in memory and sorts only excerpts.
    """
    if length < SHALLOW_DEPTH or share_size < 4:
        raise ValueError(
            f"length must be at least {SHALLOW_DEPTH} and share_size at least 4"
        )
    keyed_docs = with_row_key(select_id_and_text(docs))
    spans = _find_repeated_spans(keyed_docs, length, share_size)
    merged_spans = spans.select(
        *ROW_KEY, _merge_span_boundaries(F.col("spans")).alias("edges")
    )
    docs_with_spans = lookup_join(
        keyed_docs, merged_spans, ROW_KEY, "left", sparse=True
    )
    boundaries = F.coalesce("edges", F.array()).alias("edges")
    return docs_with_spans.select("doc_id", "text", boundaries).mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, remaining binary",
    )
