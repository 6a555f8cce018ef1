"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Extract seeds from each text: the minimizers of its n-grams of ``seed_words`` words.
2. Join each seed to its first occurrence in the corpus. This keeps the number of matches per seed
   linear, rather than quadratic, in the number of documents that share a passage.
3. If a region's matches are fragmented across different sources, none of those sources may contain
   the whole passage. In such regions, use every n-gram of ``min_words`` words as an extra seed.
4. N-grams still not covered by a passage may contain edits. Join each to all distinct earlier
   n-grams with the same endpoints (first and last words). For hot keys, try the closest candidate
   first, and fall back to all candidates within the edit limit only if the n-gram stays uncovered.
5. Join the blocks of words around the earlier occurrences to the documents that match them.
6. For each document, chain the matches per source, align the chains, and remove the aligned spans.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, islice, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hertzline.llm.batches import (
    SLICE_BYTES,
    WordSpans,
    binary_array,
    offsets_from_counts,
    byte_lengths,
    ngrams_from_word_hashes,
    hash_ngrams,
    hash_words,
    ranges,
    splitmix64_mix,
    slice_by_size,
    split_text_batches,
    utf8_buffers,
)
from hertzline.llm.chaining import Aligner, PassageSettings
from hertzline.llm.frames import select_id_and_text, prefilter_by_keys
from hertzline.operators.joins import join_lookup
from hertzline.session import materialize, spread, temporary_tables

BLOCK_WORDS = 128

_SEED_SCHEMA = "seed long, doc_id long, position int"
_PACKED_SEED_DTYPE = np.dtype([("seed", "<i8"), ("doc_id", "<i8"), ("position", "<i4")])
_TEXT_BYTES_PER_BUCKET = 4 << 20
_SLICES_PER_PACKING = 4
# Seeds at least this frequent are matched with a join, which can split them across tasks.
_FREQUENT_SEED_THRESHOLD = 16
# Above this many distinct n-grams per endpoint hash, an extra pass costs less than aligning all.
_HOT_KEY_THRESHOLD = 64
_NGRAMS_PER_TILE = 1024
_SKETCH_COLUMNS = ("low_bits", "high_bits")
# The ``marks`` bitmask stores several matches in one row: bit n means a match at position + n.
_BITMASK_WIDTH = 64
# Multiplier for packing two positions into a long. With 2**32, all pairs of equal positions would
# have the same JVM hash code.
_MAX_POSITION = 2**31 - 1
_PASSAGE_FIELDS = ("start", "end", "words", "edits", "source_id", "source_word")
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_words": pa.int64(),
        "passages": pa.list_(pa.struct(dict.fromkeys(_PASSAGE_FIELDS, pa.int64()))),
    }
)


class _Passage(NamedTuple):
    """A span of words that duplicates a source document starting at ``source_word``."""

    start: int
    end: int
    source_id: int
    source_word: int
    edits: int


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove repeated passages from ``text`` and add ``removed_words`` and ``passages`` columns.

    A passage is kept in the document with the smallest ``doc_id``. Other occurrences are reported
    with their code point offsets ``start`` and ``end`` (exclusive), length in ``words``, number of
    ``edits`` relative to the source, ``source_id``, and word offset in the source, ``source_word``.
    Words are split on ASCII whitespace and compared after ASCII lowercasing.

    Every exact duplicate of ``min_words`` words is found. A near duplicate needs an unedited seed;
    any ``2 * seed_words - 2`` consecutive words contain one. If all its seeds occurred before its
    source, it needs a span of ``min_words`` words with unedited endpoints that is at least half
    covered by those seeds.

    All rows are returned. Null texts and texts without repeated passages are unchanged. Rows with
    a null id are excluded from matching, and rows that share an id are not compared to each other.
    """
    texts = select_id_and_text(docs)
    with temporary_tables(docs.sparkSession, "passages") as persist:
        seed_matches = _find_seed_matches(texts, settings, persist)
        ngrams = persist(_fragmented_match_seeds(texts, seed_matches, settings))
        ngram_matches = persist(_match_first_occurrences(ngrams))
        exact_matches = seed_matches.unionByName(ngram_matches).withColumn(
            "marks", F.lit(None).cast("long")
        )
        novel_ngrams = persist(_find_novel_ngrams(ngrams, ngram_matches))
        # Sources with few seeds rarely yield a passage. Skipping them only leaves more n-grams to check.
        source_matches = _group_matches_by_source(
            prefilter_by_keys(exact_matches, novel_ngrams.select("doc_id")), settings
        )
        source_matches = persist(source_matches.where(F.size("places") > 2))
        uncovered = _find_uncovered_ngrams(
            texts, novel_ngrams, source_matches, settings
        )
        fuzzy_matches = _edited_matches(
            texts, uncovered, ngrams, exact_matches, settings, persist
        )
        matches = materialize(
            _group_matches_by_source(
                exact_matches.unionByName(fuzzy_matches), settings
            ),
            "matches",
        )

    def align(text: pa.Array, alignment_inputs: pa.Array) -> pa.Array:
        slices = slice_by_size(byte_lengths(text))
        return pa.concat_arrays(
            [
                _remove_passages_from_batch(
                    text[rows], alignment_inputs[rows], settings
                )
                for rows in slices
            ]
        )

    # The output columns are overwritten anyway, so using them for intermediates avoids name clashes.
    passages_col = F.col("passages")
    alignment_inputs = _build_alignment_inputs(texts, matches).select(
        F.col("doc_id").alias("removed_words"),
        F.struct("seeds", "blocks").alias("passages"),
    )
    # Rows with a null id never match, but must be spread across partitions to avoid skew.
    join_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    same_document = (join_key == F.col("removed_words")) & F.col("doc_id").isNotNull()
    joined = docs.drop("passages", "removed_words").join(
        alignment_inputs, same_document, "left"
    )
    align_udf = F.arrow_udf(align, from_arrow_type(_REMOVAL_RESULT_TYPE))
    result = align_udf.asNondeterministic()(
        F.when(passages_col.isNotNull(), F.col("text")), passages_col
    )
    aligned = joined.drop("removed_words").withColumn("passages", result)
    return aligned.withColumns(
        {
            "text": F.coalesce(passages_col["text"], "text"),
            "removed_words": passages_col["removed_words"],
            "passages": passages_col["passages"],
        }
    )


def _find_seed_matches(
    texts: DataFrame,
    settings: PassageSettings,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Match each repeated seed to its first occurrence.

    Most seeds are rare and are cheaper to shuffle as packed arrays than as individual rows. They
    are matched in buckets whose count scales with corpus size. Frequent seeds use a join instead.
    """
    texts_with_id = texts.where(F.col("doc_id").isNotNull())
    total_bytes = texts_with_id.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(total_bytes // _TEXT_BYTES_PER_BUCKET, 2 * shuffle_partitions)
    pack = partial(_pack_seeds, settings=settings, buckets=buckets)
    seeds = persist(
        spread(texts_with_id)
        .mapInArrow(pack, "bucket long, seeds binary")
        .groupBy("bucket")
        .applyInArrow(
            _match_bucket, f"{_SEED_SCHEMA}, source_id long, source_position int"
        )
    )
    is_rare = F.col("source_id").isNotNull()
    frequent_seeds = seeds.where(~is_rare).select(*_PACKED_SEED_DTYPE.names)
    return (
        seeds.where(is_rare)
        .drop("seed")
        .unionByName(persist(_match_first_occurrences(frequent_seeds)))
    )


def _pack_seeds(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack seeds by bucket. Locally frequent seeds overflow into negative buckets by location."""
    for seed_batches in batched(_minimizers(batches, settings), _SLICES_PER_PACKING):
        seed, doc_id, position = map(
            np.asarray, pa.Table.from_batches(seed_batches).columns
        )
        bucket, order = seed % buckets, np.argsort(seed)
        sorted_seeds = seed[order]
        overflow = order[_FREQUENT_SEED_THRESHOLD:][
            sorted_seeds[_FREQUENT_SEED_THRESHOLD:]
            == sorted_seeds[:-_FREQUENT_SEED_THRESHOLD]
        ]
        location_hash = (
            splitmix64_mix(doc_id[overflow].view(np.uint64)).view(np.int64)
            + position[overflow] // 1024
        )
        bucket[overflow] = -1 - location_hash % buckets
        seeds = np.rec.fromarrays([seed, doc_id, position], _PACKED_SEED_DTYPE)
        order = np.argsort(bucket.astype(np.min_scalar_type(-buckets)), kind="stable")
        counts = np.bincount(bucket + buckets)
        nonempty = np.flatnonzero(counts)
        packed_seeds = binary_array(
            seeds.take(order), offsets_from_counts(counts[nonempty])
        )
        yield pa.record_batch({"bucket": nonempty - buckets, "seeds": packed_seeds})


def _match_bucket(packed_seeds: pa.Table) -> pa.Table:
    """Match a bucket's rare seeds to their first occurrence. Frequent seeds get a null source."""
    seeds = np.frombuffer(
        utf8_buffers(packed_seeds["seeds"].combine_chunks())[0], _PACKED_SEED_DTYPE
    )
    is_overflow = packed_seeds["bucket"][0].as_py() < 0
    if not is_overflow:
        order = np.argsort(seeds["seed"])
        is_duplicate = np.diff(seeds["seed"][order]) == 0
        seeds = seeds.take(
            order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
        )
    seeds = seeds.take(
        np.lexsort([seeds[name] for name in reversed(_PACKED_SEED_DTYPE.names)])
    )
    seed, doc_id, position = (seeds[name] for name in _PACKED_SEED_DTYPE.names)
    first, end = (np.searchsorted(seed, seed, side) for side in ("left", "right"))
    is_frequent = is_overflow | (end - first >= _FREQUENT_SEED_THRESHOLD)
    is_later = (doc_id > doc_id[first]) | (position > position[first])
    selected = is_frequent | (is_later & (doc_id[first] < doc_id[end - 1]))
    first = first[selected]
    is_frequent = is_frequent[selected]
    return pa.table(
        {
            "seed": pa.array(seed[selected], mask=~is_frequent),
            "doc_id": doc_id[selected],
            "position": position[selected],
            "source_id": pa.array(doc_id[first], mask=is_frequent),
            "source_position": pa.array(position[first], mask=is_frequent),
        }
    )


def _minimizers(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    """Yield each window's minimum-hash n-grams. Windows are shorter than seeds so seeds overlap."""
    window = settings.seed_words - 1
    for batch in split_text_batches(batches):
        ngrams, bounds = hash_ngrams(batch["text"], settings.seed_words)
        row = np.repeat(np.arange(len(batch)), np.diff(bounds))
        window_min = ngrams.copy()
        for lead in range(1, window):
            np.minimum(window_min[:-lead], ngrams[lead:], out=window_min[:-lead])
        window_min[np.arange(len(ngrams)) + window > bounds[1:][row]] = 0
        selected = ngrams == window_min
        for lag in range(1, window):
            selected[lag:] |= ngrams[lag:] == window_min[:-lag]
        yield _build_seed_batch(batch, ngrams, bounds, selected)


def _build_seed_batch(
    batch: pa.RecordBatch, ngrams: np.ndarray, bounds: np.ndarray, selected: np.ndarray
) -> pa.RecordBatch:
    indices = np.flatnonzero(selected)
    row = np.searchsorted(bounds, indices, side="right") - 1
    return pa.record_batch(
        {
            "seed": ngrams[indices].view(np.int64),
            "doc_id": batch["doc_id"].take(row),
            "position": (indices - bounds[row]).astype(np.int32),
        }
    )


def _place() -> Column:
    return F.struct(
        F.col("doc_id").alias("source_id"), F.col("position").alias("source_position")
    )


def _match_first_occurrences(seeds: DataFrame) -> DataFrame:
    """For seeds shared by multiple documents, join each later occurrence to the first one."""
    location = _place()
    first_occurrences = (
        seeds.groupBy("seed")
        .agg(F.min(location).alias("first"), F.max("doc_id").alias("last_id"))
        .where(F.col("first.source_id") < F.col("last_id"))
        .drop("last_id")
    )
    later_occurrences = join_lookup(seeds, first_occurrences, ["seed"], "inner").where(
        F.col("first") < location
    )
    return later_occurrences.select("doc_id", "position", "first.*")


def _fragmented_match_seeds(
    texts: DataFrame, matches: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the n-grams of ``min_words`` words whose seeds occurred earlier, but not contiguously.

    Either all of an n-gram's seeds must match or, since an edit breaks the surrounding seeds,
    enough to cover half of it. Each row has an endpoint hash, ``ends``, and a sketch of the
    interior words.
    """
    shift = (F.col("source_position") - F.col("position")).alias("shift")
    match_list = F.collect_list(F.struct("position", "source_id", shift)).alias(
        "matches"
    )
    doc_matches = matches.groupBy("doc_id").agg(match_list)
    doc_matches = doc_matches.where(
        _has_min_seed_coverage(F.size("matches").cast("long"), settings)
    )
    candidate_docs = (
        matches.groupBy("doc_id")
        .count()
        .where(_has_min_seed_coverage(F.col("count"), settings))
    )
    joined = prefilter_by_keys(texts, candidate_docs.select("doc_id")).join(
        doc_matches, "doc_id"
    )
    schema = ", ".join(
        [_SEED_SCHEMA, *(f"{name} long" for name in ("ends", *_SKETCH_COLUMNS))]
    )
    return joined.mapInArrow(
        partial(_extract_fragmented_seeds, settings=settings), schema
    )


def _has_min_seed_coverage(seed_count: Column, settings: PassageSettings) -> Column:
    """Check whether ``seed_count`` seeds can cover half of an n-gram, or all but its margins."""
    return (
        F.greatest(2 * seed_count, seed_count + 2) * settings.seed_words
        >= settings.min_words
    )


def _extract_fragmented_seeds(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    window = settings.seed_words - 1

    def segment_slices(
        position: np.ndarray, breaks: np.ndarray, margin: int
    ) -> Iterator[slice]:
        first_seeds = position[np.append(True, breaks)]
        last_seeds = position[np.append(breaks, True)]
        stops = last_seeds + settings.seed_words + margin - settings.min_words + 1
        return map(slice, np.maximum(first_seeds - margin, 0), np.maximum(stops, 0))

    def is_half_covered(
        position: np.ndarray, jumps: np.ndarray, ngram_starts: np.ndarray
    ) -> np.ndarray:
        coverage = offsets_from_counts(
            np.minimum(np.diff(position), settings.seed_words)
        )
        first = np.searchsorted(position[:-1], ngram_starts)
        last = np.searchsorted(position[1:], ngram_starts + settings.min_words - window)
        covered_words = coverage[last] - coverage[first] + settings.seed_words
        segment = offsets_from_counts(jumps)
        return (segment[last] > segment[first]) & (
            2 * covered_words >= settings.min_words
        )

    for batch in split_text_batches(batches):
        words, hashes = hash_words(batch["text"])
        ngrams, bounds = ngrams_from_word_hashes(words, hashes, settings.min_words)
        selected = np.zeros(len(ngrams), bool)
        for row, (position, source, shift) in enumerate(
            _sort_matches(batch["matches"])
        ):
            doc_mask = selected[bounds[row] : bounds[row + 1]]
            has_gap = np.diff(position) > window
            source_changed = np.diff(source) != 0
            drift = np.abs(np.diff(shift))
            if (jumps := source_changed | (drift > settings.max_drift)).any():
                doc_mask |= is_half_covered(position, jumps, np.arange(len(doc_mask)))
            for covered in segment_slices(position, has_gap, margin=window - 1):
                doc_mask[covered] = True
            for contiguous in segment_slices(
                position, has_gap | source_changed | (drift > 0), margin=0
            ):
                doc_mask[contiguous] = False
        indices = np.flatnonzero(selected)
        row = np.searchsorted(bounds, indices, side="right") - 1
        starts = words.bounds[row] + indices - bounds[row]
        stops = np.minimum(starts + settings.min_words, words.bounds[row + 1])
        endpoint_hashes = pa.array(
            _endpoint_pair_hashes(hashes, starts, stops, settings)
        )
        seed_batch = _build_seed_batch(batch, ngrams, bounds, selected).append_column(
            "ends", endpoint_hashes
        )
        _, first, inverse = np.unique(
            ngrams[indices], return_index=True, return_inverse=True
        )
        for name, bits in zip(
            _SKETCH_COLUMNS,
            _compute_sketches(hashes, starts[first], stops[first], settings),
        ):
            seed_batch = seed_batch.append_column(name, pa.array(bits[inverse]))
        yield seed_batch


def _sort_matches(matches: pa.Array) -> list[np.ndarray]:
    """Sort and deduplicate each document's matches, returning positions, sources and shifts."""
    row = np.repeat(np.arange(len(matches)), matches.value_lengths())
    table = np.stack([row, *matches.flatten().flatten()])
    table = table[:, np.lexsort(table[::-1])]
    table = table[:, np.append(True, np.diff(table).any(axis=0))]
    return np.split(table[1:], np.flatnonzero(np.diff(table[0])) + 1, axis=1)


def _compute_sketches(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Compute a 128-bit sketch of each n-gram's interior words, stored as two longs.

    Each word sets one bit, and repeated words are rehashed for each occurrence. An edit clears at
    most one bit, so the bits unique to either sketch give a lower bound on the edit distance.
    """
    sketches = np.zeros((len(starts), len(_SKETCH_COLUMNS)), np.int64)
    hashes32 = hashes.astype(np.uint32)
    offsets = np.arange(settings.min_words - 2 * settings.end_words, dtype=np.uint32)
    for rows in slice_by_size(stops - starts, SLICE_BYTES // 8):
        indices = np.minimum(
            starts[rows, None] + settings.end_words + offsets, stops[rows, None] - 1
        )
        interior = np.sort(hashes32[indices])
        is_new = np.diff(interior, prepend=interior[:, :1]) != 0
        occurrence = offsets - np.maximum.accumulate(offsets * is_new, axis=1)
        bits = np.zeros((len(interior), 128), bool)
        np.put_along_axis(
            bits,
            interior * (occurrence * np.uint32(0x9E3779BA) + 1) >> 25,
            True,
            axis=1,
        )
        sketches[rows] = np.packbits(bits, axis=1).view(np.int64)
    return sketches.T


def _endpoint_pair_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Hash the first and last ``end_words`` words of each n-gram into a single value."""
    width = np.minimum(stops - starts, settings.end_words)
    return _combine_hashes(
        _endpoint_hash(hashes, starts, width),
        _endpoint_hash(hashes, stops - width, width),
    )


def _endpoint_hash(
    hashes: np.ndarray, starts: np.ndarray, width: np.ndarray | int
) -> np.ndarray:
    acc = np.zeros(len(starts), np.uint64)
    for offset in range(np.max(width, initial=0)):
        word_hash = hashes.take(starts + offset, mode="clip")
        acc = np.where(offset < width, splitmix64_mix(acc + word_hash), acc)
    return acc


def _combine_hashes(prefix_hashes: np.ndarray, suffix_hashes: np.ndarray) -> np.ndarray:
    return (3 * prefix_hashes + suffix_hashes).view(np.int64)


def _find_novel_ngrams(ngrams: DataFrame, matches: DataFrame) -> DataFrame:
    """Return, per document, the positions of ``ngrams`` with no exact match in an earlier one."""
    repeated = matches.where(F.col("source_id") < F.col("doc_id"))
    novel_positions = F.array_except(
        F.collect_list("position"), F.collect_list("repeated")
    )
    return (
        repeated.select("doc_id", F.col("position").alias("repeated"))
        .unionByName(ngrams.select("doc_id", "position"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(novel_positions.alias("runs"))
        .where(F.size("runs") > 0)
    )


def _find_uncovered_ngrams(
    texts: DataFrame,
    novel_ngrams: DataFrame,
    matches: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Return the n-grams not covered by a matched passage, at every length edits could produce.

    Each row represents the lengths from ``shortest`` to ``longest`` that share an ``ends`` hash.
    """
    joined = (
        prefilter_by_keys(texts, novel_ngrams.select("doc_id"))
        .join(novel_ngrams, "doc_id")
        .join(_build_alignment_inputs(texts, matches), "doc_id", "left")
    )
    schema = "ends long, doc_id long, position int, shortest int, longest int"
    return joined.mapInArrow(
        partial(_extract_uncovered_ngrams, settings=settings), schema
    )


def _extract_uncovered_ngrams(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    lengths = settings.min_words + np.arange(
        -settings.max_drift, settings.max_drift + 1
    )
    lengths = lengths[lengths >= 2 * settings.end_words]
    for batch in split_text_batches(batches, SLICE_BYTES // 4):
        words, hashes = hash_words(batch["text"])
        selected = np.zeros(len(hashes), bool)
        passages_by_doc = _align_batch(
            words, hashes, batch["seeds"], batch["blocks"], settings
        )
        rows = zip(
            np.split(selected, words.bounds[1:-1]),
            _iter_numpy_arrays(batch["runs"]),
            passages_by_doc,
        )
        for doc_mask, positions, passages in rows:
            if len(doc_mask) >= settings.min_words:
                doc_mask[positions[positions < len(doc_mask)]] = True
            for passage in passages:
                doc_mask[passage.start : passage.end - settings.min_words + 1] = False
        starts = np.flatnonzero(selected)
        row = np.searchsorted(words.bounds, starts, side="right") - 1
        ngram_idx, length = np.nonzero(
            starts[:, None] + lengths <= words.bounds[row + 1, None]
        )
        starts = starts[ngram_idx]
        length = lengths[length].astype(np.int32)
        endpoint_hashes = _endpoint_hash(
            hashes, np.arange(len(hashes)), settings.end_words
        )
        pair_hashes = _combine_hashes(
            endpoint_hashes[starts],
            endpoint_hashes[starts + length - settings.end_words],
        )
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(starts) != 0) | (np.diff(pair_hashes) != 0)
        first = np.flatnonzero(is_boundary[:-1])
        last = np.flatnonzero(is_boundary[1:])
        row = row[ngram_idx[first]]
        yield pa.record_batch(
            {
                "ends": pair_hashes[first],
                "doc_id": batch["doc_id"].take(row),
                "position": (starts[first] - words.bounds[row]).astype(np.int32),
                "shortest": length[first],
                "longest": length[last],
            }
        )


def _edited_matches(
    texts: DataFrame,
    uncovered: DataFrame,
    ngrams: DataFrame,
    exact_matches: DataFrame,
    settings: PassageSettings,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Match both endpoints of each uncovered n-gram to distinct earlier n-grams that share them.

    For hot keys this would require all-pairs alignment, so the closest candidate is tried first.
    All candidates within the edit limit are tried only if the n-gram is still uncovered.
    """
    distinct_ngrams = persist(_deduplicate_ngrams(ngrams))
    ngram_count = F.col("wordings")
    key_counts = distinct_ngrams.groupBy("ends").agg(
        F.count("*").alias("wordings"), F.min("source_id").alias("first_id")
    )
    probes = join_lookup(uncovered, key_counts, ["ends"], "inner")
    probes = persist(probes.where(F.col("first_id") < F.col("doc_id")).drop("first_id"))
    endpoints = _group_by_endpoint(
        probes.where(ngram_count <= _HOT_KEY_THRESHOLD), ["ends"], settings
    )
    matches = _endpoints_to_matches(
        _join_earlier_ngrams(endpoints, distinct_ngrams, ["ends"])
    )
    hot_probes = probes.where(ngram_count > _HOT_KEY_THRESHOLD)
    if hot_probes.isEmpty():
        return matches

    pending = persist(
        hot_probes.groupBy("doc_id").agg(F.collect_set("position").alias("runs"))
    )
    doc_ids = pending.select("doc_id")
    join_keys = ["doc_id", "position"]
    sketches = (
        prefilter_by_keys(ngrams, doc_ids)
        .select(*join_keys, F.struct(*_SKETCH_COLUMNS).alias("sketch"))
        .distinct()
    )
    hot_probes = persist(hot_probes.join(sketches, join_keys))
    key_counts = persist(hot_probes.select("ends", "wordings").distinct())
    hot_ngrams = persist(
        join_lookup(
            prefilter_by_keys(distinct_ngrams, key_counts.select("ends")),
            key_counts,
            ["ends"],
            "inner",
        )
    )
    closest = _select_closest_pairs(
        _find_candidate_pairs(hot_probes, hot_ngrams, settings)
    )
    endpoints = _group_by_endpoint(closest, ["source_id", "source_position"], settings)
    matches = persist(matches.union(_endpoints_to_matches(endpoints)))
    source_matches = persist(
        _group_matches_by_source(
            prefilter_by_keys(exact_matches.unionByName(matches), doc_ids), settings
        )
    )
    remaining = hot_probes.join(
        _find_uncovered_ngrams(texts, pending, source_matches, settings),
        join_keys,
        "left_semi",
    )
    return matches.union(
        persist(
            _endpoints_to_matches(
                _find_candidate_endpoints(remaining, hot_ngrams, settings)
            )
        )
    )


def _deduplicate_ngrams(ngrams: DataFrame) -> DataFrame:
    """Return each distinct n-gram with its endpoint hash, sketch and first occurrence."""
    first = F.min(F.struct("doc_id", "position", *_SKETCH_COLUMNS)).alias("first")
    distinct_ngrams = (
        ngrams.groupBy("ends", "seed").agg(first).select("ends", "first.*")
    )
    return distinct_ngrams.withColumnsRenamed(
        {"doc_id": "source_id", "position": "source_position"}
    )


def _join_earlier_ngrams(
    uncovered: DataFrame, distinct_ngrams: DataFrame, keys: list[str]
) -> DataFrame:
    return uncovered.join(distinct_ngrams, keys).where(
        F.col("source_id") < F.col("doc_id")
    )


def _group_by_endpoint(
    uncovered: DataFrame, keys: list[str], settings: PassageSettings
) -> DataFrame:
    """Group endpoint positions by document, ``keys`` and offset in the source n-gram (``inward``).

    In repetitive text, n-grams of many positions and lengths have the same endpoints. These are
    merged into one row, as a ``marks`` bitmask starting at ``at``, so they are joined only once.
    """

    def endpoint_range(first: Column, last: Column, source_offset: int) -> Column:
        return F.struct(
            first.alias("first"),
            last.alias("last"),
            F.lit(source_offset).alias("inward"),
        )

    def shift_mask(function_name: str, n_bits: Column) -> Column:
        return F.call_function(
            function_name, F.lit(-1).cast("long"), F.greatest(n_bits, F.lit(0))
        )

    position, first, last, mask_start = map(F.col, ("position", "first", "last", "at"))
    suffix_starts = (
        position + F.col(length_col) - settings.end_words
        for length_col in ("shortest", "longest")
    )
    endpoints = F.array(
        endpoint_range(position, position, 0),
        endpoint_range(*suffix_starts, settings.min_words - settings.end_words),
    )
    bitmask = shift_mask("shiftleft", first - mask_start).bitwiseAND(
        shift_mask("shiftrightunsigned", mask_start + _BITMASK_WIDTH - 1 - last)
    )
    return (
        uncovered.select("doc_id", *keys, F.inline(endpoints))
        .withColumn(
            "at",
            F.explode(
                F.sequence(first - first % _BITMASK_WIDTH, last, F.lit(_BITMASK_WIDTH))
            ),
        )
        .groupBy("doc_id", *keys, "at", "inward")
        .agg(F.bit_or(bitmask).alias("marks"))
    )


def _endpoints_to_matches(endpoints: DataFrame) -> DataFrame:
    source_position = (F.col("source_position") + F.col("inward")).alias(
        "source_position"
    )
    return endpoints.select(
        "doc_id", "source_id", F.col("at").alias("position"), source_position, "marks"
    )


def _salt_hot_keys(
    probes: DataFrame, hot_ngrams: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt ``hot_ngrams`` and replicate ``probes`` per salt value to spread the join over tasks."""
    n_salts = F.ceil(F.col("wordings") / _NGRAMS_PER_TILE)
    return (
        probes.withColumn("tile", F.explode(F.sequence(F.lit(0), n_salts - 1))),
        hot_ngrams.withColumn(
            "tile", F.pmod(F.xxhash64("source_id", "source_position"), n_salts)
        ),
    )


def _max_edits(settings: PassageSettings) -> int:
    return max(settings.max_gap_edits, settings.max_drift)


def _find_candidate_pairs(
    uncovered: DataFrame, hot_ngrams: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Pair each n-gram with the earlier n-grams whose sketches allow an end-to-end alignment."""

    def count_left_only_bits(left_prefix: str, right_prefix: str) -> Column:
        bits = (
            F.col(left_prefix + name).bitwiseAND(F.bitwise_not(right_prefix + name))
            for name in _SKETCH_COLUMNS
        )
        return sum(map(F.bit_count, bits))

    pairs = _join_earlier_ngrams(
        *_salt_hot_keys(uncovered, hot_ngrams), ["ends", "tile"]
    )
    min_edits = F.greatest(
        count_left_only_bits("sketch.", ""), count_left_only_bits("", "sketch.")
    )
    min_words = settings.min_words
    drift = F.greatest(
        F.col("shortest") - min_words, min_words - F.col("longest"), F.lit(0)
    )
    candidates = pairs.drop("wordings").where(min_edits <= _max_edits(settings))
    return candidates.withColumn("distance", (min_edits + drift).cast("long"))


def _find_candidate_endpoints(
    uncovered: DataFrame, hot_ngrams: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the endpoints of all pairs that ``_find_candidate_pairs`` would produce.

    Endpoints are aggregated before the join to avoid materializing one row per pair.
    """

    def collect_flattened(*columns: str) -> Column:
        return F.flatten(F.collect_list(F.array(*columns)))

    endpoints = (
        _group_by_endpoint(
            uncovered.select("*", "sketch.*"),
            ["ends", "wordings", *_SKETCH_COLUMNS],
            settings,
        )
        .groupBy("doc_id", "ends", "wordings", "at", "inward")
        .agg(collect_flattened(*_SKETCH_COLUMNS, "marks").alias("runs"))
    )
    endpoints, hot_ngrams = _salt_hot_keys(endpoints, hot_ngrams)
    candidates = collect_flattened(
        *_SKETCH_COLUMNS, "source_id", "source_position"
    ).alias("crowd")
    joined = endpoints.join(
        hot_ngrams.groupBy("ends", "tile").agg(candidates), ["ends", "tile"]
    )
    schema = "doc_id long, at int, inward int, source_id long, source_position int, marks long"
    return joined.mapInArrow(
        partial(_compute_candidate_bitmasks, settings=settings), schema
    )


def _compute_candidate_bitmasks(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    """For each earlier candidate in ``crowd``, OR the bitmasks of ``runs`` within the edit limit."""
    width = len(_SKETCH_COLUMNS)

    def unpack_sketches(table: np.ndarray) -> np.ndarray:
        return np.unpackbits(table[:, :width].copy().view(np.uint8), axis=1).astype(
            np.float32
        )

    for batch in batches:
        endpoints = batch.select(["doc_id", "at", "inward"])
        doc_ids = batch["doc_id"].to_numpy()
        row_arrays = zip(
            _iter_numpy_arrays(batch["runs"]), _iter_numpy_arrays(batch["crowd"])
        )
        for row, (probes, candidates) in enumerate(row_arrays):
            probes = probes.reshape(-1, width + 1)
            candidates = candidates.reshape(-1, width + 2)
            candidates = candidates[candidates[:, width] < doc_ids[row]]
            probe_bits = unpack_sketches(probes)
            candidate_bits = unpack_sketches(candidates)
            min_edits = (
                np.maximum.outer(candidate_bits.sum(axis=1), probe_bits.sum(axis=1))
                - candidate_bits @ probe_bits.T
            )
            bitmasks = np.bitwise_or.reduce(
                probes[:, width] * (min_edits <= _max_edits(settings)), axis=1
            )
            if len(matched := np.flatnonzero(bitmasks)):
                yield (
                    endpoints.take(np.full(len(matched), row))
                    .append_column("source_id", pa.array(candidates[matched, width]))
                    .append_column(
                        "source_position", pa.array(candidates[matched, -1], pa.int32())
                    )
                    .append_column("marks", pa.array(bitmasks[matched]))
                )


def _select_closest_pairs(pairs: DataFrame) -> DataFrame:
    """Select the pair with the smallest distance for each n-gram.

    Ties are broken by hash, so the choice is consistent across n-grams and reruns.
    """
    match_cols = "shortest", "longest", "source_id", "source_position"
    source_key = F.col("distance") * 2**24 + F.pmod(F.xxhash64("source_id"), 2**24)
    sort_key = source_key * 2**24 + F.pmod(F.xxhash64(*match_cols), 2**24)
    return pairs.groupBy("doc_id", "position").agg(
        *(F.min_by(name, sort_key).alias(name) for name in match_cols)
    )


def _group_matches_by_source(
    matches: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Collect seed positions and surrounding source ``blocks`` per document and earlier source.

    ``places`` holds individual matches. ``marked`` alternates packed positions and their bitmasks.
    """
    context_words = settings.min_words + settings.seed_words

    def surrounding_blocks(segment: Column) -> Column:
        bounds = (
            F.greatest((segment - 1) * context_words, F.lit(0)),
            (segment + 2) * context_words,
        )
        return F.sequence(*(F.floor(bound / BLOCK_WORDS) for bound in bounds))

    packed_positions = F.col("position").cast("long") * _MAX_POSITION + F.col(
        "source_position"
    )
    is_single = F.col("marks").isNull()
    bitmask_matches = F.collect_list(
        F.when(~is_single, F.array(packed_positions, "marks"))
    )
    segments = F.collect_set(F.floor(F.col("source_position") / context_words))
    return (
        matches.where(F.col("source_id") < F.col("doc_id"))
        .groupBy("doc_id", "source_id")
        .agg(
            F.collect_set(F.when(is_single, packed_positions)).alias("places"),
            F.flatten(bitmask_matches).alias("marked"),
            F.array_distinct(
                F.flatten(F.transform(segments, surrounding_blocks))
            ).alias("blocks"),
        )
    )


def _build_alignment_inputs(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Collect the ``seeds`` each document shares with its sources and the surrounding ``blocks``.

    Each source is read once regardless of how many documents match it, and the data joined to a
    document is bounded by its number of matches.
    """
    requests = matches.select("doc_id", "source_id", F.explode("blocks").alias("block"))
    required_blocks = requests.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("block").alias("blocks")
    )
    blocks = (
        join_lookup(
            prefilter_by_keys(texts, required_blocks.select("doc_id")),
            required_blocks,
            ["doc_id"],
            "inner",
        )
        .withColumn("version", F.xxhash64("text"))
        .mapInArrow(
            _extract_blocks, "source_id long, version long, block long, hashes binary"
        )
        .distinct()
    )
    doc_blocks = join_lookup(requests, blocks, ["source_id", "block"], "inner").select(
        "doc_id", F.struct("source_id", "version", "block", "hashes").alias("blocks")
    )
    return (
        matches.select(
            "doc_id", F.struct("source_id", "places", "marked").alias("seeds")
        )
        .unionByName(doc_blocks, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*(F.collect_list(name).alias(name) for name in ("seeds", "blocks")))
    )


def _extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words, hashes = hash_words(batch["text"])
        row = np.repeat(np.arange(len(batch)), batch["blocks"].value_lengths())
        block = batch["blocks"].flatten().to_numpy()
        starts = words.bounds[row] + BLOCK_WORDS * block
        counts = np.clip(words.bounds[row + 1] - starts, 0, BLOCK_WORDS)
        block_hashes = hashes[ranges(starts, counts)].astype(np.uint32)
        yield pa.record_batch(
            {
                "source_id": batch["doc_id"].take(row),
                "version": batch["version"].take(row),
                "block": block,
                "hashes": binary_array(block_hashes, offsets_from_counts(counts)),
            }
        )


def _remove_passages_from_batch(
    texts: pa.Array, alignment_inputs: pa.Array, settings: PassageSettings
) -> pa.Array:
    """Return the removal result for each text. Its ``text`` field is null if nothing was removed."""
    words, hashes = hash_words(texts)
    data, bounds = utf8_buffers(texts)
    continuations = np.flatnonzero(data >> 6 == 0b10)
    starts, ends, doc_starts = (
        offsets - np.searchsorted(continuations, offsets)
        for offsets in (words.starts, words.ends, bounds)
    )
    results = [(None, 0, [])] * len(texts)
    for row, passages in enumerate(
        _align_batch(words, hashes, *alignment_inputs.flatten(), settings)
    ):
        if passages:
            doc_slice = slice(words.bounds[row], words.bounds[row + 1])
            spans = (
                starts[doc_slice] - doc_starts[row],
                ends[doc_slice] - doc_starts[row],
            )
            results[row] = _remove_passages_from_text(
                texts[row].as_py(), *spans, passages
            )
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _iter_numpy_arrays(lists: pa.Array) -> Iterator[np.ndarray]:
    values = lists.flatten().to_numpy()
    bounds = offsets_from_counts(lists.value_lengths().to_numpy())
    return (values[start:end] for start, end in pairwise(bounds.tolist()))


def _expand_positions(positions: np.ndarray, bitmask_matches: np.ndarray) -> np.ndarray:
    """Expand the bitmasks to one packed position per set bit and merge with ``positions``."""
    if not len(bitmask_matches):
        return positions
    row, bit = np.nonzero(bitmask_matches[1::2, None] >> np.arange(_BITMASK_WIDTH) & 1)
    return np.union1d(positions, bitmask_matches[::2][row] + bit * _MAX_POSITION)


def _align_batch(
    words: WordSpans,
    hashes: np.ndarray,
    seeds: pa.Array,
    blocks: pa.Array,
    settings: PassageSettings,
) -> Iterator[list[_Passage]]:
    """Yield each text's passages. Whole columns are unpacked because Arrow row access is slow."""
    source_ids, *position_arrays = seeds.flatten().flatten()
    all_seeds = zip(
        source_ids.to_numpy().tolist(), zip(*map(_iter_numpy_arrays, position_arrays))
    )
    fields = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in blocks.flatten().flatten()
    )
    all_blocks = zip(*fields)
    hashes32 = hashes.astype(np.uint32)
    counts = (
        lists.value_lengths().fill_null(0).to_numpy().tolist()
        for lists in (seeds, blocks)
    )
    for (start, end), n_seeds, n_blocks in zip(
        pairwise(words.bounds.tolist()), *counts
    ):
        doc_inputs = dict(islice(all_seeds, n_seeds)), list(
            islice(all_blocks, n_blocks)
        )
        needs_alignment = n_seeds and start < end
        yield (
            _find_passages(hashes32[start:end].tolist(), *doc_inputs, settings)
            if needs_alignment
            else []
        )


def _find_passages(
    words: list[int],
    seeds: dict[int, tuple[np.ndarray, np.ndarray]],
    blocks: Iterable[tuple[int, int, int, bytes]],
    settings: PassageSettings,
) -> list[_Passage]:
    """Return a text's repeated passages in order, excluding any contained in another passage."""
    sources, candidates = defaultdict(dict), []
    for source_id, version, block, block_hashes in blocks:
        sources[source_id, version][BLOCK_WORDS * block] = block_hashes
    for (source_id, _), block_hashes in sources.items():
        source_offset, source = min(block_hashes), []
        for start in sorted(block_hashes):
            source += [None] * (start - source_offset - len(source))
            source += memoryview(block_hashes[start]).cast("I").tolist()
        packed_positions = _expand_positions(*seeds[source_id]) - source_offset
        anchors = map(divmod, sorted(packed_positions.tolist()), repeat(_MAX_POSITION))
        for start, end, source_start, _, edits in Aligner(
            words, source, settings
        ).passages(anchors):
            candidates.append(
                (start, -end, source_id, source_offset + source_start, edits)
            )
    outermost, max_end = [], 0
    for start, negated_end, source_id, source_word, edits in sorted(candidates):
        if -negated_end > max_end:
            max_end = -negated_end
            outermost.append(_Passage(start, max_end, source_id, source_word, edits))
    return outermost


def _remove_passages_from_text(
    text: str, starts: np.ndarray, ends: np.ndarray, passages: list[_Passage]
) -> tuple[str, int, list[tuple]]:
    """Remove each passage and its trailing whitespace from ``text``."""
    segments = []
    records = []
    removed_words = 0
    next_word = 0
    cursor = 0
    for start, end, source_id, source_word, edits in passages:
        segments.append(text[cursor : starts[start]])
        records.append(
            (starts[start], ends[end - 1], end - start, edits, source_id, source_word)
        )
        removed_words += end - max(start, next_word)
        next_word = end
        cursor = starts[end] if end < len(starts) else len(text)
    return "".join(segments) + text[cursor:], removed_words, records
