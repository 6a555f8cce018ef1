"""Near-duplicate detection: an exact Jaccard join on word shingles using count-vector R-trees.

1. Documents with identical shingle sets are deduplicated into one point.
2. Points are partitioned into *cells* such that no link crosses a cell boundary (``cells.py``).
3. Each task takes a bounded batch of points (a ``lot``), indexes it in an R-tree, and verifies the
   candidate pairs that survive pruning. Pairs that are already connected are skipped, so n mutual
   near-duplicates need about n verifications.
4. A cell too large for one task is randomly partitioned twice, which connects its dense groups.
   Its *tiles* are then compared pairwise, unless they share a group or their sizes differ too much.

``similarity_join`` returns every link rather than a spanning subset, so it skips no pair and
compares all tiles of compatible sizes. Shingles and sets are identified by 64-bit hashes.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hertzline.llm import frames
from hertzline.llm.batches import offsets_from_counts, ranges, row_sums
from hertzline.llm.cells import JoinSettings, assign_cells, row_key
from hertzline.llm.rtree import PackedRTree, count_vectors, meets_jaccard_threshold
from hertzline.operators.components import connected_components, rename
from hertzline.operators.joins import join_lookup
from hertzline.operators.measures import total
from hertzline.operators.sequences import with_preceding
from hertzline.session import materialize, temporary_tables

PersistFn = Callable[[DataFrame], DataFrame]

# Fixed weight added to each point's shingle count, to bound the points per task for short texts.
POINT_WEIGHT = 1000

_TASK_COLUMNS = ("lot", "key", "cell", "group", "shingles", "probes", "indexed")
_SCORED_LINK_SCHEMA = "a long, b long, shared_shingles long, similarity double"


class JoinResult(NamedTuple):
    """Each document's equivalence class, and the links between classes."""

    members: DataFrame
    pairs: DataFrame


def similarity_join(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> JoinResult:
    """Return all links as defined by ``similarity_components``, with exact duplicates collapsed.

    Rows with identical shingle sets form a class, whose ``class_id`` is their smallest id.
    ``members`` has each row's ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links``, the number
    of other rows it links to, including duplicates. ``pairs`` has one row per pair of linked
    classes: ``class_id``, the larger ``other_class_id``, ``shared_shingles`` and ``similarity``.

    A text that is null or has no words forms its own class with no links. Classes are keyed by
    shingle set, so null and duplicate ids do not affect counts, though two classes may then share
    a ``class_id``. n distinct mutual near-duplicates produce O(n^2) pairs; to cluster them, use
    ``similarity_components``.
    """
    with temporary_tables(docs.sparkSession, "jaccard") as persist:
        rows, points = assign_cells(docs, settings, persist)
        class_aggs = F.min("doc_id").alias("class_id"), F.count("*").alias("copies")
        classes = persist(
            rows.filter(F.col("size") > 0).groupBy("key").agg(*class_aggs)
        )
        links = _find_scored_links(points, settings, persist)
        for side in "ab":
            class_lookup = classes.select(
                F.col("key").alias(side), F.struct("*").alias(f"class_{side}")
            )
            links = join_lookup(links, class_lookup, [side], "inner")
        links = persist(links)
        ids = F.sort_array(F.array("class_a.class_id", "class_b.class_id"))
        id_cols = ids[0].alias("class_id"), ids[1].alias("other_class_id")
        return JoinResult(
            materialize(_with_link_counts(rows, classes, links), "members"),
            materialize(
                links.select(*id_cols, "shared_shingles", "similarity"), "pairs"
            ),
        )


def similarity_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and the smallest id in its connected component.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    Words are split on ASCII whitespace, with only A-Z lowercased. A text shorter than one shingle
    yields a single shingle of all its words. A text that is null or has no words has no links and
    uses its own id as ``component_id``. Links depend only on the text, even if ids are duplicated
    or null; a component whose ids are all null gets a null ``component_id``.
    """
    members = _members(docs, settings)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labelled = join_lookup(members, component_ids, ["component"], "inner")
    return labelled.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each of the ``similarity_components``.

    Texts without words are only deduplicated on id and text.
    """
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first_row_key = F.min(sort_key)["row_key"].alias("row_key")
    representatives = _members(docs, settings).groupBy("component").agg(first_row_key)
    rows = frames.with_row_struct(docs, [], row_key=row_key()).join(
        representatives, "row_key", "left_semi"
    )
    dedup_window = Window.partitionBy("row_key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    numbered = rows.withColumn("repeat", F.row_number().over(dedup_window))
    return numbered.filter(F.col("repeat") == 1).select("row.*")


def _members(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``size`` and ``component``."""
    with temporary_tables(docs.sparkSession, "jaccard") as persist:
        rows, points = assign_cells(docs, settings, persist)
        components = connected_components(
            _find_spanning_links(points, settings, persist)
        )
        node_id = F.when(F.col("size") > 0, F.col("key")).otherwise(F.col("row_key"))
        members = rows.select("doc_id", "row_key", "size", node_id.alias("component"))
        return materialize(rename(members, "component", components), "members")


def _with_link_counts(
    rows: DataFrame, classes: DataFrame, links: DataFrame
) -> DataFrame:
    """Count each row's links: the other rows in its class plus all rows in linked classes."""
    link_counts = (
        classes.select("key", (F.col("copies") - 1).alias("n_links"))
        .union(links.select("a", "class_b.copies"))
        .union(links.select("b", "class_a.copies"))
        .groupBy("key")
        .agg(F.sum("n_links").alias("n_links"))
    )
    has_words = F.col("size") > 0
    return join_lookup(rows, classes.join(link_counts, "key"), ["key"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(has_words, F.col("class_id"))
        .otherwise(F.col("doc_id"))
        .alias("class_id"),
        F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
    )


def _with_cell_weights(
    points: DataFrame, settings: JoinSettings, persist: PersistFn
) -> tuple[DataFrame, int]:
    """Add ``weight``, ``cell_weight`` and ``shared_lot``, the task id used if the cell is small.

    Also return the maximum cell weight.
    """
    points = points.withColumn("weight", F.col("size") + POINT_WEIGHT)
    cells = persist(points.groupBy("cell").agg(F.sum("weight").alias("cell_weight")))
    total_weight, max_cell_weight = (
        cells.agg(F.sum("cell_weight"), F.max("cell_weight")).fillna(0).first()
    )
    shared_task_id = F.pmod(
        "cell", F.lit(max(math.ceil(total_weight / settings.lot_weight), 1))
    )
    return (
        join_lookup(points, cells, ["cell"], "inner").withColumn(
            "shared_lot", shared_task_id
        ),
        max_cell_weight,
    )


def _find_scored_links(
    points: DataFrame, settings: JoinSettings, persist: PersistFn
) -> DataFrame:
    """Return every link exactly once; each pair in a cell is compared in at most one task."""
    points, max_cell_weight = _with_cell_weights(
        points.withColumn("group", F.col("key")), settings, persist
    )
    fits_one_task = F.col("cell_weight") <= settings.lot_weight
    self_join_cols = {
        "lot": F.col("shared_lot"),
        "probes": F.lit(True),
        "indexed": F.lit(True),
    }
    task_rows = (
        points.filter(fits_one_task).withColumns(self_join_cols).select(*_TASK_COLUMNS)
    )
    if max_cell_weight > settings.lot_weight:
        large_cell_points = points.filter(~fits_one_task)
        tiled = persist(
            _with_tiles(persist(large_cell_points.drop("shingles")), settings)
        )
        tile_points = large_cell_points.join(tiled.select("key", "tile"), "key")
        tile_task_rows = join_lookup(
            tile_points,
            persist(_candidate_tile_pairs(tiled, settings, persist)),
            ["tile"],
            "inner",
        )
        task_rows = task_rows.union(tile_task_rows.select(*_TASK_COLUMNS))

    def score_links(lot: pa.Table) -> pa.Table:
        a, b, overlaps, similarity = map(
            np.concatenate, zip(*_JoinTask(lot, settings).all_links())
        )
        endpoints = {"a": lot["key"].take(a), "b": lot["key"].take(b)}
        return pa.table(
            endpoints | {"shared_shingles": overlaps, "similarity": similarity}
        )

    return task_rows.groupBy("lot").applyInArrow(score_links, _SCORED_LINK_SCHEMA)


def _find_spanning_links(
    points: DataFrame, settings: JoinSettings, persist: PersistFn
) -> DataFrame:
    """Return enough verified links (``a``, ``b``) to span every connected component."""
    points, max_cell_weight = _with_cell_weights(points, settings, persist)
    n_tasks = F.ceil(F.col("cell_weight") / settings.lot_weight)
    shared_task_id = F.col("shared_lot")
    salts = F.lit(0), F.lit(1)
    salted_task_ids = (
        F.xxhash64("cell", salt, F.pmod(F.xxhash64(salt, "key"), n_tasks))
        for salt in salts
    )
    task_rows = points.select(
        F.explode(
            F.when(n_tasks > 1, F.array(*salted_task_ids)).otherwise(
                F.array(shared_task_id)
            )
        ).alias("lot"),
        *("key", "cell", "shingles", F.col("key").alias("group")),
        *(F.lit(True).alias(role) for role in ("probes", "indexed")),
    )
    links = persist(_find_links_per_task(task_rows, settings))
    if max_cell_weight <= settings.lot_weight:
        return links
    return _add_cross_tile_links(
        links, points.filter(n_tasks > 1).drop(shared_task_id), settings, persist
    )


def _add_cross_tile_links(
    links: DataFrame,
    large_cell_points: DataFrame,
    settings: JoinSettings,
    persist: PersistFn,
    final: bool = False,
) -> DataFrame:
    """Add the links that the first pass missed in cells split across several tasks.

    Variants of a text may link to it but not to each other, so only those that shared a task with
    it are in its heavy group so far. When it saves work, loose tiles (those outside any heavy
    group) are first compared with the heavy groups, which absorb such variants. The ``final`` pass
    then compares only what remains unconnected.
    """
    point_metadata = large_cell_points.drop("shingles").withColumn(
        "group", F.col("key")
    )
    tiled = persist(
        _with_tiles(
            persist(rename(point_metadata, "group", connected_components(links))),
            settings,
        )
    )
    pairs = persist(_candidate_tile_pairs(tiled, settings, persist))
    pair_counts = Counter(dict(pairs.groupBy("loose_tiles").count().collect()))
    final = final or not 0 < pair_counts[1] < pair_counts[2]
    pairs = pairs if final else pairs.filter(F.col("loose_tiles") == 1)

    tile_points = large_cell_points.join(tiled.select("key", "group", "tile"), "key")
    links = persist(
        links.union(
            _find_links_per_task(
                join_lookup(tile_points, pairs, ["tile"], "inner"), settings
            )
        )
    )
    return (
        links
        if final
        else _add_cross_tile_links(
            links, large_cell_points, settings, persist, final=True
        )
    )


def _with_tiles(points: DataFrame, settings: JoinSettings) -> DataFrame:
    """Split each ``part`` of a cell (a heavy group, or null for the rest) into tiles by size."""
    tile_weight = settings.lot_weight / 2
    groups = points.groupBy("group").agg(
        (F.sum("weight") >= tile_weight).alias("heavy")
    )
    part = F.when(F.col("heavy"), F.col("group"))
    with_part = join_lookup(points, groups, ["group"], "inner").withColumn("part", part)
    with_offsets = with_preceding(
        with_part, ["cell", "part"], ["size", "key"], {"before": total("weight")}
    )
    tile_index = F.floor(F.col("before") / tile_weight)
    return with_offsets.withColumn("tile", F.xxhash64("cell", "part", tile_index))


def _candidate_tile_pairs(
    tiled: DataFrame, settings: JoinSettings, persist: PersistFn
) -> DataFrame:
    """Assign a task id (``lot``) and join roles to each tile pair that may contain a new link."""
    size_bounds = F.min("size").alias("low"), F.max("size").alias("high")
    tiles = persist(tiled.groupBy("cell", "part", "tile").agg(*size_bounds))
    other_tiles = tiles.toDF(
        "cell", "other_part", "other_tile", "other_low", "other_high"
    )
    part, other_part, tile, other_tile = map(
        F.col, ["part", "other_part", "tile", "other_tile"]
    )
    part_pairs = (
        tiles.select("cell", "part")
        .distinct()
        .join(other_tiles.select("cell", "other_part").distinct(), "cell")
        .filter(part.isNull() | (part < other_part))
    )
    probe_tiles = join_lookup(tiles, part_pairs, ["cell", "part"], "inner")
    pairs = join_lookup(probe_tiles, other_tiles, ["cell", "other_part"], "inner")
    sizes_compatible = (settings.least_overlap(F.col("low")) <= F.col("other_high")) & (
        settings.least_overlap(F.col("other_low")) <= F.col("high")
    )

    def with_roles(tile_id: Column) -> Column:
        roles = (tile_id == tile).alias("probes"), (tile_id == other_tile).alias(
            "indexed"
        )
        return F.struct(tile_id.alias("tile"), *roles)

    return pairs.filter(
        sizes_compatible & (other_part.isNotNull() | (tile <= other_tile))
    ).select(
        F.xxhash64(tile, other_tile).alias("lot"),
        sum(side.isNull().cast("int") for side in (part, other_part)).alias(
            "loose_tiles"
        ),
        F.inline(F.array_distinct(F.array(with_roles(tile), with_roles(other_tile)))),
    )


def _find_links_per_task(task_rows: DataFrame, settings: JoinSettings) -> DataFrame:
    def find_links(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by("key")
        pairs = np.array(
            list(_JoinTask(lot, settings).spanning_links()), np.intp
        ).reshape(-1, 2)
        return pa.table(
            {"a": lot["key"].take(pairs[:, 0]), "b": lot["key"].take(pairs[:, 1])}
        )

    return (
        task_rows.select(*_TASK_COLUMNS)
        .groupBy("lot")
        .applyInArrow(find_links, "a long, b long")
    )


class _JoinTask:
    """The local join for one task: the ``probes`` query an R-tree of the ``indexed`` points."""

    def __init__(self, lot: pa.Table, settings: JoinSettings):
        shingle_sets = lot["shingles"].combine_chunks()
        encoded = shingle_sets.flatten().dictionary_encode()
        self._threshold = settings.fraction
        self._sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        self._bounds = offsets_from_counts(self._sizes)
        self._tokens = encoded.indices.to_numpy()
        self._in_probe = np.zeros(len(encoded.dictionary), bool)
        self._points = count_vectors(
            shingle_sets.flatten().to_numpy(), self._sizes, settings.groups
        )
        self._cells, self._groups, self._probes, self._indexed = (
            lot[name].to_numpy() for name in ("cell", "group", "probes", "indexed")
        )

    def spanning_links(self) -> Iterator[tuple[int, int]]:
        """Yield pairs of similar points, each merging two previously disconnected groups."""
        groups = self._groups.copy()
        for probe, pending in self._candidates():
            batch_size = 2
            while len(pending := pending[groups[pending] != groups[probe]]):
                matches, _ = self._verified(probe, pending[:batch_size])
                for other in matches:
                    if groups[other] != groups[probe]:
                        groups[groups == groups[other]] = groups[probe]
                        yield probe, other
                pending = pending[batch_size:]
                batch_size = 8 * batch_size

    def all_links(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the endpoints, overlaps and similarities of each probe's links."""
        for probe, candidates in self._candidates():
            matches, overlaps = self._verified(probe, candidates)
            union_sizes = self._sizes[probe] + self._sizes[matches] - overlaps
            yield np.full_like(
                matches, probe
            ), matches, overlaps, overlaps / union_sizes

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with its R-tree candidates in the same cell, without duplicate pairs."""
        indexed = np.flatnonzero(self._indexed)
        tree = PackedRTree(self._points[indexed])
        for probe in np.flatnonzero(self._probes):
            candidates = indexed[tree.candidates(self._points[probe], self._threshold)]
            is_new_pair = (candidates > probe) | ~self._probes[candidates]
            yield probe, candidates[
                is_new_pair & (self._cells[candidates] == self._cells[probe])
            ]

    def _verified(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the threshold and their overlaps with the probe."""
        probe_tokens = self._tokens[self._bounds[probe] : self._bounds[probe + 1]]
        sizes = self._sizes[candidates]
        self._in_probe[probe_tokens] = True
        is_shared = self._in_probe[
            self._tokens[ranges(self._bounds[candidates], sizes)]
        ]
        self._in_probe[probe_tokens] = False
        overlaps = row_sums(is_shared, offsets_from_counts(sizes))
        is_match = meets_jaccard_threshold(
            overlaps, len(probe_tokens) + sizes, self._threshold
        )
        return candidates[is_match], overlaps[is_match]
