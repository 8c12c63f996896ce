"""Verify near-duplicate candidates in each LSH bucket without enumerating all pairs.

Each line is first compared with the pivot (most central line) of each of its buckets, which resolves a
cluster of near-duplicates in linear time. Only lines still in different components are then compared
pairwise, in tiles of bounded size. The resulting components match those of an all-pairs comparison.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.numeric import total
from shelfcast.llm.components import connected_components, with_component
from shelfcast.llm.minhash import LineSimilarity
from shelfcast.llm.workers import (
    Batches,
    split_batches_by_size,
    map_batches,
    column_to_list,
    iter_rows,
)
from shelfcast.sources.storage import materialize

TILE_CHARS = 128_000

# Minimum size counted for each line in a tile, which bounds the tile's line count as well as its text size.
_MIN_LINE_CHARS = 256
_PAIR_BYTES = 16 << 10
_EDGE_SCHEMA = "first binary, second binary"
_EDGES_PER_BATCH = 10_000


def find_verified_components(
    candidates: DataFrame, similarity: LineSimilarity, tile_chars: int = TILE_CHARS
) -> DataFrame:
    """Return connected component labels for verified near-duplicate lines.

    ``candidates`` holds materialized distinct lines with ``line_id``, ``line``, ``copies`` and ``buckets``.
    """
    members = candidates.withColumn("bucket", explode("buckets"))
    centrality = struct(F.size("buckets"), "copies", "line_id")
    pivots = materialize(
        members.groupBy("bucket").agg(max_by("line_id", centrality).alias("pivot"))
    )
    non_pivots = (
        members.select("bucket", "line_id")
        .join(pivots, "bucket")
        .filter("line_id != pivot")
    )

    texts = candidates.select("line_id", "line")
    pivot_pairs = (
        non_pivots.select("pivot", "line_id").distinct().join(texts, "line_id")
    )
    pivot_pairs = pivot_pairs.join(texts.toDF("pivot", "pivot_line"), "pivot").select(
        "pivot", "pivot_line", "line_id", "line"
    )
    initial_labels = connected_components(
        map_batches(
            pivot_pairs,
            partial(_verify_pivot_pairs, similarity=similarity),
            _EDGE_SCHEMA,
        )
    )

    tile_pairs = _build_tile_pairs(candidates, initial_labels, pivots, tile_chars)
    connecting_edges = map_batches(
        tile_pairs, partial(_verify_tiles, similarity=similarity), _EDGE_SCHEMA
    )
    return connected_components(connecting_edges.union(initial_labels))


def _build_tile_pairs(
    candidates: DataFrame, labels: DataFrame, pivots: DataFrame, tile_chars: int
) -> DataFrame:
    """Replicate lines to each tile pair that needs comparing, for buckets that still span multiple components.

    Tiles of ``stray`` lines (those outside the pivot's component) are numbered first and paired with every
    tile. The other tiles are not paired with each other, so checking a few unmatched lines against a large
    component takes a single pass over it.
    """
    effective_length = greatest(length("line"), lit(_MIN_LINE_CHARS)).alias("room")
    line_metadata = materialize(
        with_component(
            candidates.select("line_id", "buckets", effective_length), labels, "line_id"
        )
    )
    pivot_components = pivots.join(
        line_metadata.select("line_id", "component").toDF("pivot", "main"), "pivot"
    )
    members = (
        line_metadata.withColumn("bucket", explode("buckets"))
        .join(pivot_components, "bucket")
        .filter("line_id != pivot")
    )
    is_unmatched = col("component") != col("main")
    members = materialize(
        members.select(
            "bucket", "line_id", "component", "room", is_unmatched.alias("stray")
        )
    )

    def count_tiles(condition: Column) -> Column:
        return ceil(total("room", condition) / tile_chars)

    is_unmatched = col("stray")
    bucket_stats = members.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("open"),
        count_tiles(is_unmatched).alias("stray_tiles"),
        count_tiles(~is_unmatched).alias("main_tiles"),
    )
    n_unmatched_tiles, n_main_tiles, tile, id_hash = *map(
        col, ("stray_tiles", "main_tiles", "tile")
    ), xxhash64("line_id")
    assigned_tile = when(is_unmatched, pmod(id_hash, n_unmatched_tiles)).otherwise(
        n_unmatched_tiles + pmod(id_hash, n_main_tiles)
    )
    n_paired_tiles = n_unmatched_tiles + when(is_unmatched, n_main_tiles).otherwise(0)
    return (
        members.join(materialize(bucket_stats.filter("open")), "bucket")
        .join(candidates.select("line_id", "line"), "line_id")
        .withColumn("tile", assigned_tile)
        .withColumn("partner", explode(sequence(lit(0), n_paired_tiles - 1)))
        .withColumns({"low": least(tile, "partner"), "high": greatest(tile, "partner")})
        .select("bucket", "low", "high", "tile", "component", "line")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high", "tile")
    )


def _batch_edges(edges: Iterator[tuple[bytes, bytes]]) -> Batches:
    while chunk := list(islice(edges, _EDGES_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column, pa.binary()) for column in zip(*chunk, strict=True)],
            ["first", "second"],
        )


def _verify_pivot_pairs(batches: Batches, similarity: LineSimilarity) -> Batches:
    for pairs in split_batches_by_size(
        split_batches_by_size(batches, "line", _PAIR_BYTES),
        "pivot_line",
        2 * _PAIR_BYTES,
    ):
        is_similar = similarity.alike_in_pairs(
            column_to_list(pairs["pivot_line"]), column_to_list(pairs["line"])
        )
        yield pa.record_batch(
            {"first": pairs["pivot"], "second": pairs["line_id"]}
        ).filter(is_similar)


def _verify_tiles(batches: Batches, similarity: LineSimilarity) -> Batches:
    def iter_edges() -> Iterator[tuple[bytes, bytes]]:
        for (_, low_tile, high_tile), rows in groupby(
            iter_rows(batches), key=lambda row: row[:3]
        ):
            *_, tiles, components, lines = zip(*rows, strict=True)
            yield from _find_connecting_edges(
                zip(tiles, components, similarity.bit_sets(lines), strict=True),
                low_tile,
                high_tile,
                similarity,
            )

    return _batch_edges(iter_edges())


def _find_connecting_edges(
    members: Iterable[tuple[int, bytes, int]],
    low_tile: int,
    high_tile: int,
    similarity: LineSimilarity,
) -> Iterator[tuple[bytes, bytes]]:
    """Yield edges between components by comparing each line in ``high_tile`` with earlier lines in ``low_tile``.

    Union-find tracks merged components so that lines already connected are not compared.
    """
    seen_by_component: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
    parent: dict[bytes, bytes] = {}
    for tile, component, bits in members:
        size = bits.bit_count()
        while component in parent:
            component = parent[component]
        for other_component in list(seen_by_component) if tile == high_tile else []:
            if other_component != component and any(
                similarity.alike((bits & other_bits).bit_count(), size + other_size)
                for other_bits, other_size in seen_by_component.get(other_component, ())
            ):
                yield component, other_component
                seen_by_component[other_component] += seen_by_component.pop(
                    component, []
                )
                parent[component] = other_component
                component = other_component
        if tile == low_tile:
            seen_by_component[component].append((bits, size))
