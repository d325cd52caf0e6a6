"""Exact Jaccard similarity self-join of documents on their word shingles.

Shingle sets are sorted by size and partitioned into bands of bounded weight. Each pair of
size-compatible bands forms a tile, which is processed by one task: bitmap signatures give an upper
bound on each pair's overlap (Sandes et al., "Bitmap Filter", 2020), and the remaining candidates
are verified by intersecting sorted arrays. This spreads a near-duplicate cluster of any size over
many tasks, none of which emits pairs.

Tiling the whole corpus would be quadratic, so a lossless blocking step runs first. Identical sets
are deduplicated into one node. Matching sets must share one of their rarest shingles (the prefix
filter of Chaudhuri et al., 2006), so sets are only compared within a candidate group (`family`)
that is transitively connected by such shingles. Most documents have enough unique shingles to be
in no group at all.

Counting a group's links requires all of its tiles, but finding its connected components requires
far fewer. The hub, the band with the fewest unshared shingles, connects most of a large cluster,
and only the remaining nodes are compared against the whole group.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from casemart.llm import arrays, exchange
from casemart.llm.exchange import DEFAULT_LAYOUT, Chunks, ExchangeLayout, ExchangeStep
from casemart.llm.frames import row_key
from casemart.llm.jaccard_tiles import link_tile, shingle_sets
from casemart.llm.words import valid_utf8_text
from casemart.operators.components import connected_components
from casemart.operators.lookup import lookup_join
from casemart.operators.ordering import with_running_totals
from casemart.workspace import materialize_to_parquet

# Maximum sets per band. A band holds fewer if its sets are larger than `_TYPICAL_SHINGLE_COUNT`.
SETS_PER_BAND = 1000
_TYPICAL_SHINGLE_COUNT = 400

_PROFILE_SCHEMA = (
    "doc_id bigint, key string, n_shingles bigint, reach bigint, "
    "digest binary, prefix array<bigint>, text string"
)
_NODE_COLUMNS = ("node", "n_shingles", "reach", "copies")
_LINK_SCHEMA = "node bigint, root bigint, links bigint"


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = True,
    band_sets: int = SETS_PER_BAND,
    layout: ExchangeLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Cluster documents by linking those with a shingle Jaccard similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and, if `count_links`, `n_links` (the number of other rows it matches
    directly). Shingles are ASCII case-insensitive and are compared by 64-bit hash.

    A text shorter than `shingle_words` produces one shingle. A null text or one without words has
    no shingles and matches nothing. There is no limit on text length. Each row is matched on its
    own text, even if ids are duplicated or null; a component with only null ids gets a null
    `component_id`. The threshold is inclusive. Other columns are ignored, and empty input returns
    an empty result.
    """
    members = _assign_components(
        docs, _Tiling.of(shingle_words, threshold, band_sets), count_links, layout
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    link_cols = [coalesce("n_links", lit(0)).alias("n_links")] if count_links else []
    return members.select("doc_id", "n_shingles", component_id, *link_cols)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component of `jaccard_components`.

    All columns are preserved. Duplicate rows are reduced to one, and a row with a null id is kept
    only if its component has no non-null id. Rows without words match nothing, so all are kept.
    """
    tiling = _Tiling.of(shingle_words, threshold, SETS_PER_BAND)
    members = _assign_components(docs, tiling, count_links=False, layout=DEFAULT_LAYOUT)
    linked_by_key = members.where(col("n_links") > 0).groupBy("key")
    is_canonical = bool_or(col("key") == col("keeper"))
    dedup_flags = linked_by_key.agg(is_canonical.alias("stays"), count("*").alias("n"))
    dedup_flags = materialize_to_parquet(
        dedup_flags.where(~col("stays") | (col("n") > 1)).drop("n")
    )

    keyed = docs.select(row_key("text").alias("key"), struct("*").alias("row"))
    flagged = lookup_join(keyed, dedup_flags, ["key"])
    deduplicated = flagged.where(col("stays").isNull())
    if not dedup_flags.where("stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged.where("stays").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


@dataclass(frozen=True)
class _Tiling:
    """Partitions nodes into bands and compares them. Nodes need `family` and `settled` columns."""

    length: int
    threshold: Fraction
    band_sets: int

    @classmethod
    def of(cls, length: int, threshold: float, band_sets: int) -> "_Tiling":
        if length < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold lies in (0, 1]"
            )
        return cls(length, Fraction(threshold).limit_denominator(10**6), band_sets)

    def bands(self, nodes: DataFrame) -> DataFrame:
        """Assign each node a `band`, ordering by group and size. Small groups share a band."""
        weight = greatest("n_shingles", lit(_TYPICAL_SHINGLE_COUNT))
        sort_cols = ["family", "settled", "n_shingles", "reach", "node"]
        with_offsets = with_running_totals(
            materialize_to_parquet(nodes), sort_cols, {"end": weight}
        )
        band = floor((col("end") - weight) / (self.band_sets * _TYPICAL_SHINGLE_COUNT))
        return materialize_to_parquet(
            with_offsets.select(*nodes.columns, band.alias("band"))
        )

    def links(
        self, texts: DataFrame, bands: DataFrame, hubs_only: bool = False
    ) -> DataFrame:
        """Run `link_tile` on each tile and return the combined results."""
        length, threshold = self.length, self.threshold
        banded = lookup_join(texts, bands, ["node"]).dropna(subset="band")
        with_tiles = lookup_join(banded, self._tiles(bands, hubs_only), ["band"])
        tiles = with_tiles.select(
            *banded.columns, explode("tiles").alias("tile")
        ).groupBy("tile")
        return materialize_to_parquet(
            tiles.applyInArrow(
                lambda tile: link_tile(tile, length, threshold), _LINK_SCHEMA
            )
        )

    def _tiles(self, bands: DataFrame, hubs_only: bool) -> DataFrame:
        """Build `tiles` by pairing each band with itself and size-compatible bands in its group.

        A pair is skipped if all of the group's nodes in both bands are `settled`. With `hubs_only`,
        a pair of different bands must include the group's hub.
        """
        band_stats = bands.groupBy("family", "band").agg(
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("reach"),
            avg(col("reach") / col("n_shingles")).alias("centrality"),
            bool_and("settled").alias("settled"),
        )
        self_pairs = band_stats.where("NOT settled").select("band", "band")
        if hubs_only:
            hub_window = Window.partitionBy("family").orderBy(
                desc("centrality"), "band"
            )
            band_stats = materialize_to_parquet(
                band_stats.withColumn("settled", row_number().over(hub_window) > 1)
            )
        join_condition = expr(
            "a.family = b.family AND (a.band < b.band OR b.settled) "
            "AND a.reach >= b.smallest AND b.reach >= a.smallest"
        )
        cross_pairs = (
            band_stats.where("NOT settled")
            .alias("a")
            .join(band_stats.alias("b"), join_condition)
        )
        tiles = cross_pairs.selectExpr("a.band AS a", "b.band AS b").union(self_pairs)
        band_tiles = tiles.select(
            explode(array("*")).alias("band"), struct("*").alias("tile")
        )
        return materialize_to_parquet(
            band_tiles.groupBy("band").agg(collect_set("tile").alias("tiles"))
        )


def _assign_components(
    docs: DataFrame, tiling: _Tiling, count_links: bool, layout: ExchangeLayout
) -> DataFrame:
    """Return each row's profile with `component_id`, `keeper` and `n_links` (null if pruned).

    Without `count_links`, `n_links` is not exact: a positive value only means that links exist.
    """
    profiles = _build_profiles(docs, tiling.length, tiling.threshold, layout)
    candidates = profiles.where(col("digest").isNotNull())
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    distinct_sets = materialize_to_parquet(
        candidates.groupBy("digest", "n_shingles", "reach").agg(
            F.min("node").alias("node"),
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
        )
    )

    texts = candidates.select("node", "text")
    nodes = distinct_sets.select(*_NODE_COLUMNS).join(
        _build_candidate_groups(candidates, distinct_sets), "node"
    )
    bands = tiling.bands(nodes.withColumn("settled", lit(False)))
    links = tiling.links(texts, bands, hubs_only=not count_links)
    if (
        not count_links
        and (unresolved := _find_unresolved_groups(bands, links)) is not None
    ):
        links = links.union(tiling.links(texts, tiling.bands(unresolved)))
    doc_profiles = profiles.select("doc_id", "key", "n_shingles", "digest")
    return lookup_join(
        doc_profiles, _resolve_components(distinct_sets, links), ["digest"]
    )


def _build_profiles(
    docs: DataFrame, length: int, threshold: Fraction, layout: ExchangeLayout
) -> DataFrame:
    """Compute each row's set size and `node` id, plus the digest, prefix and text of candidates."""
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"), row_key("text").alias("key"), valid_utf8_text()
    )
    chunks = Chunks(keyed_docs, layout)
    shingle_kwargs = {"length": length, "buckets": chunks.count}
    count_step = ExchangeStep(
        partial(_count_shingles, **shingle_kwargs), ["keys", "counts"]
    )
    levels = chunks.ask(count_step, ExchangeStep(_frequency_levels, ["levels"]))
    profiles = chunks.read(
        levels,
        partial(_profile_chunk, threshold=threshold, **shingle_kwargs),
        _PROFILE_SCHEMA,
    )
    return materialize_to_parquet(
        profiles.withColumn("node", monotonically_increasing_id())
    )


def _count_shingles(docs: pa.Table, length: int, buckets: int) -> pa.Table:
    """Count a chunk's documents per shingle, capped at 255 as higher counts only affect ranking."""
    shingles, _ = shingle_sets(docs["text"], length)
    keys, counts = np.unique(
        exchange.to_compact_keys(shingles, buckets), return_counts=True
    )
    bucket_ids = keys >> 32
    counts = np.minimum(counts, 255).astype(np.uint8)
    return exchange.pack_cells(
        docs, keys=(bucket_ids, keys.astype(np.uint32)), counts=(bucket_ids, counts)
    )


def _frequency_levels(cells: pa.Table) -> pa.Table:
    """Compute each shingle's log-scaled document frequency in the corpus; 0 means one document."""
    keys, offsets = exchange.unpack_cells(cells, "keys", np.uint32)
    counts, _ = exchange.unpack_cells(cells, "counts", np.uint8)
    first_indices = arrays.find_indices(keys, keys)
    frequencies = np.bincount(first_indices, counts)[first_indices]
    return exchange.build_replies(
        cells, offsets, levels=np.ceil(6 * np.log2(frequencies)).astype(np.uint8)
    )


def _profile_chunk(
    docs: pa.Table, replies: pa.Table, length: int, threshold: Fraction, buckets: int
) -> pa.Table:
    """Compute each set's prefix: its k + 1 rarest shingles, where a match can lack at most k.

    `reach` is the maximum size of a matching set, given that unshared shingles can never overlap.
    """
    shingles, offsets = shingle_sets(docs["text"], length)
    _, request_indices = np.unique(
        exchange.to_compact_keys(shingles, buckets), return_inverse=True
    )
    levels = exchange.unpack_cells(replies, "levels", np.uint8)[0][request_indices]
    sizes = np.diff(offsets)
    max_missing = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    n_unshared = np.diff(arrays.counts_to_offsets(levels == 0)[offsets])
    is_candidate = (sizes > 0) & (n_unshared <= max_missing)

    digests = [None] * len(docs)
    prefixes = [None] * len(docs)
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[row], offsets[row + 1])
        prefix_indices = np.argsort(levels[row_slice], kind="stable")[
            n_unshared[row] : max_missing[row] + 1
        ]
        prefixes[row] = shingles[row_slice][prefix_indices].view(np.int64)
        digests[row] = hashlib.blake2b(shingles[row_slice], digest_size=16).digest()
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "key": docs["key"],
            "n_shingles": sizes,
            "reach": (sizes - n_unshared) * threshold.denominator // threshold.numerator
            - n_unshared,
            "digest": pa.array(digests, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "text": docs["text"].take(
                pa.array(np.arange(len(docs)), mask=~is_candidate)
            ),
        }
    )


def _build_candidate_groups(
    candidates: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Assign a group id (`family`) to each node that shares a prefix shingle with another node."""
    prefixes = lookup_join(
        candidates.select("node", "prefix"),
        distinct_sets.select("node", "copies"),
        ["node"],
    )
    postings = prefixes.dropna(subset="copies").select(
        "node", explode("prefix").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("root"), count("*").alias("n")
    )
    edges = lookup_join(
        postings,
        materialize_to_parquet(shingle_stats.where(col("n") > 1).drop("n")),
        ["shingle"],
    )
    edges = edges.where(col("node") != col("root")).select("node", "root")
    roots = connected_components(edges)
    endpoints = explode(array("node", "root"))
    return roots.select(endpoints.alias("node"), col("root").alias("family")).distinct()


def _find_unresolved_groups(bands: DataFrame, links: DataFrame) -> DataFrame | None:
    """Return the nodes of groups that span more than two bands, or None if there are none.

    Nodes in their group's largest component are marked as `settled`.
    """
    spans = bands.groupBy("family").agg((F.max("band") - F.min("band")).alias("span"))
    large_groups = materialize_to_parquet(spans.where(col("span") > 1))
    if large_groups.isEmpty():
        return None
    nodes = lookup_join(bands, large_groups, ["family"]).dropna(subset="span")
    nodes = nodes.join(
        connected_components(links.select("node", "root")), "node", "left"
    )
    nodes = materialize_to_parquet(nodes.withColumn("root", coalesce("root", "node")))
    component_sizes = nodes.groupBy("family", "root").count()
    largest = component_sizes.groupBy("family").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    in_largest_component = (col("root") == col("largest")).alias("settled")
    nodes = lookup_join(nodes, largest, ["family"])
    return nodes.select(*_NODE_COLUMNS, "family", in_largest_component)


def _resolve_components(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the `component_id`, canonical row key (`keeper`) and `n_links` for each digest."""
    roots = connected_components(links.select("node", "root"))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct_sets.join(roots, "node", "left").join(degrees, "node", "left")
    nodes = materialize_to_parquet(
        nodes.select(
            "digest",
            "first",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    first_doc = F.min("first")
    canonical_docs = nodes.groupBy("root").agg(
        first_doc["doc_id"].alias("component_id"), first_doc["key"].alias("keeper")
    )
    return materialize_to_parquet(
        lookup_join(
            nodes.drop("first"), materialize_to_parquet(canonical_docs), ["root"]
        ).drop("root")
    )
