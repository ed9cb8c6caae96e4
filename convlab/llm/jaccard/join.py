"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings (Rong et al., 2013).

1. Count shingles across the corpus to get the first ordering, rarest first. A document whose prefix contains
   only shingles unique to it cannot match any other, which prunes most documents.
2. Deduplicate identical shingle sets, using the smallest document id as the representative.
3. Assign each prefix token a pivot: the set with the lowest rarity score that has the token in its prefix. The
   sets under all of a pivot's tokens form its neighbourhood, so sets sharing a prefix token share a neighbourhood.
4. Partition neighbourhoods into tiles of bounded size. Within a tile, a candidate pair is verified only if it
   shares a prefix token under every ordering.
5. Compare pairs across the tiles of large neighbourhoods, skipping those already known to be connected. This
   keeps the cost of a near-duplicate cluster linear in its size.

Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle width yields one
shingle; a null, empty or blank text yields none and never matches. Shingles are compared by 64-bit hashes.
Rows with the same id share their edges. A row with a null id produces no edges and is grouped with its exact
duplicates. Empty input produces empty results.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlab.llm import corpus, kernels
from convlab.llm.jaccard.components import find_connected_components
from convlab.llm.jaccard.tiles import Matcher
from convlab.llm.kernels import Ragged
from convlab.llm.tally import BLOCK_BYTES, Tally
from convlab.operators.joins import lookup_join, salted_join
from convlab.workspace import Materializer, scratch, store

# A set occupies one slot in a tile, plus one for every multiple of this many shared tokens.
_TOKENS_PER_SLOT = 4_000


@dataclass(frozen=True)
class Settings:
    """Join settings. `shingle_words` and `threshold` define similarity; the rest only affect performance."""

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3
    tile_size: int = 128
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.orders, self.tile_size) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and the other settings positive"
            )

    def matcher(self, every_link: bool) -> Matcher:
        return Matcher(
            Fraction(self.threshold).limit_denominator(10**6), self.orders, every_link
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the component's smallest id) for each input row."""
    return _assign_components(docs, settings).select(
        "key.doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns. Identical rows are deduplicated."""
    is_duplicate = ~F.col("component_id").eqNullSafe(F.col("key.doc_id"))
    canonical_rows = corpus.join_on_key(
        corpus.select_keyed_rows(docs),
        _assign_components(docs, settings).filter(is_duplicate).select("key"),
        "left_anti",
    )
    return canonical_rows.dropDuplicates(["key"]).select("row.*")


def find_similar_pairs(
    docs: DataFrame, settings: Settings = Settings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets as `(high, low)`, and each `doc_id` with its set's `representative`.

    A cluster of n near duplicates can produce n^2/2 pairs; `cluster_near_duplicates` avoids enumerating them.
    """
    matcher = settings.matcher(every_link=True)
    with scratch(docs.sparkSession) as materialize:
        join = _Join.prepare(docs, settings, materialize)
        multi_tile_members = join.members.filter(F.col("tiles") > 1)
        edges = join.within_tiles(matcher).union(
            join.across_tiles(multi_tile_members, matcher, materialize)
        )
        representative = F.coalesce("representative", "key.doc_id").alias(
            "representative"
        )
        return store(edges.distinct()), store(
            join.per_row(join.copies).select("key.doc_id", representative)
        )


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    words = kernels.hash_words(texts)
    word_counts = words.lengths
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    starts = np.repeat(
        words.offsets[:-1], shingle_counts
    ) + kernels.positions_within_rows(shingle_counts)
    ends = np.repeat(words.offsets[1:], shingle_counts)
    hashes = words.values[starts]
    for offset in range(1, width):
        hashes = kernels.combine_hashes(
            hashes,
            words.values.take(starts + offset, mode="clip") * (starts + offset < ends),
        )
    sorted_rows = map(
        np.sort, Ragged(hashes, kernels.lengths_to_offsets(shingle_counts))
    )
    return Ragged.of((row[kernels.is_run_start(row)] for row in sorted_rows), np.uint64)


def _assign_components(docs: DataFrame, settings: Settings) -> DataFrame:
    matcher = settings.matcher(every_link=False)

    def with_component_id(
        nodes: DataFrame, id_col: str, components: DataFrame
    ) -> DataFrame:
        joined = nodes.join(
            components.withColumnRenamed("high", id_col), id_col, "left"
        )
        return joined.withColumn("component_id", F.coalesce("low", id_col)).drop("low")

    with scratch(docs.sparkSession) as materialize:
        join = _Join.prepare(docs, settings, materialize)
        components = find_connected_components(join.within_tiles(matcher), materialize)
        multi_tile_members = materialize(
            with_component_id(
                join.members.filter(F.col("tiles") > 1), "doc_id", components
            )
        )
        component_sizes = multi_tile_members.groupBy("pivot", "component_id").count()
        largest = component_sizes.groupBy("pivot").agg(
            F.max(F.struct("count", "component_id"))["component_id"].alias("largest")
        )
        outside_largest = lookup_join(
            multi_tile_members, materialize(largest), ["pivot"], "inner"
        ).filter(F.col("component_id") != F.col("largest"))
        if not outside_largest.isEmpty():
            components = find_connected_components(
                components.unionByName(
                    join.across_tiles(outside_largest, matcher, materialize)
                ),
                materialize,
            )
        rows = join.per_row(
            with_component_id(join.copies, "representative", components)
        )
        component_id = F.coalesce("component_id", "key.doc_id")
        return store(
            rows.select(
                "key",
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
            )
        )


@dataclass(frozen=True)
class _Join:
    """Materialized intermediate tables used for both clustering and pair enumeration.

    `profiles` has one row per input row, `copies` maps each set `digest` to its `representative`, `sets` holds the
    representatives' tokens, and `members` maps each representative to its `pivot`s and their tile counts (`tiles`).
    """

    profiles: DataFrame
    copies: DataFrame
    sets: DataFrame
    members: DataFrame
    tile_size: int

    @classmethod
    def prepare(
        cls, docs: DataFrame, settings: Settings, materialize: Materializer
    ) -> "_Join":
        profiles = materialize(_build_set_profiles(docs, settings))
        candidates = profiles.filter(
            F.col("digest").isNotNull() & F.col("key.doc_id").isNotNull()
        )
        set_attributes = (
            F.first(name).alias(name)
            for name in ("size", "shared", "prefix", "oddness")
        )
        sets = materialize(
            candidates.groupBy("digest").agg(
                F.min("key.doc_id").alias("doc_id"), *set_attributes
            )
        )
        representatives = sets.select("digest", F.col("doc_id").alias("representative"))

        slots = (1 + F.floor(F.size("shared") / _TOKENS_PER_SLOT)).alias("places")
        prefix_tokens = F.explode(F.slice("shared", 1, F.col("prefix"))).alias("token")
        postings = sets.select("doc_id", "oddness", slots, "prefix", "shared").select(
            "doc_id", "oddness", "places", prefix_tokens
        )
        pivots = (
            postings.groupBy("token")
            .agg(
                F.min(F.struct("oddness", "doc_id"))["doc_id"].alias("pivot"),
                F.count("*").alias("n"),
            )
            .filter(F.col("n") > 1)
        )
        members = materialize(
            salted_join(postings, pivots, ["token"])
            .select("pivot", "doc_id", "places")
            .distinct()
        )
        tile_counts = members.groupBy("pivot").agg(
            F.ceil(F.sum("places") / settings.tile_size).alias("tiles")
        )
        members = lookup_join(
            members, materialize(tile_counts.filter(F.col("tiles") > 1)), ["pivot"]
        ).fillna(1, "tiles")
        return cls(
            profiles,
            representatives,
            sets.drop("digest", "prefix"),
            members,
            settings.tile_size,
        )

    def within_tiles(self, matcher: Matcher) -> DataFrame:
        """Find edges within each tile. The pivot is replicated to all its tiles to connect their clusters."""
        own_tile = F.array(_hash_bucket("tiles"))
        tile_ids = F.when(
            F.col("doc_id") == F.col("pivot"), _all_buckets("tiles")
        ).otherwise(own_tile)
        return self._links(
            _assign_to_tiles(self.members, F.explode(tile_ids), F.lit(0), guest=False),
            matcher,
        )

    def across_tiles(
        self, probes: DataFrame, matcher: Matcher, materialize: Materializer
    ) -> DataFrame:
        """Split `probes` into tile-sized batches and match each against every tile of its neighbourhood."""
        batch_counts = materialize(
            probes.groupBy("pivot").agg(
                F.ceil(F.sum("places") / self.tile_size).alias("parties")
            )
        )
        probe_members, target_members = (
            lookup_join(df, batch_counts, ["pivot"], "inner")
            for df in (probes, self.members)
        )
        probe_assignments = _assign_to_tiles(
            probe_members,
            F.explode(_all_buckets("tiles")),
            _hash_bucket("parties"),
            guest=True,
        )
        target_assignments = _assign_to_tiles(
            target_members,
            _hash_bucket("tiles"),
            F.explode(_all_buckets("parties")),
            guest=False,
        )
        return self._links(probe_assignments.unionByName(target_assignments), matcher)

    def per_row(self, per_digest: DataFrame) -> DataFrame:
        """Left join each input row's `key` and `size` with `per_digest` on the set digest."""
        return salted_join(
            self.profiles.select("key", "size", "digest"),
            per_digest,
            ["digest"],
            "left",
        )

    def _links(self, assignments: DataFrame, matcher: Matcher) -> DataFrame:
        def match_tile(tile: pa.Table) -> pa.Table:
            return matcher.links(tile)

        tiled_sets = assignments.join(self.sets, "doc_id")
        return tiled_sets.groupBy("pivot", "tile", "party").applyInArrow(
            match_tile, "high long, low long"
        )


def _assign_to_tiles(
    members: DataFrame, tile_id: Column, batch_id: Column, guest: bool
) -> DataFrame:
    return members.select(
        "pivot",
        "doc_id",
        tile_id.alias("tile"),
        batch_id.alias("party"),
        F.lit(guest).alias("guest"),
    )


def _hash_bucket(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count_col))


def _all_buckets(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _build_set_profiles(docs: DataFrame, settings: Settings) -> DataFrame:
    """Return the `key` and shingle set `size` of each row.

    Sets that may have a match also get a `digest`, their `shared` tokens (rarest first), the `prefix` length,
    and the rarity score `oddness`, which is the mean reciprocal of their token counts.
    """
    texts = corpus.select_keyed_texts(docs)
    matcher = settings.matcher(every_link=False)
    tally = Tally.sized_for(texts, settings.block_bytes)
    profile_schema = pa.schema(
        {
            "digest": pa.binary(),
            "shared": pa.list_(pa.int64()),
            "prefix": pa.int32(),
            "oddness": pa.float64(),
        }
    )

    def profile_set(tokens: np.ndarray, counts: np.ndarray) -> dict:
        n_shared = int(np.count_nonzero(counts))
        prefix_length = matcher.prefix_length(len(tokens), n_shared)
        if prefix_length < 1 or not n_shared:
            return {}
        return {
            "digest": xxhash.xxh3_128_digest(tokens),
            "shared": tokens[np.argsort(counts, kind="stable")[-n_shared:]].view(
                np.int64
            ),
            "prefix": prefix_length,
            "oddness": np.mean(1 / np.maximum(counts, 1)),
        }

    def profile_rows(
        rows: pa.Table, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        sets = build_shingle_sets(rows["text"].combine_chunks(), settings.shingle_words)
        profiles = pa.Table.from_pylist(
            list(
                map(profile_set, sets, Ragged(lookup_counts(sets.values), sets.offsets))
            ),
            profile_schema,
        )
        return profiles.append_column("key", rows["key"]).append_column(
            "size", pa.array(sets.lengths)
        )

    blocks = tally.blocks(texts)
    shingles = tally.explode(
        blocks, lambda column: build_shingle_sets(column, settings.shingle_words).values
    )
    shingle_counts = tally.look_up(shingles, tally.count_table(shingles, min_count=2))
    output_schema = f"digest binary, shared array<long>, prefix int, oddness double, key {corpus.KEY_TYPE}, size long"
    return tally.with_counts(blocks, shingle_counts, profile_rows, output_schema)
