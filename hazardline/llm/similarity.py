"""Exact Jaccard similarity join on word shingles, with adaptive prefix filtering (Wang, Li and Feng, 2012).

Each set is sorted by frequency, rarest shingle first. If two sets of n shingles must share at least o, then their
first ``n - o + m`` shingles share at least m. A longer prefix costs more lookups but yields fewer candidates, so each
document uses the m with the lowest estimated cost. A pair is verified once its match count reaches the smaller of its
two m values. Shingles unique to one document come first in its prefix and cannot match, so only their count is stored.

A large cluster of near-duplicates has a quadratic number of edges, but only a few are needed to connect it. Identical
sets are therefore deduplicated, and a first pass compares each set only with the most central set for each of its
prefix shingles. The full join then runs between sets that are still in different components. It joins each set to the
posting lists of its prefix, so only pairs with enough matches are materialized as rows.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.llm.arrays import sizes_to_offsets
from hazardline.llm.components import connected_components
from hazardline.llm.corpus import (
    deduplicate_by_id,
    staged,
    staged_job,
    select_texts_by_id,
)
from hazardline.llm.shingles import describe_sets
from hazardline.operators.joins import SaltedJoin, join_many_to_one

# Per-shingle cost of verifying a candidate, relative to a cost of 1 for one prefix shingle match.
VERIFICATION_COST = 0.05

# Posting lists are hashed into slices so that a set has at most roughly this many matches per slice.
MATCHES_AT_ONCE = 250_000

_PROFILE_SCHEMA = "doc_id long, size long, digest binary, matches long, shared array<long>, prefix_frequencies array<long>"
_JOIN_SIDE_COLUMNS = ("doc_id", "size", "matches", "position")


@dataclass(frozen=True)
class AdaptivePrefixes:
    """Sorts each shingle set and selects its prefix locally, in the task that holds the document."""

    percent: int
    max_matches: int

    def profiles(
        self,
        doc_ids: np.ndarray,
        shingles: np.ndarray,
        bounds: np.ndarray,
        frequencies: np.ndarray,
    ) -> pa.Table:
        """Return each set's size, plus its shared shingles (rarest first) if there are enough to meet the threshold."""
        sizes = np.diff(bounds)
        n_shared = np.diff(sizes_to_offsets(frequencies > 1)[bounds])
        digests, matches, shared, prefixes = ([None] * len(doc_ids) for _ in range(4))
        for row in np.flatnonzero(
            n_shared >= np.maximum(self._least_overlap(sizes), 1)
        ):
            doc_shingles = shingles[bounds[row] : bounds[row + 1]]
            counts = frequencies[bounds[row] : bounds[row + 1]]
            order = np.argsort(counts, kind="stable")[-n_shared[row] :]
            matches[row], prefix_length = self.choose_matches(
                len(doc_shingles), counts[order]
            )
            digests[row] = hashlib.blake2b(doc_shingles, digest_size=16).digest()
            shared[row], prefixes[row] = (
                doc_shingles[order].view(np.int64),
                counts[order[:prefix_length]],
            )
        return pa.table(
            {
                "doc_id": doc_ids,
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "matches": pa.array(matches, pa.int64()),
                "shared": pa.array(shared, pa.list_(pa.int64())),
                "prefix_frequencies": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )

    def choose_matches(self, size: int, frequencies: np.ndarray) -> tuple[int, int]:
        """Return the match count with the lowest estimated cost and the number of shared shingles in its prefix.

        ``frequencies`` holds the frequencies of the set's shared shingles in ascending order.
        """
        min_overlap = self._least_overlap(size)
        matches = np.arange(1, min(self.max_matches, min_overlap) + 1)
        prefix_lengths = len(frequencies) - min_overlap + matches
        lookups = np.cumsum(frequencies - 1)[prefix_lengths - 1]
        # Each candidate takes one lookup per match, and requiring more matches never adds candidates.
        candidates = np.minimum.accumulate(lookups / matches)
        best = np.argmin(lookups + candidates * size * VERIFICATION_COST)
        return int(matches[best]), int(prefix_lengths[best])

    def _least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        return -(-self.percent * size // 100)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    A text that is null or has no words has an empty set and matches nothing. Shingles are compared by 64-bit hash.
    ``max_matches`` limits how far a prefix is extended, which affects performance but never the result.
    """

    percent: int = 75
    words: int = 5
    max_matches: int = 8

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.words > 0 and self.max_matches > 0):
            raise ValueError(
                "The similarity must be from 1 to 100 percent, and words and matches must be positive"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its connected component's smallest id."""

        def compute_components() -> DataFrame:
            members, sets = self._distinct_sets(docs)
            roots = connected_components(
                staged(
                    self._verified(_match_to_central_sets(sets), sets).drop(
                        "similarity"
                    )
                )
            )
            cross_component_edges = staged(
                self._verified(self._matches_across(sets, roots), sets).drop(
                    "similarity"
                )
            )
            if not cross_component_edges.isEmpty():
                roots = connected_components(roots.union(cross_component_edges))
            members_with_root = join_many_to_one(
                members, roots.withColumnRenamed("node", "set_id"), ["set_id"]
            )
            return members_with_root.selectExpr(
                "doc_id", "n_shingles", "coalesce(root, set_id) AS component_id"
            )

        return staged_job(docs.sparkSession, compute_components)

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similarity edges between distinct sets, and the document-to-set mapping.

        A set is identified by its smallest document id. The first DataFrame has ``set_id``, a larger ``other_set_id``
        and their ``similarity``, so it grows quadratically with the size of a near-duplicate cluster. The second has
        each ``doc_id`` with its ``n_shingles`` and ``set_id``.
        """
        members, sets = self._distinct_sets(docs)
        empty_roots = docs.sparkSession.range(0).selectExpr("id AS node", "id AS root")
        edges = self._verified(self._matches_across(sets, empty_roots), sets)
        id_exprs = (
            "least(doc_id, other_doc_id) AS set_id",
            "greatest(doc_id, other_doc_id) AS other_set_id",
        )
        return edges.selectExpr(*id_exprs, "similarity"), members

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, preserving the columns of ``docs``."""
        docs = deduplicate_by_id(docs)
        duplicates = (
            self.components(docs).filter("doc_id != component_id").select("doc_id")
        )
        return docs.join(
            duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
        )

    def _overlap(self, size: str, other_size: str) -> str:
        """Build a SQL expression for the minimum overlap that sets of these sizes need to meet the threshold."""
        return f"(({self.percent} * ({size} + {other_size}) + {99 + self.percent}) div {100 + self.percent})"

    def _distinct_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's ``set_id``, and one profile per distinct set that could match another."""
        prefixes = AdaptivePrefixes(self.percent, self.max_matches)
        profiles = staged(
            describe_sets(
                select_texts_by_id(docs), self.words, prefixes.profiles, _PROFILE_SCHEMA
            )
        )
        matchable = profiles.filter("digest IS NOT NULL")
        set_ids = staged(
            matchable.groupBy("digest").agg(
                F.expr("min(doc_id) AS set_id"), F.expr("count(*) AS copies")
            )
        )
        docs_with_set_id = join_many_to_one(
            matchable.select("doc_id", "size", "digest"), set_ids, ["digest"], "inner"
        )
        singletons = profiles.filter("digest IS NULL").selectExpr(
            "doc_id", "size", "doc_id AS set_id"
        )
        members = docs_with_set_id.selectExpr(
            "doc_id", "size AS n_shingles", "set_id"
        ).union(singletons)
        sets = matchable.drop("digest").join(
            set_ids.selectExpr("set_id AS doc_id", "copies"), "doc_id"
        )
        # A set whose shortest prefix occurs only in its exact duplicates cannot match any other set.
        return staged(members), staged(
            sets.filter("element_at(prefix_frequencies, -int(matches)) > copies")
        )

    def _matches_across(self, sets: DataFrame, roots: DataFrame) -> DataFrame:
        """Return each prefix shingle with its ``partners``: the smaller sets in other components that contain it.

        The smaller set of a pair needs a shorter prefix. Members of a shingle's largest component probe a posting list
        that excludes that component, so pairs within it are never generated.
        """
        sets_with_component = sets.join(
            roots, F.expr("doc_id = node"), "left"
        ).selectExpr("*", "ifnull(root, doc_id) AS component")
        postings = _build_postings(sets_with_component, "component").selectExpr(
            "*",
            f"position < size - {self._overlap('size', 'size')} + matches AS is_listed",
        )
        cross_component_shingles = (
            postings.groupBy("shingle", "component")
            .agg(F.expr("count(*) AS holders"), F.expr("count_if(is_listed) AS listed"))
            .groupBy("shingle")
            .agg(
                F.expr("max(struct(holders, component)) AS largest"),
                F.expr("sum(holders) AS holders"),
                F.expr("sum(listed) AS listed"),
            )
            .filter("holders > largest.holders AND listed > 0")
        )
        postings = join_many_to_one(
            postings, cross_component_shingles, ["shingle"], "inner"
        )
        postings = staged(
            postings.selectExpr(
                "* EXCEPT (largest)", "component = largest.component AS in_largest"
            )
        )
        max_doc_matches = (
            postings.groupBy("doc_id")
            .agg(F.sum("listed").alias("n"))
            .agg(F.max("n"))
            .first()[0]
            or 0
        )
        posting_lists = (
            postings.filter("is_listed")
            .withColumn(
                "in_largest",
                F.explode(F.expr("if(in_largest, array(false), array(false, true))")),
            )
            .withColumn(
                "slice",
                F.pmod(
                    F.xxhash64("doc_id"), F.lit(max_doc_matches // MATCHES_AT_ONCE + 1)
                ),
            )
            .groupBy("shingle", "in_largest", "slice")
            .agg(
                F.collect_list(F.struct("component", *_JOIN_SIDE_COLUMNS)).alias(
                    "partners"
                ),
                F.min("size").alias("least_size"),
            )
        )
        is_partner = "p.component != component AND (p.size < size OR p.size = size AND p.doc_id < doc_id)"
        return (
            SaltedJoin.sample(["shingle", "in_largest"], postings)
            .join(postings, posting_lists, "inner")
            .filter(
                f"position < size - {self._overlap('size', 'least_size')} + matches"
            )
            .withColumn("partners", F.expr(f"filter(partners, p -> {is_partner})"))
        )

    def _candidates(self, matches: DataFrame) -> DataFrame:
        """Return the pairs with enough matches that pass the positional filter in both sets.

        Sorting makes each partner's matches adjacent so they can be counted.
        """
        min_overlap = self._overlap("size", "p.size")
        min_matches = "least(matches, p.matches)"
        position_filter = f"{min_overlap} <= least(size, p.size, least(size - position, p.size - p.position) + {min_matches} - 1)"
        valid_matches = f"transform(filter(partners, p -> {position_filter}), p -> named_struct('id', p.doc_id, 'needed', int({min_matches})))"
        qualifying_partners = (
            "filter(met, (one, place) -> get(met, place + one.needed - 1).id = one.id)"
        )
        return (
            matches.groupBy("doc_id", "slice")
            .agg(F.expr(f"sort_array(flatten(collect_list({valid_matches}))) AS met"))
            .selectExpr(
                "doc_id",
                f"explode(array_distinct({qualifying_partners}.id)) AS other_doc_id",
            )
        )

    def _verified(self, matches: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact overlap meets the threshold, with their ``similarity``."""
        candidates = staged(self._candidates(matches))
        set_cols = ("doc_id", "size", "shared")
        left_df = join_many_to_one(
            candidates, sets.select(*set_cols), ["doc_id"], "inner"
        )
        right_df = sets.selectExpr(*(f"{name} AS other_{name}" for name in set_cols))
        pairs = SaltedJoin.sample(["other_doc_id"], candidates).join(
            left_df, right_df, "inner"
        )
        return (
            pairs.selectExpr(
                "*", "bigint(size(array_intersect(shared, other_shared))) AS common"
            )
            .filter(f"common >= {self._overlap('size', 'other_size')}")
            .selectExpr(
                "doc_id",
                "other_doc_id",
                "common / (size + other_size - common) AS similarity",
            )
        )


def _build_postings(sets: DataFrame, *carried: str) -> DataFrame:
    """Return one row per prefix shingle shared with another set, with its zero-based ``position`` in the full set."""
    prefix = (
        "arrays_zip(slice(shared, 1, size(prefix_frequencies)), prefix_frequencies)"
    )
    return (
        sets.selectExpr("*", "size - size(shared) AS n_unique")
        .selectExpr(
            "*",
            f"posexplode(cast({prefix} AS array<struct<shingle long, frequency long>>)) AS (place, entry)",
        )
        .filter("entry.frequency > copies")
        .selectExpr(
            "entry.shingle",
            "doc_id",
            "size",
            "matches",
            "n_unique + place AS position",
            *carried,
        )
    )


def _match_to_central_sets(sets: DataFrame) -> DataFrame:
    """Match each prefix shingle to its most central set.

    This is the set where the shingle has the lowest relative position, i.e. with the smallest share of rarer shingles.
    """
    postings = _build_postings(sets)
    earliest_posting = F.min(
        F.struct(F.expr("position / size AS depth"), *_JOIN_SIDE_COLUMNS)
    )
    central_sets = postings.groupBy("shingle").agg(earliest_posting.alias("centre"))
    matches = join_many_to_one(postings, central_sets, ["shingle"], "inner").filter(
        "doc_id != centre.doc_id"
    )
    return matches.selectExpr("*", "array(centre) AS partners", "0L AS slice")
