"""Exact substring deduplication using a sparse suffix array built by prefix doubling.

A byte is repeated if it falls in a 200-byte window that also occurs at another position. Ranking every byte would
shuffle dozens of times the corpus size, so only suffixes sampled by ``suffix_samples`` are ranked. No repeat is missed:

1. Sort and rank the samples by seed. Samples with the same context (all the windows that contain their seed) are
   duplicates that already meet the length threshold. Only the first is kept for matching against other samples, so
   the first occurrence of any window retains all its samples.
2. In each round, pair a sample's rank with the rank of a later sample, at an increasing offset. Sorting and re-ranking
   the pairs doubles the number of seeds that a rank covers. Samples with a unique rank are discarded.
3. Once the ranks cover their cores, combine them with the flanking bytes. This extends the prefix of every position,
   sampled or not, to exactly the window length. Any that are still tied are repeats.

Sorts are range-partitioned with the position as the last key, so a passage shared by a third of the corpus is spread
over many tasks. Based on Manber and Myers (1993), with discarding from Dementiev et al. (2008), applied to the use
case in Lee et al. (2022).
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mark_run_starts,
    chunk_by_text_size,
)
from hazardline.llm.corpus import (
    assign_hash_blocks,
    deduplicate_by_id,
    replace_text,
    staged,
    staged_job,
    select_texts_by_id,
    with_block,
)
from hazardline.llm.suffix_samples import SuffixSampler
from hazardline.operators.lookups import broadcast_if_small

WINDOW_BYTES = 200

_BLOCK_BYTES = 2 << 20
_PORTION_BYTES = 512 << 10
# Number of low bits reserved for ranks within one sorted partition.
_RANK_BITS = 36

_FLANK_SCHEMA = "batch long, rank long, doc_id long, offset int, nearest int, farthest int, flanks binary"
_MATCH_SCHEMA = "doc_id long, start long, stop long, distance long, key binary"


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, seed: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``stop`` for each maximal span of UTF-8 bytes covered by repeated windows.

    Every occurrence is reported, including the first, overlapping ones and those within a single document. Windows
    never cross documents, so null, empty and short texts have no spans. ``seed`` is the initial prefix length for
    doubling and defaults to a quarter of the window. Seeds and contexts are identified by 64-bit hashes, so a collision
    can only affect windows that share a seed or match in all their other bytes.
    """
    sampler = SuffixSampler(window, seed or max(window // 4, 1))
    texts = select_texts_by_id(docs)

    def compute_spans() -> DataFrame:
        seeds = staged(_rank_seeds(texts, sampler))
        duplicate_spans = seeds.filter("rank IS NULL").selectExpr(
            "doc_id",
            f"greatest(offset - {window - sampler.seed}L, 0) AS start",
            "bigint(offset) + reach AS stop",
        )
        flanks = _with_flanks(
            texts, _run_prefix_doubling(seeds.drop("reach"), sampler.rounds), sampler
        )
        windows = flanks.groupBy("batch").applyInArrow(
            lambda rows: _find_duplicate_windows(sampler, rows), _MATCH_SCHEMA
        )
        return _merge_spans(
            duplicate_spans.union(_match_across_batches(staged(windows))), window
        )

    return staged_job(docs.sparkSession, compute_spans)


def strip_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, repeated ``spans`` and remaining bytes (``kept``)."""
    texts = select_texts_by_id(docs)
    remaining_bytes = _bytes_outside_spans(F.col("text"), whole_characters=False)
    return _with_spans(texts, find_repeated_spans(texts, window)).select(
        "doc_id",
        F.expr("bigint(octet_length(text)) AS n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove repeated spans from each document, preserving the columns of ``docs``.

    A character split by a span boundary is removed entirely. Documents left blank by the removal are dropped.
    Documents without repeats keep their text, even if it is null or empty.
    """
    docs = deduplicate_by_id(docs)
    joined_df = _with_spans(
        docs.select("doc_id", F.struct("*").alias("row")),
        find_repeated_spans(docs, window),
    )
    return (
        joined_df.withColumn(
            "remainder",
            _bytes_outside_spans(F.col("row.text"), whole_characters=True).cast(
                "string"
            ),
        )
        .filter((F.size("spans") == 0) | F.col("remainder").rlike(r"\S"))
        .select(*replace_text(docs, F.col("remainder")))
    )


def _rank_seeds(texts: DataFrame, sampler: SuffixSampler) -> DataFrame:
    step_fields = "".join(
        f", step_{round_no} int" for round_no in range(1, sampler.rounds + 1)
    )
    schema = f"seed long, context long, doc_id long, offset int, reach int{step_fields}"
    return _sort_and_rank(
        texts.mapInArrow(partial(_sample_seeds, sampler), schema), ["seed"], ["context"]
    )


def _run_prefix_doubling(seeds: DataFrame, rounds: int) -> DataFrame:
    """Return the samples still tied after ``rounds`` doubling rounds. Each round frees the previous round's data."""

    def pair_and_rank() -> DataFrame:
        tied = _run_prefix_doubling(seeds, rounds - 1).drop("batch")
        successors = tied.selectExpr("doc_id", "offset AS partner", "rank AS next_rank")
        pairs = tied.selectExpr("*", f"offset + step_{rounds} AS partner").join(
            successors, ["doc_id", "partner"]
        )
        return _sort_and_rank(
            pairs.drop("partner"), ["rank", "next_rank", f"step_{rounds}"]
        )

    return _merge_boundary_ranks(
        staged_job(seeds.sparkSession, pair_and_rank) if rounds else seeds
    )


def _sample_seeds(
    sampler: SuffixSampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_text_size(batch["text"], _PORTION_BYTES)
    ):
        data, bounds = flatten_bytes(docs["text"])
        samples = sampler.sample(data, bounds)
        contexts, reaches = sampler.contexts(data, bounds, samples)
        yield pa.record_batch(
            {
                "seed": sampler.seed_names(data, samples),
                "context": contexts,
                "doc_id": docs["doc_id"].take(samples.text),
                "offset": (samples.position - bounds[samples.text]).astype(np.int32),
                "reach": reaches.astype(np.int32),
                **{
                    f"step_{round_no}": step.astype(np.int32)
                    for round_no, step in enumerate(samples.steps.T, 1)
                },
            }
        )


def _sort_and_rank(
    df: DataFrame, keys: list[str], context: Sequence[str] = ()
) -> DataFrame:
    """Sort globally and replace the key columns with a ``rank``, dropping rows known to be unique.

    Each partition is ranked independently and emits two extra rows with its first and last keys in ``border``.
    ``batch`` identifies runs of consecutive rows that fit in memory. Rows that also match on ``context`` are emitted
    with a null rank, and only the first of them is also emitted with a rank.
    """
    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in df.drop(*keys, *context).dtypes
    )
    return (
        df.repartitionByRange(*keys, *context, "doc_id", "offset")
        .sortWithinPartitions(*keys)
        .mapInArrow(
            partial(_rank_partition, keys, context),
            f"{passthrough_schema}, rank long, batch long, border binary",
        )
    )


def _rank_partition(
    keys: list[str], context: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def with_ranks(
        rows: pa.RecordBatch,
        ranks: np.ndarray,
        batch_id: int,
        boundary_key: bytes | None = None,
    ) -> pa.RecordBatch:
        rows = rows.drop_columns([*keys, *context]).append_column(
            "rank", pa.array(ranks)
        )
        rows = rows.append_column("batch", pa.repeat(batch_id, len(rows)))
        return rows.append_column(
            "border", pa.repeat(pa.scalar(boundary_key, pa.binary()), len(rows))
        )

    rank = TaskContext.get().partitionId() << _RANK_BITS
    last_key = last_boundary_row = None
    for batch_id, batch in enumerate(batches, rank):
        if context:
            batch = batch.sort_by(
                [(name, "ascending") for name in (*keys, *context, "doc_id", "offset")]
            )
            is_first = mark_run_starts(
                *(batch[name].to_numpy() for name in (*keys, *context))
            )
            duplicates = batch.filter(~(is_first & np.append(is_first[1:], True)))
            yield with_ranks(
                duplicates, np.ma.masked_all(len(duplicates), np.int64), batch_id
            )
            batch = batch.filter(is_first)
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        is_new_key = mark_run_starts(*key_values.T)
        # The first and last rows may tie with rows in an adjacent batch or partition.
        may_be_tied = np.ones(len(batch), bool)
        may_be_tied[1:-1] = ~(is_new_key[1:-1] & is_new_key[2:])
        is_new_key[0] = key_values[0].tobytes() != last_key
        ranks = rank + np.cumsum(is_new_key)
        if last_key is None:
            yield with_ranks(batch[:1], ranks[:1], batch_id, key_values[0].tobytes())
        yield with_ranks(batch.filter(may_be_tied), ranks[may_be_tied], batch_id)
        rank = ranks[-1]
        last_key = key_values[-1].tobytes()
        last_boundary_row = with_ranks(batch[-1:], ranks[-1:], batch_id, last_key)
    if last_boundary_row is not None:
        yield last_boundary_row


def _merge_boundary_ranks(ranked_df: DataFrame) -> DataFrame:
    """Assign the lowest rank to each key that spans multiple partitions. Each partition has two boundary rows."""
    first_rank = F.min("rank").over(Window.partitionBy("border")).alias("first_rank")
    boundaries = (
        ranked_df.filter("border IS NOT NULL")
        .select("border", "rank", first_rank)
        .distinct()
    )
    return (
        ranked_df.filter("border IS NULL AND rank IS NOT NULL")
        .join(
            broadcast_if_small(boundaries.filter("first_rank < rank").drop("border")),
            "rank",
            "left",
        )
        .withColumn("rank", F.coalesce("first_rank", "rank"))
        .drop("border", "first_rank")
    )


def _with_flanks(
    texts: DataFrame, tied_samples: DataFrame, sampler: SuffixSampler
) -> DataFrame:
    """Cogroup tied samples with their documents by block and read the bytes on either side of each core."""

    def read_flanks(docs: pa.Table, tied_rows: pa.Table) -> pa.Table:
        docs = docs.filter(pc.is_in(docs["doc_id"], tied_rows["doc_id"]))
        data, bounds = flatten_bytes(docs["text"])
        positions = (
            bounds[pc.index_in(tied_rows["doc_id"], docs["doc_id"]).to_numpy()]
            + tied_rows["offset"].to_numpy()
        )
        samples = sampler.sample(data, bounds)
        samples = samples.take(np.searchsorted(samples.position, positions))
        flanks = sampler.flanks(data, samples)
        return pa.table(
            {
                **{
                    name: tied_rows[name]
                    for name in ("batch", "rank", "doc_id", "offset")
                },
                "nearest": samples.nearest.astype(np.int32),
                "farthest": samples.farthest.astype(np.int32),
                "flanks": to_binary_array(
                    flanks.ravel(), np.arange(len(flanks) + 1) * flanks.shape[1]
                ),
            }
        ).filter(samples.nearest <= samples.farthest)

    texts, n_blocks = assign_hash_blocks(texts, _BLOCK_BYTES)
    cogrouped = texts.groupBy("block").cogroup(
        with_block(tied_samples, n_blocks).groupBy("block")
    )
    return cogrouped.applyInArrow(read_flanks, _FLANK_SCHEMA)


def _find_duplicate_windows(sampler: SuffixSampler, samples: pa.Table) -> pa.Table:
    """Return the spans of windows that are duplicated within one batch.

    The batch's first and last ranks may continue in other batches, so their distinct windows are appended, each with
    its ``key``, for cross-batch matching.
    """
    ranks, doc_ids, offsets, nearest, farthest = (
        samples[name].to_numpy().astype(np.int64)
        for name in ("rank", "doc_id", "offset", "nearest", "farthest")
    )
    flanks = flatten_bytes(samples["flanks"])[0].reshape(len(samples), -1)
    is_boundary = (ranks == ranks.min()) | (ranks == ranks.max())
    first_tied, last_tied = np.full((2, len(samples)), -1)

    def build_matches(
        rows: np.ndarray,
        first_starts: np.ndarray,
        last_starts: np.ndarray,
        distance: int,
        keys: pa.Array,
    ) -> pa.Table:
        spans = {
            "doc_id": doc_ids[rows],
            "start": first_starts,
            "stop": last_starts + sampler.window,
        }
        return pa.table(
            {**spans, "distance": np.full(len(rows), distance), "key": keys}
        )

    boundary_candidates = []
    for distance in range(sampler.choices):
        rows = np.flatnonzero((nearest <= distance) & (distance <= farthest))
        windows = sampler.window_keys(
            ranks[rows], flanks[rows], distance
        ).dictionary_encode()
        window_ids = windows.indices.to_numpy()
        tied = rows[np.bincount(window_ids)[window_ids] > 1]
        first_tied[tied] = offsets[tied] - distance
        last_tied[tied] = np.maximum(last_tied[tied], first_tied[tied])
        boundary_ids, first_indices = np.unique(
            window_ids[is_boundary[rows]], return_index=True
        )
        boundary_rows = rows[is_boundary[rows]][first_indices]
        starts = offsets[boundary_rows] - distance
        boundary_candidates.append(
            build_matches(
                boundary_rows,
                starts,
                starts,
                distance,
                windows.dictionary.take(boundary_ids),
            )
        )
    tied = np.flatnonzero(first_tied >= 0)
    confirmed_matches = build_matches(
        tied, first_tied[tied], last_tied[tied], 0, pa.nulls(len(tied), pa.binary())
    )
    return pa.concat_tables([confirmed_matches, *boundary_candidates]).combine_chunks()


def _match_across_batches(matches: DataFrame) -> DataFrame:
    """Union the spans confirmed within a batch with windows found in multiple batches. A key has one row per batch."""
    batch_count = F.count("*").over(Window.partitionBy("key", "distance"))
    cross_batch_df = (
        matches.filter("key IS NOT NULL")
        .withColumn("batches", batch_count)
        .filter("batches > 1")
        .drop("batches")
    )
    return (
        matches.filter("key IS NULL")
        .union(cross_batch_df)
        .select("doc_id", "start", "stop")
    )


def _merge_spans(spans: DataFrame, window: int) -> DataFrame:
    """Merge overlapping or adjacent spans.

    Spans that start in the same window-sized bucket always overlap, so they are pre-aggregated without sorting.
    """
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(
        F.col("start") > F.max("stop").over(preceding_rows), F.lit(True)
    )
    return (
        spans.repartition("doc_id")
        .groupBy("doc_id", F.expr(f"start div {window}"))
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .select(
            "doc_id",
            "start",
            "stop",
            F.when(is_new_span, F.col("start")).alias("opening"),
        )
        .withColumn(
            "opening", F.coalesce("opening", F.max("opening").over(preceding_rows))
        )
        .groupBy("doc_id", F.col("opening").alias("start"))
        .agg(F.max("stop").alias("stop"))
    )


def _with_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(start, stop))) AS spans")
    )
    return df.join(spans_by_doc, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _bytes_outside_spans(text: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` that are not covered by the row's ``spans``."""

    def remove_spans(data: bytes, spans: list[dict]) -> bytes:
        bounds = [0, *(offset for span in spans for offset in span.values()), len(data)]
        segments = (data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
        return b"".join(
            segment.decode(errors="ignore").encode() if whole_characters else segment
            for segment in segments
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = (
            (data.as_py(), doc_spans.as_py()) for data, doc_spans in zip(texts, spans)
        )
        return pa.array(
            (
                remove_spans(data, doc_spans) if doc_spans else data
                for data, doc_spans in pairs
            ),
            pa.binary(),
        )

    # Mark the UDF nondeterministic, or the optimizer would inline it into a filter on its result and evaluate it twice.
    return remove_spans_udf.asNondeterministic()(text.cast("binary"), "spans")
