"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of all byte n-grams in its training data. The filters share their hash functions
and are bit-sliced: each cell holds one bit per language, so ANDing an n-gram's cells gives a bitmask of the
languages that contain it. Summing each language's bits over a text gives its hit count. Denser filters produce
more false positives, so the expected number is subtracted before the top-scoring language is selected.

In a large corpus, quotations and label noise put nearly every n-gram in every language. A second set of filters
therefore holds only the n-grams that are typical of each language, giving them double weight.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardline.llm.arrays import (
    Values,
    sliding_uint64,
    flatten_bytes,
    low_bytes_mask,
    splitmix64_finalize,
    chunk_by_text_size,
)
from hazardline.llm.corpus import staged
from hazardline.operators.lookups import broadcast_if_small
from hazardline.session import scratch_scope

UNDETERMINED = "und"

# N-gram lengths in bytes, and the number of hash functions per Bloom filter.
NGRAM_ORDERS = (2, 3, 5)
NUM_HASHES = 3

# Minimum filter size (log2 of the cell count), and minimum cells per n-gram for the language with the most n-grams.
MIN_FILTER_BITS = 20
CELLS_PER_NGRAM = 16

# An n-gram is typical of a language if its frequency there is at least this fraction of its maximum across languages.
MIN_RELATIVE_RATE = 0.25

_FILTER_SCHEMA = "lang string, bits binary, typical_bits binary"
_SEGMENT_BITS = 14
_COUNTING_BYTES = 2 << 20
_SCORING_BYTES = 64 << 10
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_BITS_OF_MASK = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Sorted languages, their Bloom filters (eight per row of ``slices``), and each filter's false positive rate.

    The ``typical_*`` fields hold the same data for the filters of typical n-grams.
    """

    languages: list[str]
    slices: np.ndarray
    false_positives: np.ndarray
    typical_slices: np.ndarray
    typical_false_positives: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, filter_bits: int | None = None) -> "LanguageFilters":
        """Train on the full ``text`` of every row with a non-null ``lang``.

        Each filter has ``2 ** filter_bits`` bits. By default, the size is derived from the distinct n-gram count.
        """
        with scratch_scope(docs.sparkSession):
            counts = _aggregate_ngram_counts(docs)
            if filter_bits is None:
                max_ngrams = (
                    counts.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
                )
                filter_bits = max(
                    MIN_FILTER_BITS, (CELLS_PER_NGRAM * max_ngrams).bit_length()
                )
            return cls._from_filters(
                _build_bloom_filters(_mark_typical(counts), filter_bits)
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageFilters":
        filters_df = spark.read.schema(_FILTER_SCHEMA).parquet(path)
        return cls._from_filters(
            filters_df.selectExpr(
                "lang", "bits", "ifnull(typical_bits, bits)"
            ).collect()
        )

    @classmethod
    def _from_filters(
        cls, filters: list[tuple[str, bytes, bytes]]
    ) -> "LanguageFilters":
        if not filters:
            return cls([], *[np.zeros((0, 8), np.uint8), np.zeros(0)] * 2)
        languages, seen, typical = zip(*sorted(filters))
        return cls(
            list(languages), *_bit_slice_filters(seen), *_bit_slice_filters(typical)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        packed = (
            np.packbits(np.unpackbits(slices, axis=0), axis=1)
            for slices in (self.slices, self.typical_slices)
        )
        filters = [
            (name, seen.tobytes(), typical.tobytes())
            for name, seen, typical in zip(self.languages, *packed)
        ]
        spark.createDataFrame(filters, _FILTER_SCHEMA).write.parquet(path)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the predicted language's fraction of all corrected hits, to every row.

        Text that is null or has no letters gets ``und`` with a score of 0, as does all text if the model has no
        languages. Ties are broken alphabetically.
        """
        languages = self.languages
        filter_sets = (self.slices, self.false_positives), (
            self.typical_slices,
            self.typical_false_positives,
        )
        broadcast_filters = docs.sparkSession.sparkContext.broadcast(filter_sets)

        @F.arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            hits = sum(
                estimate_true_hits(texts.fill_null(""), *filter_set)
                for filter_set in broadcast_filters.value
            )
            predictions = pa.array(languages).take(hits.argmax(axis=1))
            scores = hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-9)
            return pa.StructArray.from_arrays(
                [predictions, pa.array(scores)], ["lang", "score"]
            )

        pred = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        if languages:
            pred = F.when(
                F.col("text").rlike(r"\p{L}"),
                predict_language(F.make_valid_utf8("text")),
            ).otherwise(pred)
        return docs.withColumns({"lang_pred": pred.lang, "score": pred.score})


def estimate_true_hits(
    texts: Values, slices: np.ndarray, false_positive_rates: np.ndarray
) -> np.ndarray:
    """Estimate the number of matching n-grams for each text and language, corrected for false positives."""
    hits = np.zeros((len(texts), 8 * len(slices)))
    totals = np.zeros((len(texts), 1))
    for chunk in chunk_by_text_size(texts, _SCORING_BYTES):
        ngrams_by_order, counts = _extract_ngrams(texts[chunk])
        totals[chunk, 0] = len(NGRAM_ORDERS) * counts
        histogram_offsets = np.repeat(256 * np.arange(len(counts)), counts)
        for ngrams in ngrams_by_order:
            cells = _hash_to_cells(ngrams, slices.shape[1])
            for i, bit_slice in enumerate(slices):
                masks = np.bitwise_and.reduce([bit_slice.take(cell) for cell in cells])
                histograms = np.bincount(
                    histogram_offsets + masks, minlength=256 * len(counts)
                )
                hits[chunk, 8 * i : 8 * i + 8] += (
                    histograms.reshape(-1, 256) @ _BITS_OF_MASK
                )
    excess_hits = hits[:, : len(false_positive_rates)] - totals * false_positive_rates
    return np.maximum(excess_hits, 0) / np.maximum(1 - false_positive_rates, 1e-9)


def _aggregate_ngram_counts(docs: DataFrame) -> DataFrame:
    """Return the occurrence count ``n`` for each ``lang`` and ``gram``."""
    examples = (
        docs.select("lang", "text")
        .dropna()
        .withColumn("text", F.make_valid_utf8("text"))
    )
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, gram long, n long"
    )
    return staged(partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _mark_typical(counts: DataFrame) -> DataFrame:
    return (
        counts.join(
            broadcast_if_small(counts.groupBy("lang").agg(F.sum("n").alias("total"))),
            "lang",
        )
        .selectExpr("lang", "gram", "n / total AS rate")
        .withColumn("best_rate", F.max("rate").over(Window.partitionBy("gram")))
        .select(
            "lang",
            "gram",
            (F.col("rate") >= MIN_RELATIVE_RATE * F.col("best_rate")).alias("typical"),
        )
    )


def _build_bloom_filters(
    ngrams: DataFrame, filter_bits: int
) -> list[tuple[str, bytes, bytes]]:
    """Build both Bloom filters for each language, in segments so that no task needs all of a language's n-grams."""
    filter_size = 1 << filter_bits
    segment_size = 1 << min(filter_bits, _SEGMENT_BITS)

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cells in _hash_to_cells(
                batch["gram"].to_numpy().astype(np.uint64), filter_size
            ):
                columns = [
                    batch["lang"],
                    batch["typical"],
                    *map(pa.array, np.divmod(cells, segment_size)),
                ]
                yield pa.record_batch(
                    columns, names=["lang", "typical", "segment", "cell"]
                )

    def build_segment(rows: pa.Table) -> pa.Table:
        cells = rows["cell"].to_numpy()
        bits = np.zeros((2, segment_size), bool)
        bits[0, cells] = bits[1, cells[rows["typical"].to_numpy()]] = True
        return pa.table(
            {
                "lang": rows["lang"][:1],
                "segment": rows["segment"][:1],
                "bits": [bytes(np.packbits(bits))],
            }
        )

    cells_df = ngrams.mapInArrow(
        hash_ngrams, "lang string, typical boolean, segment long, cell long"
    )
    segments = cells_df.groupBy("lang", "segment").applyInArrow(
        build_segment, "lang string, segment long, bits binary"
    )
    filters = defaultdict(
        lambda: np.zeros((2, filter_size // segment_size, segment_size // 8), np.uint8)
    )
    for language, segment, bits in segments.collect():
        filters[language][:, segment] = np.frombuffer(bits, np.uint8).reshape(2, -1)
    return [
        (language, seen.tobytes(), typical.tobytes())
        for language, (seen, typical) in filters.items()
    ]


def _bit_slice_filters(
    packed_filters: tuple[bytes, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the filters in bit-sliced layout, along with their false positive rates."""
    bits = np.unpackbits(
        np.array([np.frombuffer(bitmap, np.uint8) for bitmap in packed_filters]), axis=1
    )
    return np.packbits(bits, axis=0), bits.mean(axis=1) ** NUM_HASHES


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_by_text_size(texts, _COUNTING_BYTES):
                for ngrams in _extract_ngrams(texts[chunk])[0]:
                    distinct, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "gram": distinct,
                            "n": counts,
                        }
                    )


def _extract_ngrams(texts: Values) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Normalize to lowercase letters and spaces, and return each order's n-grams and each text's per-order count."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts), " " * max(NGRAM_ORDERS), ""
        )
    )
    data = _LETTERS_ONLY.take(data)
    # Requiring a letter as the second byte skips runs of spaces, so no n-gram spans two texts.
    starts = np.flatnonzero(data[1:] != _SPACE)
    windows = sliding_uint64(data)[starts]
    return (windows & low_bytes_mask(order) for order in NGRAM_ORDERS), np.diff(
        np.searchsorted(starts, offsets)
    )


def _hash_to_cells(ngrams: np.ndarray, filter_size: int) -> list[np.ndarray]:
    """Map n-grams to filter cell indices using double hashing. ``filter_size`` must be a power of two."""
    base_hash = splitmix64_finalize(ngrams).view(np.int64)
    step = base_hash >> 32 | 1
    return [(base_hash + i * step) & (filter_size - 1) for i in range(NUM_HASHES)]
