"""Corpus operators with their default settings. Each query takes a SparkSession and a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) for a subset of the
documents, and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardline.llm import quality
from hazardline.llm.corpus import WORD_PATTERN
from hazardline.llm.domains import DomainClassifier
from hazardline.llm.languages import LanguageFilters
from hazardline.llm.mixing import Mixture, fit_mixture, temperature_weights
from hazardline.llm.neighbours import NeighbourIndex
from hazardline.llm.packing import pack_documents
from hazardline.llm.repeats import strip_repeated_bytes
from hazardline.llm.sharding import assign_shards
from hazardline.llm.similarity import JaccardJoin
from hazardline.llm.token_counts import count_tokens
from hazardline.llm.token_files import read_token_files, write_token_files
from hazardline.llm.tokenization import Encoder
from hazardline.session import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
LOW_QUALITY = "low_quality"

# DuckDB reference implementations of two of the queries, used by the tests to verify the Spark results.
QUALITY_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(list_transform(range(1, len(words) - 3), lambda i: {{start: i, run: words[i:i + 4]}}),
                          max_depth := 2)
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT start + place) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(5) AS places(place)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, line, length(line) AS size, CASE
        WHEN len(regexp_extract_all(line, '{quality.MENU_SEPARATOR_PATTERN}')) >= greatest(2, size / 30)
          OR size <= 160 AND regexp_matches(lower(line), '{quality.NAVIGATION_PATTERN}') THEN 'navigation'
        WHEN size <= 160 AND regexp_matches(lower(line), '{quality.BOILERPLATE_PATTERN}') THEN 'boilerplate'
        WHEN NOT regexp_matches(line, '{quality.SENTENCE_MARK_PATTERN}')
          OR size - length(regexp_replace(line, '{quality.NOISE_PATTERN}', '', 'g')) > greatest(3, size * 0.1::DOUBLE)
        THEN 'punctuation' END AS fault
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '{WORD_PATTERN}')
), line_totals AS (
    SELECT doc_id, count(line) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (fault = 'navigation') AS n_navigation_lines,
           count(*) FILTER (fault = 'boilerplate') AS n_boilerplate_lines,
           count(*) FILTER (fault = 'punctuation') AS n_punctuation_lines,
           coalesce(sum(size) FILTER (fault IS NOT NULL), 0) AS lost
    FROM texts LEFT JOIN lines USING (doc_id) GROUP BY doc_id
), measures AS (
    SELECT *, len(words) AS n_words, coalesce(n_repeat_words, 0) AS repeated,
           n_words < 10 OR 100 * repeated > 20 * n_words AS base_failed, lost / greatest(length(body), 1) AS lost_share
    FROM texts JOIN line_totals USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '{quality.SYMBOL_PATTERN}')) AS n_symbols, n_dup_lines, repeated AS n_repeat_words,
       base_failed, NOT base_failed AND lost_share <= 0.3 AS kept,
       n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_share
FROM measures
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM (FROM shingles JOIN sizes USING (doc_id)) a JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each vector whose id is divisible by 100, excluding itself."""
    vectors = read_table(spark, folder, "embeddings")
    return NeighbourIndex.build(vectors, k=10).search(
        vectors.filter("vec_id % 100 = 0")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality measures, failing line counts per rule, and ``kept`` flag."""
    assessed = quality.assess_quality(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return assessed.select("doc_id", *quality.MEASURES, *quality.LINE_MEASURES)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shuffled shards.

    Shards are balanced by row count, so adding a shard would require a full reshard.
    """
    digests = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "octet_length(ifnull(text, '')) + 1L AS size",
        "crc32(ifnull(text, '')) AS text_crc32",
    )
    return assign_shards(digests, shards=16).selectExpr(
        *digests.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the pieces, with checksums instead of token ids."""
    return build_packed_pieces(read_table(spark, folder, "documents")).drop("ids")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The 25% split marked ``held_out`` is excluded from training."""
    docs = read_table(spark, folder, "documents")
    docs = docs.selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 4 <=> 2 AS held_out"
    )
    filters = LanguageFilters.fit(docs.filter("NOT held_out"))
    return filters.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling rate and copy count in a corpus-sized mixture, capped at four copies."""
    docs = read_table(spark, folder, "documents")
    rates = build_balanced_mixture(
        docs, read_table(spark, folder, "labels"), budget=1.0, max_rate=4.0
    ).rates
    argmax = "array_max(transform(map_entries(posteriors), entry -> struct(entry.value, entry.key)))"
    return rates.selectExpr(
        "doc_id",
        "source",
        "n_tokens",
        f"{argmax}.key AS domain",
        f"{argmax}.value AS posterior",
        "rate",
        "copies",
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_path,
        Encoder.named(TOKENIZER),
        end_id=0,
    )
    return read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Strip duplicate substrings of 200+ bytes, and return per-document removal counts and a hash of the result."""
    return strip_repeated_bytes(
        read_table(spark, folder, "documents"), window=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 1,024-token context window."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), Encoder.named(TOKENIZER)
    )
    return counts.selectExpr("*", "n_tokens > 1024 AS over_limit")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near duplicates into connected components, using Jaccard similarity >= 0.75 on five-word shingles."""
    return JaccardJoin(percent=75, words=5).components(
        read_table(spark, folder, "documents")
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_balanced_mixture(
    docs: DataFrame, labels: DataFrame, budget: float | None, max_rate: float
) -> Mixture:
    """Build a mixture that upsamples underrepresented languages and sources and downweights low-quality text.

    There is one domain per language among the documents labelled high quality, plus one for those labelled low quality.
    """
    examples = (
        labels.select("doc_id", "quality")
        .distinct()
        .join(docs.select("doc_id", "lang"), "doc_id")
    )
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    classifier = DomainClassifier.fit(docs, examples.withColumn("domain", domain))
    return fit_mixture(
        docs,
        classifier,
        temperature_weights(0.7, {LOW_QUALITY: 0.2}),
        temperature_weights(0.7),
        budget,
        max_rate,
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences (EOS id 1) and return each piece's position, checksum and ``ids``."""
    return pack_documents(docs, Encoder.named(TOKENIZER), end_id=1).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )
