"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text.

All rules are row-wise Spark expressions, so the operator is a single scan with no shuffle or Python UDF. Every row
is evaluated, including duplicates and rows with a null id. Null and empty texts have no words and are rejected.
The line rules follow those of C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardline.llm.corpus import WORD_PATTERN, replace_text

# Regular expressions for the rules. Phrases are matched against lowercased text.
SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_MARK_PATTERN = r"[.!?…。！？؟।]|:\s*$"
NOISE_PATTERN = r"[#*$%&<>=_~^]|[!?]{2,}"
MENU_SEPARATOR_PATTERN = r"[|»›•·]"
NAVIGATION_PATTERN = (
    r"^\W*(home|menu|search|log ?in|sign (in|up)|skip to (main )?content|back to top|read more|click here"
    r"|(next|previous)( page| post| article)?|page \d+ of \d+|share (this|on \w+))\W*$"
)
BOILERPLATE_PATTERN = (
    r"all rights reserved|©|copyright \d{4}|(licensed|released) under|privacy policy|cookie policy|uses? cookies"
    r"|terms of (use|service)|enable javascript|subscribe to our|lorem ipsum"
)

# Words count as repeated when they belong to an n-gram of this size that occurs more than once in the document.
REPEAT_WINDOW = 5

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
)
LINE_MEASURES = (
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_punctuation_lines",
    "lost_share",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.3
    max_noise_share: float = 0.1
    # Phrase rules apply only to lines up to this length. In longer lines, a match is treated as normal prose.
    short_line_chars: int = 160
    menu_entry_chars: int = 30

    def line_fault(self, line: Column) -> Column:
        """Return the first failed rule (navigation, boilerplate or punctuation), or null for a valid or blank line."""
        length = F.length(line)
        is_short = length <= self.short_line_chars
        is_menu = F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)) >= F.greatest(
            F.lit(2), length / self.menu_entry_chars
        )
        noise_chars = length - F.length(F.regexp_replace(line, NOISE_PATTERN, ""))
        is_noisy = noise_chars > F.greatest(F.lit(3), length * self.max_noise_share)
        return (
            F.when(~line.rlike(WORD_PATTERN), None)
            .when(
                is_menu | is_short & F.lower(line).rlike(NAVIGATION_PATTERN),
                "navigation",
            )
            .when(is_short & F.lower(line).rlike(BOILERPLATE_PATTERN), "boilerplate")
            .when(~line.rlike(SENTENCE_MARK_PATTERN) | is_noisy, "punctuation")
        )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the quality measures, the ``kept`` flag, and ``clean_text`` (the text with failing lines removed).

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the original text,
    and ``base_failed`` flags text that is too short or too repetitive. ``lost_share`` is the fraction of characters
    in failing lines. A document is kept unless ``base_failed`` is true or ``lost_share`` exceeds its threshold.
    """
    added_cols = (*MEASURES, *LINE_MEASURES, "clean_text")
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return _with_quality_measures(docs, rules).select(*passthrough_cols, *added_cols)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the rules, with failing lines removed and the same columns as ``docs``."""
    return (
        _with_quality_measures(docs, rules)
        .filter("kept")
        .select(*replace_text(docs, F.col("clean_text")))
    )


def _with_quality_measures(docs: DataFrame, rules: QualityRules) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    df = docs.select(
        F.struct("*").alias("row"), F.coalesce(text, F.lit("")).alias("text")
    )
    df = _with_columns_no_inline(
        df,
        words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lines=F.transform(
            F.split(text, "\n"),
            lambda line: F.struct(
                line.alias("text"), rules.line_fault(line).alias("fault")
            ),
        ),
    )
    non_blank_lines = F.filter(lines.text, lambda line: line.rlike(WORD_PATTERN))
    failing_text = F.array_join(
        F.filter(lines, lambda line: line.fault.isNotNull()).text, ""
    )
    df = _with_columns_no_inline(
        _with_repeated_windows(df),
        n_words=F.size(words).cast("long"),
        n_repeat_words=_count_covered_words(F.col("repeats")),
        lost_share=F.length(failing_text) / F.greatest(F.length(text), F.lit(1)),
    )

    def count_failing_lines(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.fault == rule))

    counts = {
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(non_blank_lines)
        - F.size(F.array_distinct(non_blank_lines)),
        **{
            f"n_{rule}_lines": count_failing_lines(rule)
            for rule in ("navigation", "boilerplate", "punctuation")
        },
    }
    base_failed = F.expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    return df.select(
        "*",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("lost_share") <= rules.max_lost_share)).alias("kept"),
        F.concat_ws("\n", F.filter(lines, lambda line: line.fault.isNull()).text).alias(
            "clean_text"
        ),
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start positions of word windows (n-grams) that occur more than once.

    Sorting by hash makes duplicates adjacent. A much cheaper ``array_distinct`` check skips the sort for documents
    whose windows are all unique.
    """
    words = F.col("words")
    hashes = F.col("contents")
    windows = F.col("windows")

    def hash_window(_: Column, start: Column) -> Column:
        return F.xxhash64(*(words[start + offset] for offset in range(REPEAT_WINDOW)))

    def to_window_struct(window_hash: Column, start: Column) -> Column:
        return F.struct(window_hash.alias("content"), start.alias("start"))

    def is_duplicate(window: Column, i: Column) -> Column:
        return window.content.isin(
            F.get(windows, i - 1).content, F.get(windows, i + 1).content
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    hashes_to_sort = F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), hashes
    ).otherwise(F.array())
    df = _with_columns_no_inline(df, contents=F.transform(start_words, hash_window))
    df = _with_columns_no_inline(
        df, windows=F.sort_array(F.transform(hashes_to_sort, to_window_struct))
    )
    return _with_columns_no_inline(
        df, repeats=F.sort_array(F.filter(windows, is_duplicate).start)
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps only once."""
    counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def _with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator to prevent expression inlining.

    Catalyst would inline plain projections into the filters and lambdas that reference them, recomputing an entire
    array for each of its elements.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
