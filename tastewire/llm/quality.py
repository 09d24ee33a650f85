"""Rule-based quality filtering: remove low-quality lines, then reject documents that lose too much text.

A word is a sequence of characters other than ASCII whitespace.
"""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewire.functions.once import with_columns_evaluated_once
from tastewire.llm.documents import with_document_key, restore_columns

LINE_REJECTION_REASONS = (
    "navigation",
    "symbols",
    "shouting",
    "boilerplate",
    "unpunctuated",
)

# Lowercase phrases that identify a short line as website boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "back to top",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>!{}~^=]"
_MENU_SEPARATOR = r"[|>»›•·] "
_SENTENCE_END = r"""[.!?…][\p{Pe}\p{Pf}\p{Pi}"']*(?:\s|$)|[。！？।؟]|[:;]\s*$"""
_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Fields before ``max_lost_share`` apply to lines; the rest apply to documents."""

    max_menu_entry_chars: int = 25
    max_noise_share: float = 0.15
    max_upper_case_share: float = 0.5
    max_boilerplate_chars: int = 120
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.4
    min_words: int = 20
    max_repeat_percent: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics, a pass/fail flag and ``clean_text`` (the valid lines) for each row of ``docs``.

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
      (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by an 8-gram that occurs
      more than once) are computed on the original text.
    * ``base_failed`` is true if the text has too few words or too many repeated words.
    * ``lost_share`` is the fraction of characters, excluding newlines, in rejected lines. ``n_<reason>_lines`` counts
      those lines by the first rule they fail. Blank lines are never rejected.
    * ``kept`` is true if the base rules pass and ``lost_share`` is within its threshold.

    Null and empty texts have no words, so they are rejected. Each row is evaluated independently, regardless of its id.
    """
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    rejection_counts = (
        _count_rejected_lines(reason).alias(f"n_{reason}_lines")
        for reason in LINE_REJECTION_REASONS
    )
    return _with_quality_metrics(with_document_key(docs), rules).select(
        "doc_id", *base_columns, "kept", "lost_share", *rejection_counts, "clean_text"
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`assess_quality`, with rejected lines removed."""
    return restore_columns(
        _with_quality_metrics(with_document_key(docs), rules).filter("kept"),
        docs,
        "clean_text",
    )


def line_rejection_reason(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first of ``LINE_REJECTION_REASONS`` that applies to ``line``, or null if none does.

    * ``navigation``: three or more short entries separated by pipes, arrows or bullets.
    * ``symbols``: too high a ratio of markup characters and exclamation marks.
    * ``shouting``: too high a ratio of uppercase letters, except in very short lines.
    * ``boilerplate``: a short line containing a boilerplate phrase.
    * ``unpunctuated``: no sentence-ending punctuation.
    """
    num_chars = F.length(line)
    num_entries = F.regexp_count(line, F.lit(_MENU_SEPARATOR)) + 1
    phrases = F.lit(list(rules.boilerplate_phrases)).cast("array<string>")
    has_phrase = F.exists(phrases, lambda phrase: F.contains(F.lower(line), phrase))
    num_uppercase = F.regexp_count(line, F.lit(r"\p{Lu}"))
    return (
        F.when(~line.rlike(r"\S"), None)
        .when(
            num_entries >= F.greatest(F.lit(3), num_chars / rules.max_menu_entry_chars),
            "navigation",
        )
        .when(
            F.regexp_count(line, F.lit(_NOISE))
            > F.greatest(F.lit(2), num_chars * rules.max_noise_share),
            "symbols",
        )
        .when(
            num_uppercase
            > F.greatest(F.lit(10), num_chars * rules.max_upper_case_share),
            "shouting",
        )
        .when((num_chars <= rules.max_boilerplate_chars) & has_phrase, "boilerplate")
        .when(~line.rlike(_SENTENCE_END), "unpunctuated")
    )


def _with_quality_metrics(df: DataFrame, rules: QualityRules) -> DataFrame:
    count_words_udf = F.arrow_udf(
        _count_words, "n_words LONG, word_chars LONG, n_repeat_words LONG"
    )
    df = df.withColumn("counts", count_words_udf.asNondeterministic()("text"))
    df = with_columns_evaluated_once(
        df.select("*", "counts.*"), lines=F.split("text", "\n")
    )
    df = with_columns_evaluated_once(
        df, faults=F.transform("lines", lambda line: line_rejection_reason(line, rules))
    )
    df = with_columns_evaluated_once(
        df, good=F.filter("lines", lambda _, i: F.get("faults", i).isNull())
    )

    non_blank_lines = F.filter("lines", lambda line: line.rlike(r"\S"))
    total_chars, valid_chars = (
        F.length(F.array_join(lines_col, "")) for lines_col in ("lines", "good")
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics = {
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)).cast("long"),
        "n_dup_lines": (
            F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
        ).cast("long"),
        "base_failed": (F.col("n_words") < rules.min_words) | is_repetitive,
        "lost_share": 1
        - F.coalesce(F.try_divide(valid_chars, total_chars), F.lit(1.0)),
        "clean_text": F.array_join("good", "\n"),
    }
    passes_rules = ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share)
    return df.withColumns(metrics).withColumn("kept", passes_rules)


def _count_rejected_lines(reason: str) -> Column:
    return F.size(F.filter("faults", lambda line_reason: line_reason == reason)).cast(
        "long"
    )


def _count_words(texts: pa.Array) -> pa.Array:
    counts = []
    for text in texts:
        words = text.as_buffer().to_pybytes().split()
        counts.append(
            (
                len(words),
                len(b"".join(words).decode(errors="replace")),
                _count_repeated_words(words),
            )
        )
    return pa.array(
        counts,
        pa.struct(
            {
                "n_words": pa.int64(),
                "word_chars": pa.int64(),
                "n_repeat_words": pa.int64(),
            }
        ),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return _REPEAT_WINDOW + sum(
        min(_REPEAT_WINDOW, next_start - start)
        for start, next_start in zip(starts, starts[1:])
    )
