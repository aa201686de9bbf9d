"""Quality filters that reject short or repetitive documents.

A word-level suffix array is built for each document, and its longest-common-prefix (LCP) intervals yield all maximal
repeats of any length. The rules limit the fraction of words covered by repeats and the length of the longest repeat.
Documents are evaluated independently, so the job is a single scan without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from panelmend.llm.arrays import RaggedArray, lengths_to_offsets
from panelmend.llm.suffix_arrays import find_maximal_repeats
from panelmend.llm.tasks import (
    Columns,
    make_arrow_udf,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from panelmend.llm.words import WordSpans, is_continuation

SYMBOLS = b"#*$%&|<>"

_REPORT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, n_passages long, covered_fraction double, longest_repeat long
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Filter thresholds, all based on word counts. A document that is exactly at a threshold passes."""

    min_words: int = 50

    phrase_words: int = 3
    """Minimum length of a repeated phrase. Shorter repeats are ignored."""

    max_phrase_percent: int = 50

    passage_words: int = 8
    """Minimum length of a repeated passage. Repeats this long rarely occur by chance in ordinary prose."""

    max_passage_percent: int = 30
    max_repeat_words: int = 200

    def __post_init__(self) -> None:
        if not 1 <= self.phrase_words <= self.passage_words:
            raise ValueError(
                "A phrase needs at least one word, and a passage at least as many as a phrase."
            )


def with_repetition_report(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics and filter flags. A repeat's first occurrence also counts, and occurrences may overlap.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, characters in words, and characters in `SYMBOLS`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by repeated phrases.
    - `n_passages`, `covered_fraction`: distinct maximal repeats of passage length, and the fraction of words covered.
    - `longest_repeat`: length of the longest repeat in words, or 0 if no phrase repeats.
    - `base_failed`: too few words, or too many in repeated phrases. `kept`: all rules pass.

    Null text is treated as empty: all metrics are 0, so it fails the length check. Long texts are never truncated, and
    duplicate rows get identical reports.
    """
    return with_struct_fields(docs, _build_report_column(text_col, rules))


def drop_repetitive_documents(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that `with_repetition_report` flags as `kept`, preserving the input schema."""
    report_col = temp_column_name()
    return (
        docs.withColumn(report_col, _build_report_column(text_col, rules))
        .where(col(report_col).kept)
        .drop(report_col)
    )


def _build_report_column(text_col: str, rules: RepetitionRules) -> Column:
    return make_arrow_udf(partial(_evaluate_rules, rules), _REPORT_SCHEMA)(
        text_or_empty(text_col)
    )


def _evaluate_rules(rules: RepetitionRules, column: pa.Array) -> Columns:
    texts = RaggedArray.of_bytes(column)
    words = WordSpans(texts)
    word_ids = words.numbers()
    n_words = word_ids.lengths
    doc_indices = word_ids.owners

    # Offset word ids per document, so one sort builds all suffix arrays and no repeat crosses a document boundary.
    repeats = find_maximal_repeats(
        doc_indices * len(doc_indices) + word_ids.values, rules.phrase_words
    )
    n_phrase_words = word_ids.count(repeats.covered(rules.phrase_words))
    n_passage_words = word_ids.count(repeats.covered(rules.passage_words))
    passage_doc_indices = doc_indices[
        repeats.starts[repeats.lengths >= rules.passage_words]
    ]
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_indices[repeats.starts], repeats.lengths)

    base_failed = (n_words < rules.min_words) | (
        100 * n_phrase_words > rules.max_phrase_percent * n_words
    )
    is_repetitive = (100 * n_passage_words > rules.max_passage_percent * n_words) | (
        longest_repeat > rules.max_repeat_words
    )
    contents = texts.to_binary().to_pylist()
    return {
        "n_words": n_words,
        "word_chars": np.diff(lengths_to_offsets(words.lengths)[words.offsets])
        - texts.count(is_continuation(texts.values)),
        "n_symbols": [
            len(content) - len(content.translate(None, SYMBOLS)) for content in contents
        ],
        "n_dup_lines": [_count_repeated_lines(content) for content in contents],
        "n_repeat_words": n_phrase_words,
        "base_failed": base_failed,
        "kept": ~(base_failed | is_repetitive),
        "n_passages": np.bincount(passage_doc_indices, minlength=len(texts)),
        "covered_fraction": n_passage_words / np.maximum(n_words, 1),
        "longest_repeat": longest_repeat,
    }


def _count_repeated_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
