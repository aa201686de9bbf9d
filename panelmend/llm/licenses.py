"""Detect the licence of every file in a collection of repositories, using only built-in Spark functions.

Headers and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and
bigrams. A file without its own licence inherits from the nearest ancestor directory that has a licence file. File
contents are read once and never shuffled: only extracted notices are kept, and each distinct notice is scored once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_union,
    bool_or,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from panelmend.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from panelmend.llm.tasks import (
    fingerprint,
    join_lookup,
    temp_column_name,
    text_or_empty,
)
from panelmend.operators.joins import join_dimension
from panelmend.operators.names import quoted
from panelmend.sources.storage import materialise, materialised

UNKNOWN_LICENSE = "NOASSERTION"

# Boilerplate words that can introduce any licence and do not help to identify it.
STOP_WORDS = (
    "a an and are as available code distributed file identifier is it licensed of or project released software spdx "
    "terms the this to under version work"
).split()

# Words shared by many licence names. They contribute to the similarity, but a match requires at least one other word.
COMMON_NAME_WORDS = ("license", "public")

_LICENSE_FILE_PATTERN = r"^(?:\w+[-_])?(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+(?:\.\d+)?)?(?:\.(?:txt|md|rst|lesser))?$"
# Matches dates, and the `v` prefix and `.0` suffix of version numbers.
_NOISE_PATTERN = r"\b(?:\d\d? )?[a-z]{3,9} (?:19|20)\d\d\b|v(?=\d)|(?<=\d)\.0\b"
_LEGAL_TERMS_PATTERN = (
    r"(?i)licen|right|permission|distribut|release|public|\bunder\b|\bterms\b|\(c\)|©"
)
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%)[^\n]*+\n?)++"
# An unterminated comment matches to the end of the text, which avoids rescanning from every later opening delimiter.
_DELIMITED_COMMENT_PATTERNS = [
    rf"(?s){opener}(.*?)(?:{closer}|\z)"
    for opener, closer in [
        (r"/\*", r"\*/"),
        ("<!--", "-->"),
        ('"' * 3, '"' * 3),
        ("'" * 3, "'" * 3),
    ]
]
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\d]*\n"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.5,
    text: str = "text",
    repository: str = "repository",
    path: str = "path",
) -> DataFrame:
    """Add `license`, `similarity`, `origin` and `license_path` to every row, and drop the text column.

    `origin` is `header` for a notice anywhere in the file, `license_file` for a licence file itself, and `inherited`
    for a licence taken from the file at `license_path`. A named licence, even if inherited, takes precedence over
    `ALL_RIGHTS_RESERVED`. A licence file that matches no template gets `UNKNOWN_LICENSE` and overrides licence files
    in ancestor directories.

    `templates` holds (licence, text) pairs. To avoid confusing versions or names, a passage must contain all of a
    template's numbers and share a word outside `COMMON_NAME_WORDS`. A single shared word can be a false positive, as
    in German `mit` or `import zlib`, so it matches only alongside legal terms or as a case-sensitive match of the
    whole template. Ties are broken by licence, then path, in ascending order.

    All four columns are null if no licence is found. Null or empty text has no notice, and a row with a null repository
    or path is excluded from inheritance. Text is never truncated. Duplicate rows get identical results.
    """
    file_info_col = temp_column_name()
    match_col = temp_column_name()
    inherited_col = temp_column_name()
    terms = (
        _build_inverted_index(files.sparkSession, templates).select("term").collect()
    )
    prefilter = _PassagePrefilter([lit(row.term) for row in terms], min_similarity)
    files = materialise(
        _with_notices(files, prefilter, text, repository, path, file_info_col)
    )
    file_info = col(file_info_col)
    notices = files.select(
        file_info.notice_key.alias("notice_key"),
        explode(file_info.passages).alias("passage"),
    )
    files = join_lookup(
        files,
        file_info.notice_key,
        _find_best_matches(notices, templates, min_similarity),
        match_col,
    )

    best_match = col(match_col)
    detected = struct(
        coalesce(best_match.doubt, lit(float("inf"))).alias("doubt"),
        coalesce(best_match.license, lit(UNKNOWN_LICENSE)).alias("license"),
        col(quoted(path)).cast("string").alias("path"),
        best_match.similarity.alias("similarity"),
    )
    files_with_dir = files.where(file_info.directory.isNotNull())
    dir_licenses = files_with_dir.where(file_info.is_license_file).groupBy(
        file_info.directory.alias("ancestor")
    )
    dir_licenses = materialise(dir_licenses.agg(F.min(detected).alias("verdict")))
    nearest_licenses = _resolve_inherited_licenses(
        files_with_dir.select(file_info.directory.alias("directory")).distinct(),
        dir_licenses,
    )
    files = join_lookup(files, file_info.directory, nearest_licenses, inherited_col)
    inherited = col(inherited_col)

    prefer_inherited = (
        (best_match.license == ALL_RIGHTS_RESERVED)
        & (inherited.license != UNKNOWN_LICENSE)
    ).eqNullSafe(True)
    use_detected = file_info.is_license_file | (
        best_match.isNotNull() & ~prefer_inherited
    )
    resolved = when(use_detected, detected).otherwise(inherited)
    detected_origin = when(file_info.is_license_file, "license_file").when(
        use_detected, "header"
    )
    result_columns = {
        "license": resolved.license,
        "similarity": resolved.similarity,
        "origin": detected_origin.when(inherited.isNotNull(), "inherited"),
        "license_path": resolved.path,
    }
    return files.withColumns(result_columns).drop(
        file_info_col, match_col, inherited_col
    )


@dataclass(frozen=True)
class _PassagePrefilter:
    """Drops passages that cannot match any template before the shuffle. `terms` is the full template vocabulary."""

    terms: list[Column]
    min_similarity: float

    def ceiling(self, passage: Column) -> Column:
        """Return an upper bound on a passage's cosine similarity to any template, or null if it has no words.

        The similarity is at most the fraction of the vector's norm that falls within the template vocabulary. No
        vocabulary term has a higher IDF than an out-of-vocabulary word, and the sum of squared term frequencies is
        largest when all terms are equally frequent.
        """

        def filter_known(terms: Column) -> Column:
            return F.filter(terms, lambda term: term.isin(self.terms))

        def max_squared_norm(terms: Column) -> Column:
            n_distinct = size(array_distinct(terms))
            return coalesce(
                n_distinct * _sublinear_tf(try_divide(size(terms), n_distinct)) ** 2,
                lit(0.0),
            )

        def compute_bound(words: Column, known_words: Column) -> Column:
            n_unknown = size(array_except(words, known_words))
            # Building bigrams after removing unknown words can only add terms, so the result is still an upper bound.
            squared_norm = _evaluate_once(
                filter_known(_build_terms(known_words)), max_squared_norm
            )
            return _evaluate_once(
                squared_norm,
                lambda norm_sq: sqrt(try_divide(norm_sq, norm_sq + n_unknown)),
            )

        return _evaluate_once(
            _extract_words(passage),
            lambda words: _evaluate_once(
                filter_known(words),
                lambda known_words: compute_bound(words, known_words),
            ),
        )

    def admits(self, upper_bound: Column) -> Column:
        """Check whether the bound reaches `min_similarity`, with a tolerance for rounded similarities."""
        return upper_bound > max(self.min_similarity - 1e-6, 0)

    def admitted(self, passages: Column) -> Column:
        return F.filter(
            array_distinct(passages), lambda passage: self.admits(self.ceiling(passage))
        )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark does not eliminate common subexpressions inside lambdas."""
    return transform(array(value), func)[0]


def _with_notices(
    files: DataFrame,
    prefilter: _PassagePrefilter,
    text: str,
    repository: str,
    path: str,
    output_col: str,
) -> DataFrame:
    """Replace the text column with a struct holding the file's location and candidate licence passages.

    Candidates are lines, paragraphs, runs of either that mostly use the template vocabulary, line-comment blocks,
    delimited comments and docstrings. For a licence file they also include the full text and the first two lines,
    where a full licence has its title.
    """
    path_parts = F.filter(
        split(text_or_empty(path), r"[/\\]"), lambda part: ~part.isin("", ".")
    )
    is_license_file = coalesce(
        lower(try_element_at(path_parts, lit(-1))).rlike(_LICENSE_FILE_PATTERN),
        lit(False),
    )
    has_location = col(quoted(repository)).isNotNull() & (size(path_parts) > 0)
    directory = when(
        has_location,
        concat(
            array(text_or_empty(repository)),
            F.slice(path_parts, 1, size(path_parts) - 1),
        ),
    )

    content = col(output_col)
    segmentations = array(
        split(content, "\n"), split(content, _PARAGRAPH_BREAK_PATTERN)
    )
    text_passages = flatten(
        transform(
            segmentations,
            lambda segments: _extract_candidate_passages(segments, prefilter),
        )
    )
    delimited = [
        regexp_extract_all(content, lit(pattern), 1)
        for pattern in _DELIMITED_COMMENT_PATTERNS
    ]
    comments = concat(
        regexp_extract_all(content, lit(_COMMENT_BLOCK_PATTERN), 0), *delimited
    )
    text_and_title = array(
        content, regexp_extract(content, r"^\s*+[^\n]*+\s*+[^\n]*+", 0)
    )
    blocks = prefilter.admitted(
        concat(comments, when(is_license_file, text_and_title).otherwise(array()))
    )
    passages = array_union(text_passages, blocks)
    files = files.withColumn(output_col, text_or_empty(text)).withColumn(
        output_col, passages
    )

    notice_key = when(size(output_col) > 0, fingerprint(to_json(output_col)))
    fields = {
        "directory": directory,
        "is_license_file": is_license_file,
        "notice_key": notice_key,
    }
    file_info = struct(
        *[value.alias(field) for field, value in fields.items()],
        col(output_col).alias("passages"),
    )
    return files.withColumn(output_col, file_info).drop(text)


def _extract_candidate_passages(
    segments: Column, prefilter: _PassagePrefilter
) -> Column:
    """Return the lines or paragraphs that may match, plus maximal runs of those made up mostly of template terms.

    Segments without words do not break a run, so a run captures a whole notice regardless of line wrapping, comment
    markers or surrounding text.
    """

    def select_passages(scored: Column) -> Column:
        candidates = F.filter(
            scored, lambda segment: prefilter.admits(segment.ceiling)
        ).text
        masked = transform(
            scored,
            lambda segment: when(segment.ceiling**2 < 0.5, "\n").otherwise(
                _to_single_line(segment.text)
            ),
        )
        runs = regexp_extract_all(array_join(masked, "\t"), lit(r"\S[^\n]*+"), 0)
        return concat(candidates, transform(runs, lambda run: btrim(run, lit("\t"))))

    return _evaluate_once(
        transform(
            segments, lambda segment: _with_score_upper_bound(segment, prefilter)
        ),
        select_passages,
    )


def _with_score_upper_bound(segment: Column, prefilter: _PassagePrefilter) -> Column:
    return struct(segment.alias("text"), prefilter.ceiling(segment).alias("ceiling"))


def _to_single_line(passage: Column) -> Column:
    return replace(passage, lit("\n"), lit("\t"))


def _extract_words(passage: Column) -> Column:
    """Tokenise a passage into normalised words and numbers, excluding stop words."""
    normalised = replace(lower(passage), lit("licenc"), lit("licens"))
    # The noise pattern requires a digit, so run the much cheaper digit check first.
    cleaned = when(
        passage.rlike(r"\d"), regexp_replace(normalised, _NOISE_PATTERN, " ")
    ).otherwise(normalised)
    words = regexp_extract_all(cleaned, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)
    return F.filter(words, lambda word: ~word.isin(STOP_WORDS))


def _build_terms(words: Column) -> Column:
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return concat(words, array_compact(bigrams))


def _sublinear_tf(count: Column) -> Column:
    return 1 + log(count)


def _compute_term_frequencies(passages: DataFrame, *key_cols: str) -> DataFrame:
    """Return each `passage` as a sparse vector: one row per `term`, with its sublinear term frequency `tf`."""
    tokenised = passages.select(
        *key_cols, _extract_words(col("passage")).alias("words")
    )
    terms = tokenised.select(
        *key_cols, explode(_build_terms(col("words"))).alias("term")
    )
    return terms.groupBy(*key_cols, "term").agg(_sublinear_tf(F.count("*")).alias("tf"))


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template term with its `idf` and `postings`, which hold its L2-normalised weight per template."""
    pairs = spark.range(1, numPartitions=1).select(
        posexplode(lit([list(pair) for pair in templates]))
    )
    template_texts = pairs.select("pos", col("col")[0], col("col")[1]).toDF(
        "template", "license", "passage"
    )
    terms = _compute_term_frequencies(template_texts.coalesce(1), "template", "license")
    terms = terms.withColumn(
        "idf", _idf(F.count("*").over(Window.partitionBy("term")), len(templates))
    )
    weight = col("tf") * col("idf")
    is_number = col("term").rlike(r"^[\d.]+$")
    template_window = Window.partitionBy("template")
    features = {
        "weight": weight / sqrt(F.sum(weight * weight).over(template_window)),
        "is_number": is_number,
        "n_numbers": count_if(is_number).over(template_window),
        "is_telling": col("term").rlike(r"^\p{L}+$")
        & ~col("term").isin(*COMMON_NAME_WORDS),
    }
    postings = collect_list(struct("template", "license", *features)).alias("postings")
    return terms.withColumns(features).groupBy("term", "idf").agg(postings)


def _idf(document_frequency: Column, n_templates: int) -> Column:
    return 1 + log((1 + n_templates) / (1 + document_frequency))


def _match_single_word_templates(
    passage: Column, templates: Sequence[tuple[str, str]]
) -> Column:
    """Return the indices of the single-word templates that a passage contains, matching case-sensitively."""
    indices = [
        when(passage.contains(name), i)
        for i, (_, name) in enumerate(templates)
        if name.isalpha()
    ]
    return array_compact(array(*indices).cast("array<int>"))


def _find_best_matches(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best match across the passages of each `notice_key`. The templates bound the broadcast index size."""
    passages = notices.distinct().withColumn("passage_key", xxhash64("passage"))
    features = {
        "is_legal": col("passage").rlike(_LEGAL_TERMS_PATTERN),
        "names": _match_single_word_templates(col("passage"), templates),
    }
    passages = passages.withColumns(features)
    key_cols = ["notice_key", "passage_key", *features]
    terms = _compute_term_frequencies(passages, *key_cols).join(
        broadcast(_build_inverted_index(notices.sparkSession, templates)),
        "term",
        "left",
    )
    # An out-of-vocabulary word already adds to the norm. Drop unknown bigrams to avoid counting it again.
    terms = terms.where(col("idf").isNotNull() | ~col("term").contains(" "))
    weight = col("tf") * coalesce("idf", _idf(lit(1), len(templates)))
    with materialised(
        terms.select(*key_cols, weight.alias("own"), "postings")
    ) as terms:
        passage_weight = col("own")
        norms = terms.groupBy(*key_cols).agg(
            sqrt(F.sum(passage_weight * passage_weight)).alias("norm")
        )
        dot_products = terms.select(
            *key_cols, passage_weight, inline("postings")
        ).groupBy(*key_cols, "template", "license", "n_numbers")
        may_match = (count_if("is_number") == col("n_numbers")) & bool_or("is_telling")
        may_match &= (
            (F.count("*") > 1)
            | col("is_legal")
            | array_contains("names", col("template"))
        )
        dot_products = dot_products.agg(
            F.sum(passage_weight * col("weight")).alias("product"),
            may_match.alias("may_match"),
        )
        dot_products = dot_products.where("may_match")
        # Round so that floating-point summation order cannot affect tie-breaking.
        scored = dot_products.join(norms, key_cols).withColumn(
            "similarity", F.round(col("product") / col("norm"), 6)
        )
        sort_key = (col("license") == ALL_RIGHTS_RESERVED).cast("double") - col(
            "similarity"
        )
        best_match = F.min(
            struct(sort_key.alias("doubt"), "license", "similarity")
        ).alias("match")
        return materialise(
            scored.where(col("similarity") >= min_similarity)
            .groupBy("notice_key")
            .agg(best_match)
        )


def _resolve_inherited_licenses(
    directories: DataFrame, dir_licenses: DataFrame
) -> DataFrame:
    """Resolve each directory's licence from its nearest ancestor with a licence file, including itself."""
    depths = directories.withColumn(
        "depth", explode(sequence(lit(1), size("directory")))
    )
    ancestors = depths.withColumn("ancestor", F.slice("directory", 1, col("depth")))
    licensed_ancestors = join_dimension(ancestors, dir_licenses, "ancestor", "inner")
    return materialise(
        licensed_ancestors.groupBy("directory").agg(
            max_by("verdict", "depth").alias("verdict")
        )
    )
