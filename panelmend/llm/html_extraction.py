"""Extract the main text of web pages using per-host consensus.

Scoring a page in isolation is unreliable: a long unlabelled sidebar outranks a short article on every metric. However,
pages on the same host share a few templates. Each page therefore votes for the generalised tag-and-class path of its
top-scoring container, Spark aggregates the votes by host, and a second pass extracts the text at the consensus paths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lower,
    make_valid_utf8,
    regexp_extract,
    sort_array,
    struct,
)

from panelmend.llm.arrays import RaggedArray
from panelmend.llm.html_page import Page
from panelmend.llm.tasks import (
    Columns,
    join_lookup,
    map_slices,
    make_arrow_udf,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from panelmend.operators.joins import join_dimension
from panelmend.sources.storage import materialise, materialised

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def find_consensus_paths(
    pages: DataFrame,
    min_votes: int = 3,
    min_share: float = 0.05,
    html: str = "html",
    url: str = "url",
) -> DataFrame:
    """Return one row per `host` that has consensus `paths`, as hashes sorted by descending reliability.

    A path needs at least `min_votes` votes, at least `min_share` of the host's votes, and votes from at least half
    the pages on which it contains text. A host therefore has at most `1 / min_share` paths, regardless of page count.
    Ties are broken by descending vote count, then by ascending hash.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1.")
    with_host_df = pages.select(
        _to_valid_utf8(html), _extract_host(url).alias("host")
    ).where(col("host") != "")
    votes_df = map_slices(
        with_host_df, _compute_path_votes, "host string, path long, is_best boolean"
    )
    counts_df = votes_df.groupBy("host", "path").agg(
        count_if("is_best").alias("votes"), count("*").alias("pages")
    )
    with materialised(counts_df.where(col("votes") > 0)) as counts_df:
        votes = col("votes")
        totals_df = counts_df.groupBy("host").agg(F.sum("votes").alias("turnout"))
        candidates_df = counts_df.where(
            (votes >= min_votes) & (2 * votes >= col("pages"))
        )
        consensus_df = join_dimension(candidates_df, totals_df, "host").where(
            votes >= min_share * col("turnout")
        )
        sort_key = struct(
            (col("pages") / votes).alias("doubt"), (-votes).alias("fewer_votes"), "path"
        )
        return materialise(
            consensus_df.groupBy("host").agg(
                sort_array(collect_list(sort_key)).path.alias("paths")
            )
        )


def with_main_text(
    pages: DataFrame,
    html: str = "html",
    url: str = "url",
    winners: DataFrame | None = None,
) -> DataFrame:
    """Add each page's main `text`, its container `path`, and a `by_consensus` flag for how that path was selected.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are excluded.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document
    order with a blank line. `winners` may be the output of `find_consensus_paths` on another crawl of the same hosts.

    A page with no host or no matching consensus path falls back to its top-scoring container. Null, empty or
    boilerplate-only HTML yields an empty string and a null path. Malformed markup is parsed in full regardless of
    length or depth. Every row counts as a vote, including duplicates.
    """
    winners = (
        find_consensus_paths(pages, html=html, url=url) if winners is None else winners
    )
    paths_col = temp_column_name()
    extracted = make_arrow_udf(
        _extract_main_text, "text string, path string, by_consensus boolean"
    )(_to_valid_utf8(html), paths_col)
    return with_struct_fields(
        join_lookup(pages, _extract_host(url), winners, paths_col), extracted
    ).drop(paths_col)


def _to_valid_utf8(html: str) -> Column:
    return make_valid_utf8(text_or_empty(html))


def _extract_host(url: str) -> Column:
    return regexp_extract(lower(text_or_empty(url)), _HOST_PATTERN, 1)


def _compute_path_votes(batch: pa.RecordBatch) -> Columns:
    ranked_paths = [Page(markup).paths for markup in batch.column(0).to_pylist()]
    paths = RaggedArray.of_lists(pa.array(ranked_paths, pa.list_(pa.int64())))
    return {
        "host": batch["host"].take(paths.owners),
        "path": paths.values,
        "is_best": paths.places == 0,
    }


def _extract_main_text(markups: pa.Array, winners: pa.Array) -> Columns:
    texts = [""] * len(markups)
    path_strings = [None] * len(markups)
    by_consensus = np.zeros(len(markups), bool)
    for i, (markup, paths) in enumerate(zip(markups.to_pylist(), winners.to_pylist())):
        page = Page(markup)
        if page.paths:
            consensus_path = page.choose(paths or [])
            path = page.paths[0] if consensus_path is None else consensus_path
            texts[i], path_strings[i], by_consensus[i] = (
                page.text_at(path),
                page.spell(path),
                consensus_path is not None,
            )
    return {"text": texts, "path": path_strings, "by_consensus": by_consensus}
