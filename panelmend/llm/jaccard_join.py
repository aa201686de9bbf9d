"""An exact n-gram Jaccard join, as a blocked sparse product of the document-by-n-gram matrix with its transpose.

1. Prefix filtering uses set size bounds to prune rows that cannot have a link (`compute_rare_prefixes`). Exact
   duplicates are collapsed into one weighted row.
2. Each row is assigned to its `home` block as a resident. It is also replicated, as a visitor, to every earlier block
   with compatible set sizes and enough prefix overlap. All other blocks of the product are provably below the threshold
   and are never computed.
3. Blocks with many residents or visitors are split into tiles of bounded size, which are multiplied in separate tasks.
4. Each task accumulates overlap counts for its tiles and drops pairs below the minimum overlap for their set sizes. It
   never emits pairs, only one row per document with its link count and the smallest document reachable from it.
5. Spark merges these results into connected components.

Large groups of near-duplicates or templated texts produce a skewed block. There, set sizes alone resolve two kinds of
pair in linear time, without a product: two core rows (close to the block's consensus n-grams) are always linked, and
two outliers (rows with many unique n-grams, flagged `_APART`) never are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelmend.llm.arrays import RaggedArray
from panelmend.llm.rare_prefixes import (
    REQUIRED_MATCHES,
    JaccardThreshold,
    compute_rare_prefixes,
)
from panelmend.llm.shingles import count_overlaps, build_shingle_sets
from panelmend.llm.tasks import (
    Columns,
    fingerprint,
    join_lookup,
    map_groups,
    temp_column_name,
    text_or_empty,
)
from panelmend.operators.components import connected_components
from panelmend.operators.joins import join_dimension
from panelmend.operators.names import quoted
from panelmend.sources.storage import materialise, materialised

# Approximate rows per tile. Tiles hold fewer rows when those have more than `_SHINGLES_PER_ROW` n-grams each.
TILE_ROWS = 1024
_SHINGLES_PER_ROW = 512

# Up to this many tiles, multiplying all of them costs less than a second pass.
_SKEW_THRESHOLD_TILES = 4

# A member's role in a block is a bitmask of these flags. Members that share a flag are never compared directly.
_RESIDENT, _IN_CORE, _APART, _VISITOR = 0, 1, 2, 4
_ROLES = range(_APART + _VISITOR + 1)
_MEMBER_COLUMNS = ("node", "copies", "size", "home")


def jaccard_groups(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    text: str = "text",
    doc_id: str = "doc_id",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    `component_id` is the smallest id in the document's connected component, including its own. `n_links` counts the
    other rows it links to directly, including exact duplicates. Words are compared with ASCII letters lowercased.

    Texts that are null or contain no words have an empty shingle set and no links. Texts are never truncated. Each row
    is a separate document, so duplicate rows link to each other, while rows that only share an id do not.
    `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    rows, groups = _SimilarityJoin(
        _select_fingerprinted_texts(docs, text, doc_id), similarity, tile_rows
    ).run(count_links=True)
    group = col("group")
    return join_lookup(rows, col("text_key"), groups, "group").select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(group.isNull(), col("doc_id"))
        .otherwise(group.root.doc_id)
        .alias("component_id"),
        coalesce(group.n_links, lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    text: str = "text",
    doc_id: str = "doc_id",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep only the row with the smallest id in each `jaccard_groups` component, preserving the input columns.

    Ties are broken by the smallest text fingerprint, then arbitrarily. Links are not counted, so the cost of a very
    large near-duplicate group is roughly linear in its size rather than quadratic.
    """
    _, groups = _SimilarityJoin(
        _select_fingerprinted_texts(docs, text, doc_id), similarity, tile_rows
    ).run(count_links=False)
    temp_col = temp_column_name()
    group = col(temp_col)
    joined = join_lookup(docs, fingerprint(text_or_empty(text)), groups, temp_col)
    is_canonical = group.is_root & col(quoted(doc_id)).eqNullSafe(group.root.doc_id)
    return (
        joined.where(group.isNull())
        .union(joined.where(is_canonical).dropDuplicates([temp_col]))
        .drop(temp_col)
    )


def _select_fingerprinted_texts(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    return docs.select(
        text_or_empty(text), quoted(doc_id), fingerprint(text_or_empty(text))
    ).toDF("text", "doc_id", "text_key")


@dataclass(frozen=True)
class _SimilarityJoin:
    """A Jaccard self-join with one `node` per distinct text. Nodes sort by their smallest id, nulls last."""

    texts: DataFrame
    similarity: JaccardThreshold
    tile_rows: int

    def run(self, count_links: bool) -> tuple[DataFrame, DataFrame]:
        """Return a narrow row per document, and the `group` of each `text_key` that may have links."""
        rows = compute_rare_prefixes(self.texts, self.similarity)
        node = struct(
            F.min("doc_id").isNull().alias("has_no_id"),
            F.min("doc_id").alias("doc_id"),
            "text_key",
        )
        shared_cols = [first(name).alias(name) for name in ("size", "home", "prefix")]
        by_text = rows.where(col("home").isNotNull()).groupBy("text_key")
        with materialised(
            by_text.agg(node.alias("node"), count("*").alias("copies"), *shared_cols)
        ) as nodes:
            tiled = self._in_tiles(self._members(nodes))
            fields = [
                coalesce("root", "node").alias("root"),
                col("root").isNull().alias("is_root"),
            ]
            if count_links:
                links = self._all_links(tiled)
                roots = connected_components(links.select("node", "first"))
                nodes = nodes.join(
                    links.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                    "node",
                    "left",
                )
                fields.append(
                    (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links")
                )
            else:
                roots = self._roots_without_counting(tiled)
            groups = nodes.join(roots, "node", "left").select(
                "text_key", struct(*fields).alias("group")
            )
            return rows, materialise(groups)

    def _members(self, nodes: DataFrame) -> DataFrame:
        """Assign nodes to blocks as residents or visitors, returning one row per node and block."""
        size = col("size")
        percent = self.similarity.percent
        postings = nodes.select(
            "node", "copies", "size", "home", explode("prefix").alias("token")
        )
        token_index = postings.groupBy("token", col("home").alias("host"))
        token_index = token_index.agg(
            F.min("size").alias("smallest"), F.max("size").alias("largest")
        )
        size_filter = (100 * col("largest") >= percent * size) & (
            100 * size >= percent * col("smallest")
        )
        matches = postings.join(token_index, "token").where(
            (col("host") < col("home")) & size_filter
        )
        matches = matches.groupBy("node", "copies", "size", "host").agg(
            count("*").alias("matches")
        )
        visitors = matches.where(
            (col("matches") >= REQUIRED_MATCHES)
            | (100 * col("matches") >= percent * size)
        )
        residents = nodes.select(*_MEMBER_COLUMNS, lit(_RESIDENT).alias("role"))
        return residents.union(
            visitors.drop("matches").withColumn("role", lit(_VISITOR))
        )

    def _in_tiles(self, members: DataFrame) -> DataFrame:
        """Hash-partition members into tiles. Each role has its own `tile` range, delimited by the block's `bounds`."""
        role, bounds = col("role"), col("bounds")
        load = least(
            greatest(col("size") / _SHINGLES_PER_ROW, lit(1.0)) / self.tile_rows,
            lit(1.0),
        )
        n_tiles = [
            ceil(F.sum(when(role == role_value, load).otherwise(0)))
            for role_value in _ROLES
        ]
        tile = bounds[role] + pmod(xxhash64("node"), bounds[role + 1] - bounds[role])
        with materialised(members) as members:
            blocks = members.groupBy("home").agg(
                array(lit(0), *accumulate(n_tiles)).alias("bounds"),
                count("*").alias("n_members"),
            )
            blocks = blocks.where((col("n_members") > 1) & (_resident_tile_count() > 0))
            joined = join_dimension(members, blocks, "home", "inner")
            return materialise(
                joined.select(
                    "node.text_key", *_MEMBER_COLUMNS, role, bounds, tile.alias("tile")
                )
            )

    def _multiplied(self, tiled: DataFrame, partners: Column) -> DataFrame:
        """For each tile pair, return every linked `node`, its smallest reachable node (`first`) and its `n_links`."""
        node_type = tiled.schema["node"].dataType.simpleString()
        return self._per_tile_pair(
            tiled,
            partners,
            _compute_tile_links,
            f"node {node_type}, first {node_type}, n_links long",
        )

    def _per_tile_pair(
        self,
        tiled: DataFrame,
        partners: Column,
        compute: Callable[[JaccardThreshold, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply `compute` to each pair of partner tiles, so each document pair is processed in exactly one task."""
        candidate_texts = join_dimension(
            self.texts, tiled.select("text_key").distinct(), "text_key", "left_semi"
        )
        paired = (
            candidate_texts.select("text_key", "text")
            .dropDuplicates(["text_key"])
            .join(tiled, "text_key")
        )
        pair_key = least("tile", "partner").alias("left"), greatest(
            "tile", "partner"
        ).alias("right")
        paired = paired.withColumn("partner", explode(partners))
        paired = paired.select("home", *pair_key, "tile", "node", "copies", "text")
        return materialise(
            map_groups(
                paired,
                ["home", "left", "right"],
                partial(compute, self.similarity),
                schema,
            )
        )

    def _all_links(self, tiled: DataFrame) -> DataFrame:
        """Compute links for all partner tiles. In skewed blocks, multiply only pairs that set sizes cannot resolve."""
        skewed = tiled.where(_is_skewed_block())
        if skewed.isEmpty():
            return self._multiplied(tiled, _all_partner_tiles())
        skewed = self._in_tiles(self._flagged(skewed))
        tiled = tiled.where(~_is_skewed_block()).union(
            skewed.where(F.size(_all_partner_tiles()) > 0)
        )
        return self._multiplied(tiled, _all_partner_tiles()).union(
            _compute_core_links(skewed.where(_has_role(_IN_CORE)))
        )

    def _flagged(self, skewed: DataFrame) -> DataFrame:
        """Return the members of skewed blocks, with core rows and outliers flagged in their role.

        A row is an outlier if, without the n-grams unique to it, it could not link to a row of the same size. For any
        two outliers, the smaller one therefore has too little overlap with the other.
        """
        schema = f"home long, node {skewed.schema['node'].dataType.simpleString()}, is_core boolean, extras array<long>"
        compared = self._per_tile_pair(
            skewed, _first_tile_partners(), _compare_with_consensus, schema
        )
        member = xxhash64("home", "node").alias("member")
        by_ngram = compared.select(
            member, "home", explode("extras").alias("gram")
        ).groupBy(xxhash64("home", "gram"))
        doc_freqs = by_ngram.agg(
            F.min("member").alias("member"), count("*").alias("n_holders")
        )
        unique_counts = (
            doc_freqs.where(col("n_holders") == 1)
            .groupBy("member")
            .agg(count("*").alias("n_own"))
        )
        stats = (
            compared.select(member, "home", "node", "is_core")
            .join(unique_counts, "member", "left")
            .fillna({"n_own": 0})
        )

        size = col("size")
        percent = self.similarity.percent
        is_outlier = (100 + percent) * (size - col("n_own")) < 2 * percent * size
        flag = when(col("is_core"), _IN_CORE).when(is_outlier, _APART).otherwise(0)
        return skewed.join(stats, ["home", "node"]).select(
            *_MEMBER_COLUMNS, (col("role") + flag).alias("role")
        )

    def _roots_without_counting(self, tiled: DataFrame) -> DataFrame:
        """Find component roots without counting links.

        In a skewed block, the first pass compares each tile only with tile 0, which connects most of a near-duplicate
        group. More links within the largest component cannot change the result, so the second pass treats its members
        as visitors and compares them only with the remaining rows.
        """
        links = self._multiplied(
            tiled,
            when(_is_skewed_block(), _first_tile_partners()).otherwise(
                _all_partner_tiles()
            ),
        )
        roots = connected_components(links.select("node", "first"))
        skewed = tiled.where(_is_skewed_block())
        if skewed.isEmpty():
            return roots
        skewed = skewed.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        component_sizes = skewed.groupBy("home", "root").count()
        largest = component_sizes.groupBy("home").agg(
            F.max(struct("count", "root")).alias("top")
        )
        role = when(col("root") == col("top.root"), _VISITOR).otherwise(_RESIDENT)
        members = join_dimension(skewed, largest, "home").select(
            *_MEMBER_COLUMNS, role.alias("role")
        )
        remaining_links = self._all_links(self._in_tiles(members))
        return connected_components(
            roots.union(remaining_links.select("node", "first"))
        )


def _has_role(flags: int) -> Column:
    return col("role").bitwiseAND(flags) != 0


def _resident_tile_count() -> Column:
    return col("bounds")[_VISITOR]


def _is_skewed_block() -> Column:
    return _resident_tile_count() > _SKEW_THRESHOLD_TILES


def _all_partner_tiles() -> Column:
    """Return the tiles of every role that shares no flag with the member's role."""

    def get_role_tiles(role: int) -> Column:
        start = col("bounds")[role]
        stop = col("bounds")[role + 1]
        return when(
            ~_has_role(role) & (start < stop), sequence(start, stop - 1)
        ).otherwise(array())

    return concat(*map(get_role_tiles, _ROLES))


def _first_tile_partners() -> Column:
    """Pair every tile with tile 0 only. Two tiles are compared only if each lists the other as a partner."""
    return when(col("tile") == 0, _all_partner_tiles()).otherwise(array(lit(0)))


def _compare_with_consensus(similarity: JaccardThreshold, rows: pa.Table) -> Columns:
    """Flag the right tile's core rows, and return the non-consensus n-grams of its other rows as `extras`.

    The consensus is the `c` n-grams found in a majority of the left tile's rows. Two sets containing `a` and `b` of
    them share at least `a + b - c`. This meets the minimum overlap for their sizes whenever `a - c / 2` and `b - c / 2`
    each meet their own set's share of that minimum, which is the condition for a core row.
    """
    sets = build_shingle_sets(rows["text"], similarity.n_words)
    tiles = rows["tile"].to_numpy()
    percent = similarity.percent
    left_indices = np.flatnonzero(tiles == rows["left"][0].as_py())
    ngrams, doc_freqs = np.unique(sets.take(left_indices).values, return_counts=True)
    consensus = ngrams[2 * doc_freqs > len(left_indices)]
    in_consensus = np.isin(sets.values, consensus)
    is_core = (100 + percent) * (
        2 * sets.count(in_consensus) - len(consensus)
    ) >= 2 * percent * sets.lengths
    extras = RaggedArray(sets.values.view(np.int64), sets.offsets).where(
        ~in_consensus & ~is_core[sets.owners]
    )
    right_indices = np.flatnonzero(tiles == rows["right"][0].as_py())
    members = {name: rows[name].take(right_indices) for name in ("home", "node")}
    return {
        **members,
        "is_core": is_core[right_indices],
        "extras": extras.take(right_indices).to_lists(),
    }


def _compute_core_links(core: DataFrame) -> DataFrame:
    """Compute links within each block's core without multiplying. Visitor pairs are counted in another block."""
    copies = col("copies")
    is_visitor = _has_role(_VISITOR)
    blocks = core.groupBy("home").agg(
        F.min("node").alias("first"),
        F.sum(copies).alias("n_rows"),
        F.sum(when(~is_visitor, copies)).alias("n_residents"),
    )
    n_links = when(is_visitor, col("n_residents")).otherwise(col("n_rows") - copies)
    linked = join_dimension(core, blocks.where(col("n_residents") > 0), "home", "inner")
    return linked.select("node", "first", n_links.alias("n_links"))


def _compute_tile_links(similarity: JaccardThreshold, rows: pa.Table) -> Columns:
    rows = rows.sort_by("tile")
    n_left = np.count_nonzero(rows["tile"].to_numpy() == rows["left"][0].as_py())
    is_self_join = rows["left"][0] == rows["right"][0]
    right_start = 0 if is_self_join else n_left
    sets = build_shingle_sets(rows["text"], similarity.n_words)
    sizes, percent = sets.lengths, similarity.percent

    overlaps = count_overlaps(sets, n_left, right_start)
    is_link = (100 + percent) * overlaps >= percent * (
        sizes[:n_left, None] + sizes[right_start:]
    )
    src, dst = np.nonzero(np.triu(is_link, 1) if is_self_join else is_link)
    src, dst = np.append(src, dst + right_start), np.append(dst + right_start, src)
    n_links = np.bincount(src, rows["copies"].to_numpy()[dst], len(sets)).astype(
        np.int64
    )

    nodes = rows["node"].combine_chunks()
    fields = pa.RecordBatch.from_struct_array(nodes)
    sort_order = pc.sort_indices(
        fields, [(name, "ascending") for name in fields.schema.names]
    ).to_numpy()
    rank = np.argsort(sort_order)
    roots = sort_order[_label_components(rank[src], rank[dst], len(sets))[rank]]
    linked = np.flatnonzero(n_links)
    return {
        "node": nodes.take(linked),
        "first": nodes.take(roots[linked]),
        "n_links": n_links[linked],
    }


def _label_components(node: np.ndarray, other: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label connected components by hooking and pointer jumping. Edges must be given in both directions."""
    labels = np.arange(n_nodes)
    while (labels[node] != labels[other]).any():
        np.minimum.at(labels, labels[node], labels[other])
        labels = labels[labels]
    return labels
