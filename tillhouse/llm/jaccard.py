"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

With shingles globally ordered by ascending frequency, two similar texts must have a common shingle
among the first few of each, their *prefixes*. Texts with the same size and prefix behave
identically under every filter, so they are collapsed into a *group*. Group pairs are pruned by
prefix, size and positional filters. Only the remaining candidates are expanded into member pairs
and verified against their full shingle sets.

A cluster of near-duplicates would still produce a quadratic number of pairs. To avoid this, each
group is first compared with one pivot group per prefix shingle, which connects such a cluster in
linear time. The join then considers only pairs that are not yet connected. No edge that could
change a connected component is skipped.

Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle width
forms a single shingle. Null or blank texts have no shingles and match nothing, not even each other.
Texts are never truncated. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.bundles import deduplicate_texts
from tillhouse.llm.components import connected_components, relabel
from tillhouse.llm.frames import stored, materialize_with_cleanup, unpack_row, pack_row
from tillhouse.llm.shingles import ordered_shingles
from tillhouse.llm.texts import BLOCK_BYTES, text_key
from tillhouse.operators.joins import lookup_join


@dataclass(frozen=True)
class JaccardJoin:
    """Matches texts whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``bundle_bytes`` and ``tile_rows`` limit per-task memory and do not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    bundle_bytes: int = BLOCK_BYTES
    tile_rows: int = 512

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` per row, including duplicates.

        The component id is the smallest ``doc_id`` in the component. Rows with null ids are matched
        normally, but a component id is null only if all its ids are. Other columns are ignored.
        """
        doc_keys = stored(docs.select("doc_id", text_key().alias("text_key")))
        component_id = F.when(F.col("n_shingles") > 0, F.col("component_id"))
        texts = materialize_with_cleanup(lambda: self._text_components(docs))
        return lookup_join(doc_keys, texts, ["text_key"]).select(
            "doc_id",
            "n_shingles",
            component_id.otherwise(F.col("doc_id")).alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one full row per component, choosing the smallest ``doc_id``."""
        texts = materialize_with_cleanup(lambda: self._text_components(docs))
        duplicate_keys = texts.filter(~F.col("leads")).select("text_key")
        id_key = text_key(F.format_string("%s", "doc_id"))
        key = F.when(F.col("text").rlike(r"\S"), text_key()).otherwise(
            F.concat(id_key, id_key)
        )
        # Spark also applies the top-1 limit before the shuffle, so duplicates do not cause skew.
        rank = F.row_number().over(
            Window.partitionBy("text_key").orderBy(F.asc_nulls_last("id"))
        )
        rows = docs.select(
            pack_row(), F.col("doc_id").alias("id"), key.alias("text_key")
        )
        first_rows = rows.withColumn("place", rank).filter(F.col("place") == 1)
        return unpack_row(first_rows.join(duplicate_keys, "text_key", "left_anti"))

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_a``, ``doc_b`` and ``similarity`` for each matching pair of distinct texts.

        Each text is identified by the smallest id among its exact duplicates. Unlike
        ``components``, the output is quadratic in the size of a near-duplicate cluster.
        """
        texts, members = self._grouped_texts(docs)
        edges = self._remaining_links(members.withColumn("component", F.col("text_no")))
        for side in ("a", "b"):
            ids = texts.select(
                F.col("text_no").alias(side), F.col("first_id").alias(f"id_{side}")
            )
            edges = lookup_join(edges, ids, [side])
        ids = F.array_sort(F.array("id_a", "id_b"))
        return edges.select(ids[0].alias("doc_a"), ids[1].alias("doc_b"), "similarity")

    def _text_components(self, docs: DataFrame) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and ``leads`` for each ``text_key``.

        ``leads`` is true for the component's representative text.
        """
        texts, members = self._grouped_texts(docs)
        texts, members = (
            df.withColumn("component", F.col("text_no")) for df in (texts, members)
        )
        clusters = connected_components(self._central_links(members))
        edges = self._remaining_links(stored(relabel(members, "component", clusters)))
        texts = relabel(texts, "component", clusters)
        texts = stored(relabel(texts, "component", connected_components(edges)))

        sort_key = F.struct(F.col("first_id").isNull(), "first_id", "text_key")
        leaders = stored(
            texts.groupBy("component").agg(F.min(sort_key).alias("leader"))
        )
        return lookup_join(texts, leaders, ["component"]).select(
            "text_key",
            "n_shingles",
            F.col("leader.first_id").alias("component_id"),
            (F.col("leader.text_key") == F.col("text_key")).alias("leads"),
        )

    def _grouped_texts(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all distinct texts with shingle counts, and candidate texts with their groups.

        A text whose prefix shingles are all unique to it cannot match, so it is not a candidate.
        """
        texts = deduplicate_texts(docs, self.bundle_bytes)
        numerator, denominator = self._ratio()
        min_overlap = F.expr(
            f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
        )
        prefix_length = F.least(
            F.size("shared") - min_overlap + 1, F.size("shared")
        ).cast("int")
        sets = ordered_shingles(texts, self.width).withColumn("length", prefix_length)
        sets = stored(
            sets.withColumn("shared", F.when(F.col("length") > 0, F.col("shared")))
        )
        members = (
            sets.filter(F.col("length") > 0)
            .withColumn("prefix", F.slice("shared", 1, F.col("length")))
            .withColumn("group", F.xxhash64("n_shingles", "prefix"))
        )
        sizes = sets.select("text_no", "n_shingles")
        return (
            texts.select("text_no", "text_key", "first_id").join(sizes, "text_no"),
            members,
        )

    def _central_links(self, members: DataFrame) -> DataFrame:
        """Return verified edges from members to group leaders, and from leaders to pivots.

        A shingle's pivot (``centre``) is the group with the largest fraction of its shingles
        remaining at that position.
        """
        groups = stored(_group_members(members, ["group"]))
        postings = _build_postings(groups).select(
            "shingle", "leader", "n_shingles", "left"
        )
        sort_key = F.struct(
            F.col("left") / F.col("n_shingles"), "leader", "n_shingles", "left"
        )
        pivots = stored(
            postings.groupBy("shingle").agg(F.max(sort_key).alias("centre"))
        )
        max_overlap = F.least("left", "centre.left")
        cross_group = (
            lookup_join(postings, pivots, ["shingle"])
            .filter(
                self._similar(
                    max_overlap, F.col("n_shingles"), F.col("centre.n_shingles")
                )
            )
            .select("leader", "centre.leader")
        )
        leaders = groups.select("group", "leader")
        in_group = lookup_join(
            members.select("group", "text_no"), leaders, ["group"]
        ).drop("group")
        pairs = cross_group.union(in_group).toDF("a", "b").filter("a <> b")
        pairs = pairs.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        return self._verified(pairs.distinct(), members)

    def _remaining_links(self, members: DataFrame) -> DataFrame:
        """Return all verified edges between members of different components."""
        members = members.withColumn("cell", F.xxhash64("group", "component"))
        pairs = stored(
            self._cell_pairs(stored(_group_members(members, ["cell", "component"])))
        )
        for side in ("a", "b"):
            cells = members.select(
                F.col("cell").alias(f"cell_{side}"), F.col("text_no").alias(side)
            )
            pairs = pairs.join(cells, f"cell_{side}")
        return self._verified(pairs.select("a", "b"), members)

    def _cell_pairs(self, cells: DataFrame) -> DataFrame:
        """Return cell pairs that pass all filters. A *cell* is a group's members in one component.

        The shingle must be ``early`` in the smaller cell: enough shingles must remain to match a
        cell of equal size. Each shingle's join is split into two branches (``lanes``) to avoid
        self-joining its largest component. That component's early cells are joined to the other
        components' cells, and the other components' early cells are joined to all cells. Each
        branch is partitioned into tiles of bounded size.
        """
        size = F.col("n_shingles")
        postings = _build_postings(cells).withColumn(
            "early", self._similar(F.col("left"), size, size)
        )
        branches = stored(self._lanes(postings))
        candidates = stored(lookup_join(postings, branches, ["shingle"], "inner"))
        candidates = candidates.select("*", F.inline("lanes"))
        in_largest = F.col("component") == F.col("largest")
        left_df = candidates.filter(
            F.col("early") & (in_largest == F.col("from_largest"))
        )
        right_df = candidates.filter(~(in_largest & F.col("from_largest")))

        def tile(
            df: DataFrame, bucket_axis: str, replica_axis: str, alias: str
        ) -> DataFrame:
            return df.select(
                "shingle",
                "from_largest",
                F.pmod("cell", f"{bucket_axis}s").alias(bucket_axis),
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)).alias(
                    replica_axis
                ),
                F.struct("n_shingles", "cell", "component", "left", "previous").alias(
                    alias
                ),
            )

        a, b = F.col("a"), F.col("b")
        already_paired = F.coalesce(a["previous"] == b["previous"], F.lit(False))
        return (
            tile(left_df, "row", "column", "a")
            .join(
                tile(right_df, "column", "row", "b"),
                ["shingle", "from_largest", "row", "column"],
            )
            .filter((a < b) & (a["component"] != b["component"]) & ~already_paired)
            .filter(
                self._similar(
                    F.least(a["left"], b["left"]), a["n_shingles"], b["n_shingles"]
                )
            )
            .select(a["cell"].alias("cell_a"), b["cell"].alias("cell_b"))
            .distinct()
        )

    def _lanes(self, postings: DataFrame) -> DataFrame:
        """Return each shingle's ``largest`` component and the tile counts of its join branches.

        Shingles that cannot produce a pair are dropped.
        """
        shingle_stats = (
            postings.groupBy("shingle", "component")
            .agg(F.count("*").alias("cells"), F.count_if("early").alias("early"))
            .groupBy("shingle")
            .agg(
                F.max(F.struct("cells", "early", "component")).alias("top"),
                F.sum("cells").alias("cells"),
                F.sum("early").alias("early"),
            )
        )

        def build_branch(
            from_largest: bool, left_count: Column, right_count: Column
        ) -> Column:
            return F.struct(
                F.lit(from_largest).alias("from_largest"),
                F.ceil(left_count / self.tile_rows).alias("rows"),
                F.ceil(right_count / self.tile_rows).alias("columns"),
            )

        all_branches = F.array(
            build_branch(True, F.col("top.early"), F.col("cells") - F.col("top.cells")),
            build_branch(False, F.col("early") - F.col("top.early"), F.col("cells")),
        )
        non_empty = F.filter(
            all_branches, lambda x: (x["rows"] > 0) & (x["columns"] > 0)
        )
        branches = shingle_stats.select("shingle", "top.component", non_empty)
        return branches.toDF("shingle", "largest", "lanes").filter(F.size("lanes") > 0)

    def _verified(self, pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Verify candidate pairs and materialize the matches as component edges ``a``, ``b``."""
        pairs = joined = stored(pairs)
        for side in ("a", "b"):
            shingle_set = F.struct("component", "n_shingles", "shared").alias(
                f"set_{side}"
            )
            sets = members.select(F.col("text_no").alias(side), shingle_set)
            joined = lookup_join(joined, sets, [side], skew_like=pairs)
        a = F.col("set_a")
        b = F.col("set_b")
        overlap = F.col("overlap")
        union_size = a["n_shingles"] + b["n_shingles"] - overlap
        return stored(
            joined.withColumn(
                "overlap", F.size(F.array_intersect(a["shared"], b["shared"]))
            )
            .filter(self._similar(overlap, a["n_shingles"], b["n_shingles"]))
            .select(a["component"], b["component"], overlap / union_size)
            .toDF("a", "b", "similarity")
        )

    def _similar(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, using exact integer arithmetic."""
        numerator, denominator = self._ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= (size_a + size_b) * numerator
        )

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def _group_members(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate members to one row per ``keys`` value. The keys must determine size and prefix."""
    grouped = members.groupBy(
        *keys, "n_shingles", F.size("shared").alias("n_shared"), "prefix"
    )
    return grouped.agg(F.min("text_no").alias("leader"))


def _build_postings(groups: DataFrame) -> DataFrame:
    """Explode each prefix into one row per ``shingle``.

    ``previous`` is the preceding shingle. ``left`` counts the shingles from this position onward.
    """

    def to_posting(shingle: Column, index: Column) -> Column:
        previous = F.get("prefix", index - 1).alias("previous")
        remaining = (F.col("n_shared") - index).alias("left")
        return F.struct(shingle.alias("shingle"), previous, remaining)

    return groups.select("*", F.inline(F.transform("prefix", to_posting))).drop(
        "prefix", "n_shared"
    )
