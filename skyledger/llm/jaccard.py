"""Exact Jaccard similarity self-join of documents on their word shingles.

Documents with identical shingle sets are represented by the one with the smallest id.
Representatives are indexed by :mod:`~skyledger.llm.signatures`, and candidate pairs are verified
against their full texts. Rows with a null id are dropped, and duplicate ids keep the maximum text.
A text that is null or has no words has no shingles and matches nothing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    least,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from skyledger.llm.arrays import split_batches
from skyledger.llm.frames import build_key_filter, deduplicate_by_key
from skyledger.llm.shingles import (
    assign_block,
    summarise_shingle_sets,
    estimate_partition_count,
    find_shared_shingles,
    shingle_sets,
)
from skyledger.llm.signatures import SIGNATURE_SCHEMA, compute_block_signatures
from skyledger.operators.components import connected_components
from skyledger.operators.plan_shaping import join_skewed
from skyledger.scratch import materialise

# Number of probes per signature in the first pass, sampled from outside its largest group.
# Also the factor by which that number grows in each later pass.
_TURNS = 32


def cluster_similar_documents(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Cluster documents into connected components of pairs with similarity >= ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``original_id`` (the smallest id with the same shingle set). The components match those of the
    full self-join, but documents already in the same component are not compared, so a large
    component costs about one comparison per member.
    """
    index = _Index.build(documents, threshold, width)
    labels = _label_components(index.verify(_find_leader_candidates(index.signed)))
    entries = _explode_prefixes(
        _relabel_groups(index.signed.withColumn("group", col("doc_id")), labels)
    )
    members = _relabel_groups(
        index.members.withColumn("group", col("original_id")), labels
    )

    probe_budget = _TURNS
    while not (entries := materialise(index.contested(entries), "contested")).isEmpty():
        is_probe = (col("group") != col("largest")) & (
            pmod(xxhash64("doc_id"), col("outsiders")) < probe_budget
        )
        edges = index.verify(index.candidates(entries.where(is_probe), entries))
        entries = entries.where(~is_probe).drop("largest", "outsiders")
        if not edges.isEmpty():
            labels = _label_components(
                edges.selectExpr("group AS doc_id", "other_group AS other_id")
            )
            entries = _relabel_groups(entries, labels)
            members = _relabel_groups(members, labels)
        probe_budget *= _TURNS
    return members.selectExpr(
        "doc_id", "n_shingles", "group AS component_id", "original_id"
    )


def find_similar_pairs(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    The pairs have ``doc_id`` < ``other_id`` and their ``similarity``; the members have ``doc_id``,
    ``n_shingles`` and ``original_id``. The pair count is quadratic in the size of a near-duplicate
    cluster, so use :func:`cluster_similar_documents` for deduplication.
    """
    index = _Index.build(documents, threshold, width)
    entries = _explode_prefixes(index.signed.withColumn("group", col("doc_id")))
    similar_pairs = index.verify(index.candidates(entries, entries))
    return similar_pairs.select("doc_id", "other_id", "similarity"), index.members


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster, plus all rows with a null id.

    If several rows share that id, one with the maximum text is chosen deterministically.
    """
    clusters = cluster_similar_documents(documents, threshold, width)
    ids_to_drop = materialise(
        clusters.where("doc_id != component_id").select("doc_id"), "duplicates"
    )
    doc_id = col("doc_id").cast("long")
    repeated_ids = documents.groupBy(doc_id).count().where("count > 1").drop("count")
    maybe_duplicate = doc_id.isNotNull() & build_key_filter(
        ids_to_drop.union(repeated_ids)
    )(doc_id)
    deduped = documents.where(maybe_duplicate).join(ids_to_drop, "doc_id", "left_anti")
    deduped = deduped.select("doc_id", struct("*").alias("row")).groupBy("doc_id")
    deduped = deduped.agg(
        max_by("row", struct("row.text", to_json("row"))).alias("row")
    )
    return documents.where(~maybe_duplicate).unionByName(deduped.select("row.*"))


@dataclass(frozen=True)
class _Index:
    """Signature index over a corpus, used to generate and verify candidate pairs."""

    texts: DataFrame
    members: DataFrame
    signed: DataFrame
    threshold: Fraction
    width: int

    @classmethod
    def build(cls, documents: DataFrame, threshold: float, width: int) -> "_Index":
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError("the threshold must be in (0, 1] and the width positive")
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        texts = deduplicate_by_key(documents, "doc_id", "text")
        summaries = materialise(summarise_shingle_sets(texts, width), "shingle-sets")
        min_ids = (
            summaries.where("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"))
        )
        members = join_skewed(
            summaries.drop("crowded"), min_ids, ["digest"], "left"
        ).selectExpr("doc_id", "n_shingles", "coalesce(first, doc_id) AS original_id")
        members = materialise(members, "members")

        num_blocks = estimate_partition_count(summaries)
        representatives = members.where("doc_id = original_id")
        sizes = representatives.withColumn("block", assign_block("doc_id", num_blocks))
        shared_shingles = find_shared_shingles(texts, summaries, width, num_blocks)
        by_block = sizes.groupBy("block").cogroup(shared_shingles.groupBy("block"))
        signatures = by_block.applyInArrow(
            lambda a, b: compute_block_signatures(exact_threshold, a, b),
            SIGNATURE_SCHEMA,
        )
        return cls(
            texts,
            members,
            materialise(signatures, "signatures"),
            exact_threshold,
            width,
        )

    def suffices(self, overlap: Column, size_sum: Column) -> Column:
        """Return whether two sets with this overlap and sum of sizes meet the Jaccard threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= size_sum * numerator

    def contested(self, entries: DataFrame) -> DataFrame:
        """Return entries whose signature spans several groups and that can meet the threshold.

        Adds the signature's ``largest`` group and ``outsiders``, the number of its entries outside
        that group. Every pair left to check includes at least one such entry.
        """
        group_stats = entries.groupBy("signature", "group").agg(
            count("*").alias("held"), F.min("size").alias("size")
        )
        signature_stats = group_stats.groupBy("signature").agg(
            max_by("group", "held").alias("largest"),
            (F.sum("held") - F.max("held")).alias("outsiders"),
            F.min("size").alias("smallest"),
        )
        signature_stats = materialise(
            signature_stats.where("outsiders > 0"), "contests"
        )
        can_match = self.suffices(col("reach"), col("size") + col("smallest"))
        return (
            entries.join(signature_stats, "signature").where(can_match).drop("smallest")
        )

    def candidates(self, probes: DataFrame, entries: DataFrame) -> DataFrame:
        """Return distinct cross-group pairs that share a signature and can meet the threshold."""
        left, right = (
            side.select(
                "signature", struct("doc_id", "group", "size", "reach").alias(name)
            )
            for side, name in ((probes, "one"), (entries, "other"))
        )
        can_match = self.suffices(
            least("one.reach", "other.reach"), expr("one.size + other.size")
        )
        return (
            left.join(right, "signature")
            .where(can_match & expr("one.group != other.group"))
            .selectExpr("least(one, other) AS one", "greatest(one, other) AS other")
            .select("one.doc_id", "one.group", "other.doc_id", "other.group")
            .toDF("doc_id", "group", "other_id", "other_group")
            .distinct()
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the ``doc_id``/``other_id`` pairs that meet the threshold, with their ``similarity``."""
        with_texts = pairs = materialise(pairs, "candidates")
        # Leader ids are hot keys. Joining on them second makes the skewed partitions big enough to split.
        for join_key, text_col in (("doc_id", "text"), ("other_id", "other_text")):
            candidate_texts = self.texts.where(
                build_key_filter(pairs.select(join_key))("doc_id")
            )
            with_texts = with_texts.join(
                candidate_texts.toDF(join_key, text_col), join_key
            )
        overlaps = with_texts.select(*pairs.columns, "text", "other_text").mapInArrow(
            partial(_compute_similarities, self.width),
            f"{pairs.schema.toDDL()}, overlap long, sizes long",
        )
        matches = overlaps.where(self.suffices(col("overlap"), col("sizes")))
        matches = matches.selectExpr(
            *pairs.columns, "overlap / (sizes - overlap) AS similarity"
        )
        return materialise(matches, "links")


def _explode_prefixes(signatures: DataFrame) -> DataFrame:
    return signatures.select("*", inline("prefix")).drop("prefix")


def _find_leader_candidates(signatures: DataFrame) -> DataFrame:
    """Pair each document with one likely match: the leader of a signature it shares.

    A signature's leader is the document with the highest ratio of overlap bound (``reach``) to size.
    """
    entries = _explode_prefixes(signatures)
    leaders = entries.groupBy("signature").agg(
        max_by(
            "doc_id", expr("reach / size - pmod(xxhash64(doc_id), 1000000) * 1e-12")
        ).alias("other_id"),
        count("*").alias("holders"),
    )
    candidates = join_skewed(entries, leaders.where("holders > 1"), ["signature"])
    candidates = candidates.where("doc_id != other_id").groupBy("doc_id")
    return candidates.agg(max_by("other_id", "holders").alias("other_id"))


def _label_components(edges: DataFrame) -> DataFrame:
    """Map each edge endpoint (``group``) to the smallest id in its connected component (``merged``)."""
    nodes = connected_components(edges.selectExpr("other_id AS src", "doc_id AS dst"))
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("merged"))
    labels = join_skewed(nodes, min_ids, ["component"]).selectExpr(
        "node AS group", "merged"
    )
    return materialise(labels, "labels")


def _relabel_groups(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = df.join(labels, "group", "left")
    return labelled.withColumn("group", coalesce("merged", "group")).drop("merged")


def _compute_similarities(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(split_batches(batches), "other_text"):
        texts = pa.concat_arrays(
            [batch["text"], batch["other_text"]]
        ).dictionary_encode()
        sets = shingle_sets(texts.dictionary, width)
        pairs = [
            (sets[a], sets[b]) for a, b in texts.indices.to_numpy().reshape(2, -1).T
        ]
        overlaps = pa.array(
            len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs
        )
        size_sums = pa.array(len(a) + len(b) for a, b in pairs)
        pair_keys = batch.drop_columns(["text", "other_text"])
        yield pair_keys.append_column("overlap", overlaps).append_column(
            "sizes", size_sums
        )
