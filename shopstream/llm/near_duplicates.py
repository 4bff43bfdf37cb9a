"""Groups of documents whose five-word shingles overlap by 80 percent or more.

A grouped prefix join.  A document's prefix is its 64 smallest shingle hashes.
Documents with the same prefix and number of shingles form one group, so
thousands of copies cost as much as one.  Two documents that share four fifths
of their shingles share about as much of their prefixes: the chance that a
linked pair shares under 28 of 64 is below one in a thousand million, less
than that of a text being lost to a hash collision over a large corpus.

So a group stays only if 28 of its 64 prefix hashes also occur in other groups, which
drops ordinary text and documents that merely quote a well-known passage.
The rarest hashes of the groups that stay connect them to neighbourhoods; the
groups of a neighbourhood are then expanded to their distinct shingle sets and
compared exactly.  A neighbourhood too large for one task is cut into blocks
and every pair of blocks is compared; tasks return a spanning set of links,
not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import components
from shopstream.llm.shingles import shingle_hashes
from shopstream.llm.storage import stored

PREFIX = 64
PREFIX_SHARED = 28
# Shingles that one comparison task holds per block.
BLOCK_SHINGLES = 2**19


def near_duplicates(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document with the component of near copies it belongs to.

    Reads ``doc_id`` (BIGINT) and ``text`` and returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by
    links.  Documents link when ``100 * shared >= 80 * joint`` shingles.  A
    null or blank text has no shingles and links with nothing.  Repeated rows
    come back once each; a row without ``doc_id`` comes back without component.
    """
    texts = docs.select("doc_id", "text")
    signed = stored(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_hash long, prefix array<long>")
                    .withColumn("group_id", F.xxhash64("n_shingles", "prefix")))
    members = signed.where("n_shingles > 0 and doc_id is not null")
    classes = members.groupBy("group_id", "set_hash").agg(F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("size"))
    near = _neighbourhoods(members.select("group_id", "prefix").dropDuplicates(["group_id"]))
    # A group may itself hold different texts, whose edits lie outside the prefix.
    placed = classes.join(near, "group_id", "left").withColumn("near_id", F.coalesce("near_id", "group_id"))
    found = components(_verified(texts, placed, block_shingles))
    labelled = classes.join(found, F.col("node") == F.col("class_id"), "left").select(
        "group_id", "set_hash", F.coalesce("component", "class_id").alias("component_id")
    )
    return (
        signed.drop("prefix")
        .join(labelled, ["group_id", "set_hash"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, order-free hash and prefix of every document's shingle set."""
    for batch in batches:
        sizes, totals, prefixes = [], [], []
        for text in batch.column("text"):
            found = shingle_hashes(text.as_py())
            sizes.append(len(found))
            totals.append(int(np.bitwise_xor.reduce(found * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)) if len(found) else 0)
            prefixes.append(found[:PREFIX].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_hash", "prefix"],
        )


def _neighbourhoods(groups: DataFrame) -> DataFrame:
    """``group_id`` and ``near_id`` of the groups that may have a partner.

    The rarest shared hashes of a group decide: with ``need`` hashes in common,
    two groups meet in the first ``shared - need + 1`` of either.
    """
    need = F.ceil(F.size("prefix") * F.lit(PREFIX_SHARED / PREFIX))
    tokens = groups.select("group_id", need.alias("need"), F.explode("prefix").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("groups"), F.min("group_id").alias("hub")).where("groups > 1")
    ranked = (
        tokens.join(shared, "token")
        .groupBy("group_id", "need")
        .agg(F.sort_array(F.collect_list(F.struct("groups", "token", "hub"))).alias("shared"))
        .where("size(shared) >= need")
    )
    meeting = F.slice("shared", F.lit(1), (F.size("shared") - F.col("need") + 1).cast("int"))
    links = stored(ranked.select(F.col("group_id").alias("a"), F.explode(meeting["hub"]).alias("b")).distinct())
    near = components(links)
    return links.select(F.col("a").alias("group_id")).distinct().join(near, F.col("group_id") == F.col("node")).select("group_id", F.col("component").alias("near_id"))


def _verified(texts: DataFrame, candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct shingle sets, enough to connect every component."""
    candidates = stored(candidates.select("class_id", "size", "near_id"))
    sizes = candidates.groupBy("near_id").agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    blocks = F.ceil(F.col("total") / F.lit(block_shingles)).cast("int")
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    placed = candidates.join(sizes.select("near_id", blocks.alias("blocks")), "near_id").select("class_id", "near_id", "blocks", own.alias("own"))
    # With several blocks, a set meets every other block; pairs inside a block come along with each.
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))))
    return (
        texts.join(placed, texts.doc_id == placed.class_id)
        .select("class_id", "near_id", "blocks", "own", "text")
        .mapInArrow(_shingle_sets, "class_id long, near_id long, blocks int, own int, shingles array<long>")
        .withColumn("other", other)
        .withColumns({"left": F.least("own", "other"), "right": F.greatest("own", "other")})
        .select("near_id", "left", "right", "class_id", "shingles")
        .groupBy("near_id", "left", "right")
        .applyInPandas(_links, "a long, b long")
    )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, batch.num_rows, 500):
            rows = batch.slice(part, 500)
            sets = [shingle_hashes(text.as_py()).view(np.int64) for text in rows.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(name) for name in ("class_id", "near_id", "blocks", "own")), pa.array(sets, pa.list_(pa.int64()))],
                ["class_id", "near_id", "blocks", "own", "shingles"],
            )


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Compare all sets of one block pair; return the links of a spanning forest."""
    rows = rows.drop_duplicates("class_id")
    ids = rows["class_id"].to_numpy()
    sizes = rows["shingles"].map(len).to_numpy()
    tokens, codes = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True)
    owners = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(codes, kind="stable")
    holders, first = owners[order], np.searchsorted(codes[order], np.arange(len(tokens) + 1))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    root = np.arange(len(ids))
    found = []
    for i in range(len(ids)):
        own = codes[starts[i] : starts[i + 1]]
        lengths = first[own + 1] - first[own]
        places = np.repeat(first[own] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
        shared = np.bincount(holders[places], minlength=len(ids))
        linked = np.flatnonzero(100 * shared >= 80 * (sizes + sizes[i] - shared))
        for j in linked[np.unique(root[linked], return_index=True)[1]]:
            if root[j] != root[i]:
                found.append((ids[i], ids[j]))
                root[root == root[j]] = root[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
