"""Near duplicates by a chosen-path join of shingle sets.

Two texts are linked when the Jaccard similarity of their sets of word shingles
reaches a threshold.  The join finds them in three steps:

1. *Trees.*  Each set is sketched by minimum hash values, which two sets share
   as often as they are similar.  Every tree sends a set down the paths of its
   chosen values.  Where a node is small, its sets are compared with each other
   by sketch; where it is large, it branches again by further values.  Several
   independent trees bring the recall to its target.  A large node of close
   copies, such as thousands of edits of one text, would not split; it becomes
   one group of candidates as a whole, so nothing is dropped at any size.
2. *Groups.*  Candidate links join sets into groups.  All links lie inside them.
3. *Confirmation.*  Within a group, sets are compared in full.  A large group is
   dealt in slices that share a few core members, so n copies cost about n.  Only
   members that no link ties to the core are then compared with all others, in
   blocks.

Equal sets count once, so a text copied a million times costs one entry.  A
shingle is represented by its 64-bit hash.
"""

from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.batches import keep, map_batches
from carteira.llm.bit_map import bit_map, in_map
from carteira.operators.graph import connected_components

#: Values in a sketch, and the bytes that each takes there.
VALUES, WIDTH = 64, 2
#: Levels of a tree, and the branches a node has below the first.
LEVELS, BRANCHES = 4, 3
#: Sets in a node that are compared with each other; sets in a slice of a group,
#: the shingles these may have, and the members that all slices share.
NODE, SLICE, SLICE_SHINGLES, CORE = 2048, 512, 2_000_000, 48
#: A large node is close if this part of its sets' values repeat others, by the
#: first few values of their sketches; branching would not split it.
CLOSE, PROBES = 0.6, 4

_random = np.random.default_rng(20)
_XOR = _random.integers(0, 1 << 63, VALUES, dtype=np.uint64)
_TIMES = _random.integers(0, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a whole text.

    A-Z are lower-cased, ASCII white space separates words.  Fewer words than a
    shingle has are one shingle; no words give an empty set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    return np.unique(np.array([digest(joined[a:b]) for a, b in zip(starts, ends[-n:].tolist())], np.uint64))


def smallest_values(hashes: np.ndarray) -> np.ndarray:
    """The set's smallest value under each of the ``VALUES`` orders."""
    blocks = [((hashes[at:at + 4096, None] ^ _XOR) * _TIMES).min(axis=0) for at in range(0, len(hashes), 4096)]
    return np.min(blocks, axis=0)


def trees_for(recall: float, similarity: float) -> int:
    """Trees that find a pair of this similarity with probability ``recall``."""
    meets = similarity * (1 - (1 - similarity) ** BRANCHES) ** (LEVELS - 1)
    return ceil(log(1 - recall) / log(1 - meets))


def sketches(docs: DataFrame, shingle_words: int, trees: int) -> DataFrame:
    """(doc_id, n_shingles, digest, paths, sketch) of every text; the last three
    are null for an empty set."""
    def work(batches):
        for batch in batches:
            out = {"doc_id": batch["doc_id"], "n_shingles": [], "digest": [], "paths": [], "sketch": []}
            for text in batch["text"]:
                hashes = shingle_set(text, shingle_words)
                out["n_shingles"].append(len(hashes))
                if len(hashes):
                    values = smallest_values(hashes)
                    out["digest"].append(xxhash.xxh3_128_digest(hashes.tobytes()))
                    out["paths"].append((values[:trees] ^ np.arange(trees, dtype=np.uint64)).view(np.int64))
                    out["sketch"].append(values.astype(np.uint16).tobytes())
                else:
                    for name in ("digest", "paths", "sketch"):
                        out[name].append(None)
            yield out

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                       "doc_id long, n_shingles long, digest binary, paths array<long>, sketch binary", work)


def connected_parts(near: np.ndarray) -> list[np.ndarray]:
    """Members of every connected part of a graph given as a boolean matrix."""
    parts, left = [], np.ones(len(near), bool)
    for first in range(len(near)):
        if left[first]:
            reached = near[first] & left
            reached[first] = True
            while (wider := (near[reached].any(axis=0) & left) | reached).sum() > reached.sum():
                reached = wider
            left &= ~reached
            parts.append(np.flatnonzero(reached))
    return parts


def _near_sketches(nodes: DataFrame, least: int) -> DataFrame:
    """(src, dst): the sets of each node (``members``) that sketches connect."""
    def work(batches):
        for batch in batches:
            src, dst = [], []
            for members in batch["members"]:
                values = np.frombuffer(b"".join(m["sketch"] for m in members), np.uint16).reshape(-1, VALUES)
                near = np.stack([(values == row).sum(axis=1) >= least for row in values])
                for first, *others in connected_parts(near):
                    src += [members[first]["node"]] * len(others)
                    dst += [members[other]["node"] for other in others]
            yield {"src": src, "dst": dst}

    return map_batches(nodes.select("members"), "src long, dst long", work)


def _value(sketch: str, place) -> Column:
    return F.substr(sketch, (F.lit(place) if isinstance(place, int) else place) * WIDTH + 1, F.lit(WIDTH))


def judge_nodes(large: DataFrame) -> DataFrame:
    """(path, first, close) of every large node: its first set, and whether its
    sets have few different values, as close copies do."""
    different = sum(F.approx_count_distinct(_value("sketch", place)) for place in range(PROBES)) / PROBES
    return large.groupBy("path").agg(F.min("node").alias("first"),
                                     (different < (1 - CLOSE) * F.count("*")).alias("close"))


def candidate_links(spark: SparkSession, sets: DataFrame, trees: int, least: int) -> DataFrame:
    """(src, dst) that connect all sets (node, paths, sketch) likely to be near."""
    entries = sets.select(F.explode("paths").alias("path"), "node", "sketch")
    span = (VALUES - trees) // (LEVELS - 1)
    links = []
    for level in range(1, LEVELS + 1):
        crowded = keep(spark, entries.groupBy("path").count().where(F.col("count") > NODE).select("path"), "large-nodes")
        small = (entries.join(crowded, "path", "left_anti").groupBy("path")
                 .agg(F.collect_list(F.struct("node", "sketch")).alias("members")).where(F.size("members") > 1))
        links.append(keep(spark, _near_sketches(small, least), "sketch-links"))
        if crowded.isEmpty():
            break
        large = keep(spark, entries.join(crowded, "path"), "large-node-sets")
        large = large.join(keep(spark, judge_nodes(large), "judged-nodes"), "path")
        close = F.lit(True) if level == LEVELS else F.col("close")
        links.append(large.where(close).select(F.col("first").alias("src"), F.col("node").alias("dst")))
        # Each branch reads another value of the sketch, the same for a whole node.
        places = [F.pmod(F.xxhash64("path") + branch * (span // BRANCHES), F.lit(span)).cast("int")
                  + trees + span * (level - 1) for branch in range(BRANCHES)]
        children = F.array(*[F.xxhash64("path", F.lit(branch), _value("sketch", place))
                             for branch, place in enumerate(places)])
        entries = keep(spark, large.where(~close).select(F.explode(children).alias("path"), "node", "sketch"), "branches")
    return reduce(DataFrame.unionByName, links)


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs that share ``percent`` in a hundred of all their hashes.

    Shared hashes are counted through lists of the sets that hold each hash.
    """
    sizes = np.array([len(s) for s in sets])
    _, number, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    owner, number = owner[holders[number] > 1], number[holders[number] > 1]
    lists = np.split(owner[np.argsort(number, kind="stable")], np.cumsum(holders[holders > 1])[:-1])
    place = np.cumsum(holders > 1) - 1
    near = np.eye(len(sets), dtype=bool)
    bounds = np.searchsorted(owner, np.arange(len(sets) + 1))
    for one in range(len(sets)):
        found = [lists[place[n]] for n in number[bounds[one]:bounds[one + 1]]]
        if found:
            shared = np.bincount(np.concatenate(found), minlength=len(sets))
            near[one] |= 100 * shared >= percent * (sizes[one] + sizes - shared)
    return near


def _join_slice(shingle_words: int, percent: int):
    """Links that connect the members of one slice; ``open`` marks those that
    nothing ties to the main part of its core."""
    def work(table: pa.Table) -> pa.Table:
        rows, sets, core = table.select(["node", "digest", "core", "text"]).to_pydict(), {}, set()
        for node, digest, is_core, text in zip(rows["node"], rows["digest"], rows["core"], rows["text"]):
            if node not in sets:
                hashes = shingle_set(text, shingle_words)
                # A repeated doc_id brings other texts along.
                if xxhash.xxh3_128_digest(hashes.tobytes()) != digest:
                    continue
                sets[node] = hashes
            if is_core:
                core.add(node)
        nodes = np.array(sorted(sets), dtype=np.int64)
        near = linked_sets([sets[node] for node in nodes.tolist()], percent) if sets else np.empty((0, 0), bool)
        # Every slice holds the same core and so agrees on its main part.
        inner = np.flatnonzero(np.isin(nodes, list(core)))
        main = max((inner[part] for part in connected_parts(near[np.ix_(inner, inner)])), key=len, default=[-1])[0]
        first, is_open = np.empty(len(nodes), np.int64), np.empty(len(nodes), bool)
        for part in connected_parts(near):
            first[part], is_open[part] = nodes[part[0]], main not in part
        same = {name: pa.array([table[name][0].as_py()] * len(nodes), pa.int64()) for name in ("group", "slices")}
        return pa.table({"src": nodes, "dst": first, "open": is_open} | same)

    return work


LINKS = "src long, dst long, open boolean, `group` long, slices long"


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, text) of the documents whose id may be in ``ids``; a map of fixed size
    keeps most others out of the join that follows."""
    wanted = bit_map(ids.select(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))

    def run(batches):
        for batch in batches:
            keys = ["" if i is None else str(i) for i in batch["id"].to_pylist()]
            yield batch.filter(pa.array(in_map(wanted, [key.encode() for key in keys])))

    return docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).mapInArrow(
        run, "id long, text string")


def confirmed_links(spark: SparkSession, docs: DataFrame, sets: DataFrame, groups: DataFrame,
                    shingle_words: int, percent: int) -> DataFrame:
    """(src, dst) connecting exactly the sets that full comparison links, within
    ``groups`` (node, component)."""
    members = keep(spark, sets.select("node", "digest", "doc_id", "n_shingles").join(
        groups.withColumnRenamed("component", "group"), "node"), "candidates")
    sizes = members.groupBy("group").agg(F.count("*").alias("size"), F.greatest(
        F.ceil(F.count("*") / SLICE), F.ceil(F.sum("n_shingles") / SLICE_SHINGLES)).alias("slices"))
    members = keep(spark, _texts_of(docs, members).join(members.join(sizes, "group"), F.col("id").eqNullSafe(F.col("doc_id")))
                   .withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
                   .select("group", "slices", "slice", "size", "node", "digest", "text"), "candidate-texts")
    core = (F.col("slices") > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), "size") < CORE)
    every_slice = F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)
    join_slice = _join_slice(shingle_words, percent)
    dealt = members.withColumn("core", core).withColumn(
        "slice", F.explode(F.when(F.col("core"), every_slice).otherwise(F.array("slice"))))
    links = keep(spark, dealt.groupBy("group", "slice").applyInArrow(join_slice, LINKS), "slice-links")
    # The rest of a large group: members apart from its core meet all others.
    apart = links.where("open and slices > 1").select(F.col("src").alias("node"), "group").distinct()
    blocks = apart.groupBy("group").agg(F.ceil(F.count("*") / SLICE).alias("blocks"))
    rest = keep(spark, members.join(blocks, "group"), "divided-groups")
    every_block = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    units = (rest.withColumn("block", F.explode(every_block)).unionByName(
        rest.join(apart, ["group", "node"], "left_semi").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("slice", F.explode(every_slice))).withColumn("core", F.lit(False)))
    more = units.groupBy("group", "slice", "block").applyInArrow(join_slice, LINKS)
    return links.unionByName(more).where("src <> dst").select("src", "dst")


def near_duplicate_sets(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                        recall: float = 0.99999) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Texts are linked when their sets share at least ``percent`` in a hundred of
    all their shingles; ``recall`` is the chance that a pair just at that limit
    is found.  ``component_id`` is the smallest doc_id that links reach, the
    document's own if there are none.  Null texts and texts without words have
    empty sets, which are linked with nothing.  Repeated rows stay repeated; a
    null doc_id never names a group.  Other columns are ignored.
    """
    similarity = percent / 100
    trees = trees_for(recall, similarity)
    marked = keep(spark, sketches(docs, shingle_words, trees), "sketches")
    sets = keep(spark, marked.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("paths").alias("paths"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    # Five deviations below the expected number of equal values.
    least = int(VALUES * similarity - 5 * (VALUES * similarity * (1 - similarity)) ** 0.5)
    groups = connected_components(candidate_links(spark, sets, trees, least))
    linked = connected_components(confirmed_links(spark, docs, sets, groups, shingle_words, percent))
    named = keep(spark, sets.select("node", "digest", "doc_id").join(linked, "node"), "linked-sets")
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = (sets.select("digest", "node", F.col("doc_id").alias("first"))
              .join(named.select("node", "component").join(names, "component"), "node", "left")
              .select("digest", F.coalesce("component_id", "first").alias("component_id")))
    return marked.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
