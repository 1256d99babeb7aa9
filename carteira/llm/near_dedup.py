"""Near duplicates by SimHash fingerprints.

A fingerprint holds 64 bits, one majority vote per bit over the hashes of a
text's word shingles.  Two fingerprints are linked when at most ``max_bits``
bits differ, and documents that links connect form one group.

Links come from an inverted index over (byte position, byte value).  With at
most d differing bits, a linked pair agrees in at least 8 - d of its eight
positional bytes.  A list per single byte would hold 1/256 of all documents,
so the index is keyed by each set of 8 - d positions with the bytes found
there: a pair shares a list exactly when its tally reaches that minimum.  A
list then holds at most 256**d different fingerprints, however many documents
there are.  Pairs in a list are tallied and verified bit by bit, and only
links leave it.

Equal fingerprints are merged before the index is built, so a text copied a
million times costs one entry.
"""

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.batches import keep, map_batches
from carteira.operators.graph import connected_components

SEED = 42
LOW_BITS = np.uint64(0x0101010101010101)
#: Hashes voted on at a time; one byte-sized counter holds 255 votes.
VOTES = 255
BLOCK = 1024 * VOTES


def _add_votes(hashes: np.ndarray, counts: np.ndarray) -> None:
    """Add how many hashes have each bit set; eight counters share a word."""
    whole = np.zeros(-(-len(hashes) // VOTES) * VOTES, dtype=np.uint64)
    whole[:len(hashes)] = hashes
    rows = whole.reshape(-1, VOTES)
    for bit in range(8):
        sums = ((rows >> np.uint64(bit)) & LOW_BITS).sum(axis=1, dtype=np.uint64)
        counts[bit::8] += sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint of a text as an unsigned 64-bit number.

    A-Z are lower-cased, ASCII white space separates words.  A text with fewer
    words than a shingle is one shingle; a null text or one without words has
    the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:n]
    ends = ends[-n:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        _add_votes(np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=np.uint64), counts)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, numbers: list[str] | None = None) -> DataFrame:
    """(doc_id, bits): each document's fingerprint as a signed long, with the
    columns ``numbers`` of longs."""
    names = ["doc_id", *(numbers or [])]

    def work(batches):
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield {name: batch[name] for name in names} | {"bits": found.view(np.int64)}

    return map_batches(docs.select(*[F.col(name).cast("long") for name in names], F.col("text").cast("string")),
                       ", ".join(f"{name} long" for name in [*names, "bits"]), work)


def _byte(bits: Column, position: int) -> Column:
    return F.shiftrightunsigned(bits, 8 * position).bitwiseAND(F.lit(255))


def links(nodes: DataFrame, max_bits: int = 2) -> DataFrame:
    """(src, dst) of nodes (node, bits; bits unique) at most ``max_bits`` apart."""
    if not 0 < max_bits < 8:
        raise ValueError("max_bits must be from 1 to 7")
    least = 8 - max_bits
    keys = F.array(*[
        F.struct(F.lit(number).alias("positions"),
                 sum((F.shiftleft(_byte(F.col("bits"), p), 8 * i) for i, p in enumerate(chosen)),
                     F.lit(0).cast("long")).alias("bytes"))
        for number, chosen in enumerate(combinations(range(8), least))])
    entry = F.struct("bits", "node").alias("entry")
    lists = (nodes.select(F.explode(keys).alias("key"), entry)
             .groupBy("key").agg(F.collect_list("entry").alias("entries"))
             .where(F.size("entries") > 1))

    def linked(a: Column, b: Column) -> Column:
        tally = sum((F.when(_byte(a.bits, p) == _byte(b.bits, p), 1).otherwise(0) for p in range(8)),
                    F.lit(0))
        return ((a.node < b.node) & (tally >= least)
                & (F.bit_count(a.bits.bitwiseXOR(b.bits)) <= max_bits))

    pairs = (lists.select(F.explode("entries").alias("a"), "entries")
             .select(F.col("a.node").alias("src"),
                     F.explode(F.filter("entries", lambda b: linked(F.col("a"), b))).alias("b")))
    return pairs.select("src", F.col("b.node").alias("dst")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id of the group, the document's own if
    nothing is linked to it.  Null texts and texts without words share the
    fingerprint 0.  Repeated rows stay repeated; a row with a null doc_id is
    returned in the group of its fingerprint but never names one, so a group of
    such rows alone has a null component_id.  Other columns are ignored.
    """
    marked = keep(spark, fingerprints(docs, shingle_words), "fingerprints")
    nodes = keep(spark, marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    groups = connected_components(links(nodes.where("node is not null"), max_bits))
    classes = nodes.join(groups, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return (marked.join(classes, "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))


def keep_first_of_group(spark: SparkSession, docs: DataFrame, shingle_words: int = 3,
                        max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for every group: that with the smallest doc_id.

    A null doc_id comes last.  Of rows with equal or null doc_ids one stays;
    which of them is open.
    """
    # Every row has a number of its own, written down so that it stays the same.
    rows = keep(spark, docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")),
                "numbered-documents")
    marked = keep(spark, fingerprints(rows.select("row", "doc.doc_id", "doc.text"), shingle_words, ["row"]),
                  "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    nodes = keep(spark, marked.groupBy("bits").agg(F.min("row").alias("node"), F.min(place).alias("first")),
                 "fingerprint-nodes")
    groups = connected_components(links(nodes, max_bits))
    grouped = nodes.join(groups, "node", "left").select(
        "bits", "first", F.coalesce("component", "node").alias("group"))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("kept"))
    kept = grouped.join(firsts, "group").select("bits", F.col("kept.row").alias("kept"))
    copies = keep(spark, marked.join(kept, "bits").where("row <> kept").select("row"), "near-copies")
    return rows.join(copies, "row", "left_anti").select("doc.*")
