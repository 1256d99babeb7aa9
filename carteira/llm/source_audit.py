"""How far the sources of each language differ in their use of words.

The vocabulary of a language holds the terms found in at least a given number of
its documents.  Most distinct terms are rarer, so they are discarded by prefix:
documents are counted for the first bytes of every term, prefixes found in too few
documents are dropped with all terms that begin with them, and only the others are
extended.  A term that is complete at some length and still common enough is kept.
Surviving prefixes reach the next pass as a bit map of fixed size; where two share
a bit, a term may be counted in vain, but never lost.

Shares are scaled to a thousand million and all arithmetic on them is in whole
numbers.
"""

from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carteira.llm.batches import keep, map_batches
from carteira.llm.bit_map import BITS, bit_map, in_map

#: ASCII characters but letters part terms.
LETTER_BYTES = bytes(b if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))
#: Bytes of the first prefixes; every pass doubles them.
FIRST_LENGTH = 6
#: Bits of the map of survivors, as a power of two.
MAP_BITS = BITS
#: Counters a task holds before it passes them on.
HELD = 500_000
#: Sources and terms that are compared in one piece.
SOURCES, TERMS = 64, 16_384
SCALE = 1_000_000_000


def terms_of(text: str) -> list[bytes]:
    """All terms of a whole text: runs of letters and characters beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").lower().translate(LETTER_BYTES).split()


def _marked(lang: str, terms: list[bytes]) -> list[bytes]:
    """Terms as keys of a bit map for all languages."""
    head = lang.encode("utf-8", "surrogatepass") + b"\0"
    return [head + term for term in terms]


def _map_of(terms: DataFrame, column: str) -> np.ndarray:
    return bit_map(terms.select(F.concat(F.encode("lang", "UTF-8"), F.lit(b"\0"), column)), MAP_BITS)


def _count_prefixes(docs: DataFrame, shorter: int, length: int, alive: np.ndarray | None) -> DataFrame:
    """(lang, key, more, n): documents with each term of ``shorter`` + 1 to ``length``
    bytes, and with longer terms (``more``) by their first ``length`` bytes."""
    def flush(counted):
        out = {"lang": [], "key": [], "more": [], "n": []}
        for lang, counter in counted.items():
            keys = list(counter)
            if alive is not None:
                held = in_map(alive, _marked(lang, [key[:shorter] for key in keys]))
                keys = [key for key, is_held in zip(keys, held) if is_held]
            out["lang"] += [lang] * len(keys)
            out["key"] += [key[:length] for key in keys]
            out["more"] += [len(key) > length for key in keys]
            out["n"] += [counter[key] for key in keys]
        counted.clear()
        return out

    def work(batches):
        counted = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                # A longer term leaves its prefix and a mark that no term contains.
                counted[lang].update({term if len(term) <= length else term[:length] + b"\0"
                                      for term in set(terms_of(text)) if len(term) > shorter})
                if len(counted[lang]) > HELD:
                    yield flush(counted)
        yield flush(counted)

    return (map_batches(docs.select("lang", "text"), "lang string, key binary, more boolean, n long", work)
            .groupBy("lang", "key", "more").agg(F.sum("n").alias("n")))


def vocabulary(spark: SparkSession, docs: DataFrame, least_docs: int) -> DataFrame:
    """(lang, term) of every term found in ``least_docs`` documents of its language."""
    kept, shorter, length, alive = [], 0, FIRST_LENGTH, None
    while True:
        common = keep(spark, _count_prefixes(docs, shorter, length, alive).where(F.col("n") >= least_docs), "prefixes")
        kept.append(common.where("not more").select("lang", F.col("key").alias("term")))
        longer = common.where("more")
        if longer.isEmpty():
            return reduce(DataFrame.unionByName, kept)
        alive, shorter, length = _map_of(longer, "key"), length, 2 * length


def _count_terms(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, source, term, count) for the terms of ``words`` (lang, term)."""
    wanted = _map_of(words, "term")

    def flush(counted):
        out = {"lang": [], "source": [], "term": [], "count": []}
        for (lang, source), counter in counted.items():
            terms = list(counter)
            terms = [term for term, held in zip(terms, in_map(wanted, _marked(lang, terms))) if held]
            out["lang"] += [lang] * len(terms)
            out["source"] += [source] * len(terms)
            out["term"] += terms
            out["count"] += [counter[term] for term in terms]
        counted.clear()
        return out

    def work(batches):
        counted = defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                counted[lang, source].update(terms_of(text))
            if sum(map(len, counted.values())) > HELD:
                yield flush(counted)
        yield flush(counted)

    return (map_batches(docs, "lang string, source string, term binary, count long", work)
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"))
            .join(words, ["lang", "term"], "left_semi"))


def share(count: str, total: str) -> Column:
    """One more than the scaled share of ``count`` + 1 in ``total``."""
    return F.expr(f"1 + ({SCALE}BD * ({count} + 1)) div greatest({total}, 1)")


def distance(p: str, q: str) -> Column:
    """Squared difference of two shares over the second, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _compare_sources(table: pa.Table) -> pa.Table:
    """Summed distances of all pairs of sources over the terms of one piece."""
    source, p = table["number"].to_numpy(), table["p"].to_numpy()
    term = table["term"].combine_chunks().dictionary_encode()
    numbers, row = np.unique(source, return_inverse=True)
    column = term.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    n_terms = len(term.dictionary)
    shares = np.zeros((len(numbers), n_terms), np.int64)
    # Rows without a term hold the share of a term that the source lacks.
    shares[row[column < 0]] = p[column < 0, None]
    shares[row[column >= 0], column[column >= 0]] = p[column >= 0]
    sums = np.stack([((one - shares) ** 2 // shares).sum(axis=1) for one in shares])
    one, other = np.nonzero(~np.eye(len(numbers), dtype=bool))
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    # Pairs inside one block belong to the piece of that block alone.
    apart = (numbers[one] // SOURCES != numbers[other] // SOURCES) | (low == high)
    one, other = one[apart], other[apart]
    lang = pa.array([table["lang"][0].as_py()] * len(one), pa.string())
    return pa.table({"lang": lang, "number": numbers[one], "other": numbers[other], "value": sums[one, other],
                     "n_terms": np.full(len(one), n_terms, np.int64)})


def pair_distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, source, item, value) for all ordered pairs of a language's sources."""
    blocks = F.floor((F.col("n_sources") - 1) / SOURCES)
    chunks = F.floor(F.col("n_kept") / TERMS) + 1
    block = F.floor(F.col("number") / SOURCES)
    held = counts.select("lang", "number", "term", "p", blocks.alias("last"), block.alias("block"),
                         F.pmod(F.xxhash64("term"), chunks).alias("chunk"))
    lacking = groups.where("n_kept > 0").select(
        "lang", "number", F.lit(None).cast("binary").alias("term"), F.col("p_lacking").alias("p"), blocks.alias("last"),
        block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("chunk"))
    pieces = (held.unionByName(lacking).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
              .select("lang", "number", "term", "p", "chunk", F.least("block", "with").alias("low"),
                      F.greatest("block", "with").alias("high")))
    sums = (pieces.groupBy("lang", "low", "high", "chunk")
            .applyInArrow(_compare_sources, "lang string, number long, other long, value long, n_terms long")
            .groupBy("lang", "number", "other").agg(F.sum("value").alias("value"), F.sum("n_terms").alias("n_terms")))
    others = groups.select("lang", F.col("number").alias("other"), F.col("source").alias("item"),
                           F.col("p_lacking").alias("q_lacking"))
    # Terms that neither source has differ by the same amount each.
    neither = (F.col("n_kept") - F.coalesce("n_terms", F.lit(0))) * distance("p_lacking", "q_lacking")
    return (groups.join(others, "lang").where("number <> other").join(sums, ["lang", "number", "other"], "left")
            .select("lang", "source", "item", (F.coalesce("value", F.lit(0)) + neither).alias("value")))


def audit_sources(spark: SparkSession, docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of each language.

    Part ``pair`` ranks the other sources by how far their use of all kept terms
    differs; part ``term`` ranks the source's ``top_terms`` most over-used terms
    against the language as a whole.  Null text, lang and source count as empty.
    Every row is a document, repeated ones too.  A source without terms is compared
    like any other; a language without kept terms has distances of 0.  Equal values
    are ranked by item.  Other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    words = keep(spark, vocabulary(spark, docs, least_docs), "vocabulary")
    counts = keep(spark, _count_terms(docs, words), "term-counts")
    of_lang = Window.partitionBy("lang")
    groups = keep(spark, (
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("count").alias("n")), ["lang", "source"], "left")
        .join(words.groupBy("lang").agg(F.count("*").alias("n_kept")), "lang", "left")
        .fillna(0, ["n", "n_kept"])
        .withColumn("total", F.col("n") + F.col("n_kept"))
        .withColumn("lang_total", F.sum("n").over(of_lang) + F.col("n_kept"))
        .withColumn("p_lacking", share("0", "total"))
        .withColumn("n_sources", F.count("*").over(of_lang))
        .withColumn("number", F.row_number().over(of_lang.orderBy("source")).cast("long") - 1)), "sources")
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", share("count", "total"))
    whole = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    over_used = (shares.join(whole, ["lang", "term"]).withColumn("q", share("lang_count", "lang_total"))
                 .where("p > q").select("lang", "source", F.col("term").cast("string").alias("item"),
                                        distance("p", "q").alias("value")))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pair_distances(groups, shares).withColumns({"part": F.lit("pair"), "rank": place})
    terms = over_used.withColumns({"part": F.lit("term"), "rank": place}).where(F.col("rank") <= top_terms)
    return pairs.select(*columns).unionByName(terms.select(*columns))
