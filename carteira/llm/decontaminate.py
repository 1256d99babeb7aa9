"""Passages of training texts that copy or paraphrase benchmark items.

Word n-grams of the items are seeds.  Where a seed occurs, the passage around it
is aligned with the item word by word (Smith-Waterman), which finds copies with
words changed, added or left out.  Every n-gram of an item is a seed, however
common: how often it occurs says nothing about a passage, as leaked copies are
common themselves.  Common phrases point at many passages that hold no copy.
These are told by an upper bound of their alignment score, from which words of
the item they hold at all, and only the others are aligned.

Items travel to the texts, in blocks of bounded size; texts stay where they are.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.batches import keep, map_batches
from carteira.llm.words import word_hashes

SEED_WORDS = 3
#: Characters of benchmark text sent to the tasks at a time.
BLOCK_CHARS = 4_000_000
MATCH, MISMATCH, GAP = 2, -1, -1
#: Words of passages, padded to one length, that are aligned at a time.
ALIGNED_WORDS = 1 << 18
#: Item words whose score bounds are found at a time.
BOUNDED_WORDS = 1 << 20
#: The unit that packs a score and a position into one number.
PLACES = 1 << 24
FILTER_BITS = 22


def ngrams(words: np.ndarray, size: int = SEED_WORDS) -> np.ndarray:
    """64-bit hash of every n-gram of a word sequence."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    n = len(words) - size + 1
    found = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        found = (found ^ words[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


@dataclass
class Items:
    """Word sequences of benchmark items with their seeds, sorted by hash."""

    ids: np.ndarray
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @staticmethod
    def of(rows: list[tuple[int, str]]) -> "Items":
        words = [word_hashes(text) for _, text in rows]
        grams = [ngrams(w, min(SEED_WORDS, max(1, len(w)))) for w in words]
        seeds = np.concatenate([*grams, np.zeros(0, dtype=np.uint64)])
        item = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
        place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, dtype=np.int64)])
        order = np.argsort(seeds, kind="stable")
        return Items(np.array([i for i, _ in rows], dtype=np.int64), words, seeds[order], item[order], place[order])

    def filter(self) -> np.ndarray:
        """Marks the leading bits that seeds have: most n-grams stop here."""
        marks = np.zeros(1 << FILTER_BITS, dtype=bool)
        marks[self.seeds >> np.uint64(64 - FILTER_BITS)] = True
        return marks

    def hits(self, words: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in words, seed) of every seed that occurs."""
        places, seeds = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for size in {min(SEED_WORDS, max(1, len(w))) for w in self.words}:
            grams = ngrams(words, size)
            at = np.flatnonzero(marks[grams >> np.uint64(64 - FILTER_BITS)])
            first = np.searchsorted(self.seeds, grams[at], "left")
            times = np.searchsorted(self.seeds, grams[at], "right") - first
            places.append(np.repeat(at, times))
            start = np.repeat(first - np.concatenate([[0], np.cumsum(times)[:-1]]).astype(np.int64)
                              if len(times) else first, times)
            seeds.append(start + np.arange(len(start)))
        return np.concatenate(places), np.concatenate(seeds)


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> list[tuple[float, int, int]]:
    """Best local alignment of each item with its passage: the score as a share
    of an exact copy's, and the first and last aligned word of the passage.

    All pairs advance together, one item word at a time.  A cell packs its score
    with where the alignment began, so both travel along the best path.
    """
    width = max(map(len, passages))
    texts = np.full((len(passages), width), -1, dtype=np.int64)
    for row, passage in zip(texts, passages):
        row[:len(passage)] = passage
    columns = np.arange(width)
    # A new alignment may begin after any word; later starts win ties.
    fresh = np.arange(width + 1)
    above = np.broadcast_to(fresh, (len(items), width + 1)).copy()
    best, end = np.zeros(len(items), dtype=np.int64), np.zeros(len(items), dtype=np.int64)
    for i in range(max(map(len, items))):
        word = np.array([item[i] if i < len(item) else -2 for item in items], dtype=np.int64)
        step = np.where(texts == word[:, None], MATCH * PLACES, MISMATCH * PLACES)
        now = np.broadcast_to(fresh, above.shape).copy()
        now[:, 1:] = np.maximum(now[:, 1:], np.maximum(above[:, :-1] + step, above[:, 1:] + GAP * PLACES))
        # Gaps in the passage: the best cell to the left, less the way from it.
        way = fresh * (GAP * PLACES)
        now = np.maximum.accumulate(now - way, axis=1) + way
        now = np.maximum(now, fresh)
        top = now[:, 1:].argmax(axis=1)
        value = now[np.arange(len(items)), top + 1]
        better = value > best
        best, end = np.where(better, value, best), np.where(better, columns[top], end)
        above = now
    return [(score / (MATCH * max(1, len(item))), int(start), int(last))
            for score, start, last, item in zip((best // PLACES).tolist(), best % PLACES, end, items)]


def score_bounds(words: np.ndarray, items: Items, owner: np.ndarray, first: np.ndarray,
                 end: np.ndarray) -> np.ndarray:
    """At least the score that ``align`` gives each item ``owner`` with the passage
    ``words[first:end]``.

    An item word that the passage lacks costs a mismatch or a gap at best, one
    that it holds gains a match at best; the bound is the best run of such steps.
    """
    order = np.argsort(words, kind="stable")
    # Word and position in one number, in ascending order.
    index = (words[order].astype(np.uint64) << np.uint64(32)) | order.astype(np.uint64)
    lengths = np.array([len(w) for w in items.words])
    texts, begins = np.concatenate(items.words).astype(np.uint64), np.cumsum(lengths) - lengths
    bounds = np.zeros(len(owner))
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths[owner]) // BOUNDED_WORDS)) + 1
    for part in np.split(np.arange(len(owner)), cuts):
        sizes = lengths[owner[part]]
        starts = np.cumsum(sizes) - sizes
        wanted = texts[np.arange(sizes.sum()) + np.repeat(begins[owner[part]] - starts, sizes)] << np.uint64(32)
        at = np.searchsorted(index, wanted | np.repeat(first[part], sizes).astype(np.uint64))
        held = (at < len(index)) & (index[np.minimum(at, len(index) - 1)]
                                    < (wanted | np.repeat(end[part], sizes).astype(np.uint64)))
        # A deep drop before each item lets its lowest point so far begin anew.
        drops = starts + np.arange(len(part))
        steps = np.insert(np.where(held, MATCH, max(MISMATCH, GAP)), starts, -MATCH * (int(sizes.max()) + 1) * 2)
        heights = np.cumsum(steps)
        bounds[part] = np.maximum.reduceat(heights - np.minimum.accumulate(heights), drops)
    return bounds / (MATCH * lengths[owner])


def _passages(words: np.ndarray, items: Items, marks: np.ndarray, least: float) -> Iterator[tuple[int, int, int]]:
    """(item, first, end) of every stretch of the text that a seed points at and
    that may align to the part ``least``."""
    places, seeds = items.hits(words, marks)
    if not len(places):
        return
    owner = items.item[seeds]
    begin = places - items.place[seeds]
    order = np.lexsort((begin, owner))
    owner, begin = owner[order], begin[order]
    lengths = np.array([len(w) for w in items.words])[owner]
    # Seeds of one copy point at nearly the same beginning.
    new = np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(begin) > lengths[1:] // 2)])
    firsts = np.flatnonzero(new)
    lasts = np.concatenate([firsts[1:], [len(begin)]]) - 1
    owner, lengths, begin, last = owner[firsts], lengths[firsts], begin[firsts], begin[lasts]
    # A text of nothing but copies makes one long run: take it in steps.
    stride = 4 * lengths + 1
    times = (last - begin) // stride + 1
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    owner, lengths, begin, last, stride = (np.repeat(x, times) for x in (owner, lengths, begin, last, stride))
    begin = begin + step * stride
    slack = lengths // 2 + 2
    first = np.maximum(0, begin - slack)
    end = np.minimum(len(words), np.minimum(last, begin + stride - 1) + lengths + slack)
    likely = score_bounds(words, items, owner, first, end) >= least
    yield from zip(owner[likely].tolist(), first[likely].tolist(), end[likely].tolist())


def _item_blocks(spark: SparkSession, items: DataFrame) -> Iterator[Items]:
    """The items with words, in blocks of about ``BLOCK_CHARS`` characters."""
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(
        "text is not null and item_id is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        found = Items.of([(r.item_id, r.text) for r in rows if len(word_hashes(r.text))])
        if len(found.seeds):
            yield found


def find_leaks(spark: SparkSession, docs: DataFrame, items: DataFrame, least: float = 0.4) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word): the best passage of each
    document for each benchmark item that it copies at least to the part ``least``.

    A score of 1 is a word-for-word copy; case and punctuation do not count.
    Null and empty texts and items hold no passages.  Repeated rows of ``docs``
    give one row, repeated items one each.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for block in _item_blocks(spark, items):

        def work(batches, block=block):
            marks = block.filter()
            for batch in batches:
                waiting, width = [], 0
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    words = word_hashes(text).astype(np.int64)
                    for item, first, end in _passages(words.astype(np.uint64), block, marks, least):
                        width = max(width, end - first)
                        if waiting and (len(waiting) + 1) * width > ALIGNED_WORDS:
                            yield _aligned(waiting, block, least)
                            waiting, width = [], end - first
                        waiting.append((doc_id, item, first, words[first:end]))
                if waiting:
                    yield _aligned(waiting, block, least)

        leaks = map_batches(docs, "doc_id long, item_id long, score double, first_word long, last_word long", work)
        found = leaks if found is None else found.unionByName(leaks)
    if found is None:
        return spark.createDataFrame(
            [], "doc_id long, item_id long, score double, first_word long, last_word long")
    return (found.groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("score", -F.col("first_word"), "last_word")).alias("best"))
            .select("doc_id", "item_id", "best.score", (-F.col("best.col2")).alias("first_word"), "best.last_word"))


def _aligned(waiting: list, items: Items, least: float) -> dict[str, list]:
    scores = align([items.words[i].astype(np.int64) for _, i, _, _ in waiting], [w for _, _, _, w in waiting])
    kept = [(doc, int(items.ids[i]), score, first + a, first + b)
            for (doc, i, first, _), (score, a, b) in zip(waiting, scores) if score >= least]
    return dict(zip(("doc_id", "item_id", "score", "first_word", "last_word"), map(list, zip(*kept)))) if kept else {
        k: [] for k in ("doc_id", "item_id", "score", "first_word", "last_word")}


def without_leaks(spark: SparkSession, docs: DataFrame, items: DataFrame, least: float = 0.4) -> DataFrame:
    """The rows of ``docs`` that hold no copy of a benchmark item.

    Rows with a null doc_id stay.
    """
    leaks = keep(spark, find_leaks(spark, docs, items, least).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
