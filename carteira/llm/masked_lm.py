"""Scoring texts by masked pseudo-likelihood.

Every token is predicted from the two tokens on each of its sides, and a text's
score is the sum of these conditional log-probabilities.

Tokens are words.  Spark counts every distinct word; those that occur often
enough for the size of the corpus (``vocabulary``) are tokens of their own, and
all others are spelled in pieces of three bytes, rare pieces byte by byte.  So no
two words share their tokens, and the vocabulary grows with the corpus.

The network reads the vectors of the four tokens around a gap and walks down a
binary tree to the missing token, frequent tokens being near the root.  Every
position of every text is an example of one round.  A round's examples are dealt
to trainers, each of which trains a copy in numpy; Spark averages the copies, row
by row, and the next round begins there.
"""

from collections import Counter
from dataclasses import dataclass
from heapq import heapify, heappop, heapreplace
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.batches import keep, map_batches
from carteira.llm.words import split_words

#: Bytes of a piece of a spelled word.
PIECE = 3
#: Numbers below are single bytes; this one stands beyond both ends of a text.
EDGE = 256
SIDE = 2
WIDTH = 16
ROUNDS = 3
STEP_EXAMPLES = 1024
#: Steps that a trainer makes at least, by repeating its examples.
LEAST_STEPS = 200
TRAINER_EXAMPLES = 2_000_000
#: Positions whose probabilities are found at a time.
SCORED = 1 << 15
COUNTED_WORDS = 1 << 18


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of every distinct word of all texts."""

    def work(batches):
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(split_words(text))
                if len(found) > COUNTED_WORDS:
                    yield {"word": list(found), "n": list(found.values())}
                    found = Counter()
        yield {"word": list(found), "n": list(found.values())}

    return (map_batches(docs.select(F.col("text").cast("string")), "word binary, n long", work)
            .groupBy("word").agg(F.sum("n").alias("n")))


def vocabulary(words: DataFrame) -> tuple[dict[bytes, int], np.ndarray]:
    """Token numbers of words and of pieces (with a space before them), and how
    often each token occurs.

    Of N occurrences of words a token needs sqrt(N) / 64.  As many can have at most
    64 * sqrt(N) words, and pieces in proportion, which bounds what tasks hold.
    """
    least = sqrt(words.agg(F.sum("n")).first()[0] or 0) / 64
    space, start = F.lit(b" "), F.sequence(F.lit(1), F.octet_length("word") + 1, F.lit(PIECE))
    pieces = (words.where(F.col("n") < least)
              .select("n", F.explode(start).alias("start"), F.concat("word", space).alias("word"))
              .groupBy(F.concat(space, F.expr(f"substring(word, start, {PIECE})")).alias("word"))
              .agg(F.sum("n").alias("n")))
    rare = pieces.where(F.col("n") < least).agg(F.sum(F.col("n") * (F.octet_length("word") - 1))).first()[0] or 0
    table = words.unionByName(pieces).where(F.col("n") >= least).orderBy(F.desc("n"), "word").toArrow()
    # Single bytes count alike until the network has seen them.
    counts = np.concatenate([np.full(EDGE, 1 + rare / EDGE), [1], table["n"].to_numpy()])
    return {word: EDGE + 1 + i for i, word in enumerate(table["word"].to_pylist())}, counts


def tokens(text: str | None, known: dict[bytes, int]) -> tuple[int, list[int]]:
    """How many words the text has, and its tokens.  A space ends every spelled word."""
    words, found = split_words(text), []
    for word, token in zip(words, map(known.get, words)):
        if token is not None:
            found.append(token)
            continue
        word += b" "
        for i in range(0, len(word), PIECE):
            piece = word[i:i + PIECE]
            token = known.get(b" " + piece)
            found.extend(piece if token is None else (token,))
    return len(words), found


@dataclass
class Tree:
    """Ways from the root to every token: inner nodes, and +1 or -1 for the turn."""

    start: np.ndarray
    length: np.ndarray
    node: np.ndarray
    turn: np.ndarray
    #: How much more often each inner node is left by its +1 turn, as a logarithm.
    lean: np.ndarray

    @staticmethod
    def of(counts: np.ndarray) -> "Tree":
        """The Huffman tree of the counts."""
        size = len(counts)
        weight = np.concatenate([counts, np.zeros(size - 1)])
        parent, turn = np.zeros(2 * size - 1, dtype=np.int64), np.ones(2 * size - 1, dtype=np.float32)
        heap = list(zip(counts.tolist(), range(size)))
        heapify(heap)
        lean = np.zeros(size - 1, dtype=np.float32)
        for inner in range(size, 2 * size - 1):
            (low, a), (high, b) = heappop(heap), heap[0]
            parent[a] = parent[b] = inner
            turn[b] = -1
            weight[inner] = low + high
            lean[inner - size] = np.log(low / high)
            heapreplace(heap, (low + high, inner))
        token, at, steps = np.arange(size), np.arange(size), []
        while len(token):
            steps.append((token, parent[at] - size, turn[at]))
            at = parent[at]
            below = at < 2 * size - 2
            token, at = token[below], at[below]
        owner, node, turns = (np.concatenate(x) for x in zip(*steps))
        order = np.argsort(owner, kind="stable")
        length = np.bincount(owner, minlength=size)
        return Tree(np.cumsum(length) - length, length, node[order], turns[order], lean)


def _row_sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``rows`` and the sums of their ``values``."""
    found = np.flatnonzero(np.bincount(rows))
    place = np.empty(found[-1] + 1, dtype=np.intp)
    place[found] = np.arange(len(found))
    place = place.take(rows)
    return found, np.stack([np.bincount(place, column) for column in values.T], axis=1).astype(np.float32)


@dataclass
class Network:
    """All weights are rows of one matrix: a vector of every token, then one of
    every inner node, then the layer between them."""

    tree: Tree
    weights: np.ndarray

    @staticmethod
    def of(counts: np.ndarray, seed: int = 0) -> "Network":
        tree, size = Tree.of(counts), len(counts)
        weights = np.random.default_rng(seed).normal(
            0, 0.1, (2 * size - 1 + 2 * SIDE * WIDTH, WIDTH)).astype(np.float32)
        weights[size:2 * size - 1] = 0
        weights[size:2 * size - 1, 0] = tree.lean
        weights[2 * size - 1:] *= 2
        return Network(tree, weights)

    def _forward(self, around: np.ndarray, own: np.ndarray):
        size = len(self.tree.start)
        seen = self.weights.take(around, axis=0).reshape(len(own), -1)
        hidden = np.tanh(seen @ self.weights[2 * size - 1:])
        # The first number is a constant: nodes have a lean of their own.
        hidden[:, 0] = 1
        length = self.tree.length.take(own)
        first = np.cumsum(length) - length
        way = np.arange(length.sum()) + np.repeat(self.tree.start.take(own) - first, length)
        node, turn = self.tree.node.take(way) + size, self.tree.turn.take(way)
        vectors, reached = self.weights.take(node, axis=0), np.repeat(hidden, length, axis=0)
        return seen, hidden, first, length, node, turn, vectors, reached, np.einsum("ij,ij->i", vectors, reached) * turn

    def log_probabilities(self, around: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Of the tokens ``own``, given the rows of tokens ``around`` them."""
        _, _, first, *_, likely = self._forward(around, own)
        return np.add.reduceat(np.minimum(likely, 0) - np.log1p(np.exp(-np.abs(likely))), first)

    def learn(self, around: np.ndarray, own: np.ndarray, squares: np.ndarray, rate: float) -> np.ndarray:
        """One Adagrad step; the rows of weights that it changed."""
        layer = 2 * len(self.tree.start) - 1
        seen, hidden, first, length, node, turn, vectors, reached, likely = self._forward(around, own)
        pull = (turn / (1 + np.exp(np.clip(likely, -30, 30))))[:, None]
        inner = np.add.reduceat(pull * vectors, first) * (1 - hidden * hidden)
        changes = [_row_sums(node, pull * reached),
                   _row_sums(around.ravel(), (inner @ self.weights[layer:].T).reshape(-1, WIDTH)),
                   (np.arange(layer, len(self.weights)), seen.T @ inner)]
        for rows, slope in changes:
            squares[rows] += slope * slope
            self.weights[rows] += rate * slope / np.sqrt(squares[rows] + 1e-6)
        return np.concatenate([rows for rows, _ in changes])


#: Where the tokens of a window are, its own last.
WINDOW = np.array([*range(-SIDE, 0), *range(1, SIDE + 1), 0])


def padded(found: list[int]) -> np.ndarray:
    return np.array([EDGE] * SIDE + found + [EDGE] * SIDE, dtype=np.int32)


def windows(found: list[int], at: np.ndarray) -> np.ndarray:
    """The tokens ``at`` some places of a text with those around them, their own last."""
    return padded(found).take(at[:, None] + SIDE + WINDOW)


def round_parts(found: list[int]) -> list[np.ndarray]:
    """A text's tokens in one part for each round, with the tokens around it.

    These are complemented (``~token``): they are examples of other parts.
    """
    text = padded(found)
    bounds = [len(found) * i // ROUNDS for i in range(ROUNDS + 1)]
    parts = [~text[a:b + 2 * SIDE] for a, b in zip(bounds, bounds[1:])]
    for part in parts:
        part[SIDE:-SIDE] = ~part[SIDE:-SIDE]
    # Beginnings and ends of texts come in every round.
    return parts[len(found) % ROUNDS:] + parts[:len(found) % ROUNDS]


def part_windows(parts: np.ndarray) -> np.ndarray:
    """The windows of all examples in joined ``round_parts``."""
    return np.where(parts < 0, ~parts, parts).take(np.flatnonzero(parts >= 0)[:, None] + WINDOW)


def _examples(docs: DataFrame, known) -> DataFrame:
    """(round, n, parts): every position of all texts as an example, many to a row."""

    def work(batches):
        waiting = [[] for _ in range(ROUNDS)]
        sizes = [0] * ROUNDS
        for batch in batches:
            for text in batch["text"]:
                _, found = tokens(text, known.value)
                for i, part in enumerate(round_parts(found)):
                    if len(part) == 2 * SIDE:
                        continue
                    waiting[i].append(part)
                    sizes[i] += len(part) - 2 * SIDE
                    if sizes[i] >= STEP_EXAMPLES:
                        yield {"round": [i], "n": [sizes[i]], "parts": [np.concatenate(waiting[i]).tobytes()]}
                        waiting[i], sizes[i] = [], 0
        left = [i for i in range(ROUNDS) if sizes[i]]
        yield {"round": left, "n": [sizes[i] for i in left],
               "parts": [np.concatenate(waiting[i]).tobytes() for i in left]}

    return map_batches(docs.select(F.col("text").cast("string")), "round int, n long, parts binary", work)


def train_copy(network: Network, examples: np.ndarray, rate: float = 0.1, seed: int = 0) -> np.ndarray:
    """Train ``network`` on rows of ``windows`` in random order; how many steps
    changed each row of its weights."""
    random = np.random.default_rng(seed)
    squares, touched = np.zeros_like(network.weights), np.zeros(len(network.weights), dtype=np.float32)
    steps = 0
    while steps < LEAST_STEPS and len(examples):
        order = random.permutation(len(examples))
        for i in range(0, len(order), STEP_EXAMPLES):
            batch = examples[order[i:i + STEP_EXAMPLES]]
            touched[network.learn(batch[:, :-1], batch[:, -1], squares, rate)] += 1
            steps += 1
    return touched


@dataclass
class MaskedModel:
    known: dict[bytes, int]
    network: Network

    def log_likelihood(self, text: str | None) -> tuple[int, float]:
        """Words of the text and the sum of its tokens' conditional log-probabilities."""
        words, found = tokens(text, self.known)
        rows = windows(found, np.arange(len(found)))
        return words, sum(float(self.network.log_probabilities(part[:, :-1], part[:, -1]).sum(dtype=np.float64))
                          for part in np.split(rows, range(SCORED, len(rows), SCORED)) if len(part))


def train(docs: DataFrame, seed: int = 0) -> MaskedModel:
    """Fit on every text of ``docs`` (text); null texts hold no words.

    On an empty table all tokens are about equally likely.
    """
    spark = docs.sparkSession
    known, counts = vocabulary(keep(spark, count_words(docs), "word-counts"))
    network = Network.of(counts, seed)
    shared = spark.sparkContext.broadcast(known)
    examples = keep(spark, _examples(docs, shared), "masked-examples")
    columns = [f"w{i}" for i in range(WIDTH)]
    sizes = {r["round"]: r["n"] for r in examples.groupBy("round").agg(F.sum("n").alias("n")).collect()}
    for number, n in sorted(sizes.items()):
        start = spark.sparkContext.broadcast(network)

        def work(batches):
            parts = [np.frombuffer(p, dtype=np.int32) for batch in batches for p in batch["parts"]]
            if not parts:
                return
            copy = Network(start.value.tree, start.value.weights.copy())
            touched = train_copy(copy, part_windows(np.concatenate(parts)), seed=seed)
            rows = np.flatnonzero(touched)
            yield {"row": rows, "steps": touched[rows]} | {
                c: copy.weights[rows, i] for i, c in enumerate(columns)}

        dealt = examples.where(F.col("round") == number).select("parts").repartition(1 + n // TRAINER_EXAMPLES)
        trained = map_batches(dealt, ", ".join(["row int", "steps float", *(f"{c} float" for c in columns)]), work)
        # A row's mean over the trainers, by how many steps each spent on it.
        table = trained.groupBy("row").agg(
            *[(F.sum(F.col(c) * F.col("steps")) / F.sum("steps")).cast("float").alias(c) for c in columns]).toArrow()
        weights = network.weights.copy()
        weights[table["row"].to_numpy()] = np.stack([table[c].to_numpy() for c in columns], axis=1)
        network = Network(network.tree, weights)
        start.unpersist()
    return MaskedModel(known, network)


def score(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """(doc_id, words, log_likelihood, per_word) of every row of ``docs``.

    A null text, or one without words, has 0 words, log-likelihood 0 and a null
    ``per_word``.  Repeated rows get equal results, an empty table none.  Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches):
        for batch in batches:
            found = [shared.value.log_likelihood(t) for t in batch["text"]]
            yield {"doc_id": batch["doc_id"], "words": [n for n, _ in found],
                   "log_likelihood": [s for _, s in found],
                   "per_word": [s / n if n else None for n, s in found]}

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                       "doc_id long, words long, log_likelihood double, per_word double", work)
