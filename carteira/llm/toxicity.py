"""Toxicity of a text: logistic regression on hashed word n-grams.

Features are the words, word pairs and pairs with one word between them that a
text contains, hashed.  The L1 penalty leaves a few hundred to a few thousand
weights, which travel to every task.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.batches import map_batches
from carteira.llm.ftrl import FtrlRegression, probabilities
from carteira.llm.words import word_hashes

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
BLOCK = 1 << 22


def features(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """Distinct hashed words, pairs and skip-pairs of the whole text, with the
    constant feature 0.  ``wanted`` marks the only features to return."""
    words = word_hashes(text)
    found = [np.zeros(1, dtype=np.uint32)]
    shift = np.uint32(32 - FEATURE_BITS)
    for at in range(0, len(words), BLOCK):
        # Two words of the next block complete the pairs at the edge.
        one = words[at:at + BLOCK + 2]
        turned = one * np.uint32(0x85EBCA6B)
        pair = (turned[:-1] ^ one[1:]) * np.uint32(0xC2B2AE35)
        skip = (turned[:-2] ^ one[2:]) * np.uint32(0x27D4EB2F)
        hashed = np.concatenate([turned[:BLOCK], pair[:BLOCK], skip[:BLOCK]]) >> shift
        found.append(np.unique(hashed if wanted is None else hashed[wanted[hashed]]))
    return np.unique(np.concatenate(found))


@dataclass
class ToxicityModel:
    """Weights of the features that have any."""

    index: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from a text to its score, with the weights laid out."""
        dense = np.zeros(FEATURES, dtype=np.float32)
        dense[self.index] = self.weights
        wanted = dense != 0

        def score(text: str | None) -> float:
            margin = float(dense[features(text, wanted)].sum()) + self.bias
            return float(probabilities(np.array([margin]))[0])

        return score


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, epochs: int = 4,
          seed: int = 0) -> ToxicityModel:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id,
    toxic 0/1) covers.

    ``sample_rows`` bounds the labelled rows used, half of them toxic if there
    are enough; the bias undoes that share.  Null labels and labels without a
    document are ignored.  Without both labels, scores stay at the share of
    toxic labels (0 without any).
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), 50.0 if 1 in sizes else -50.0)
    fractions = {k: min(1.0, sample_rows / 2 / n) for k, n in sizes.items()}

    def work(batches):
        for batch in batches:
            yield {"toxic": batch["toxic"],
                   "features": [features(t).astype(np.int32).tobytes() for t in batch["text"]]}

    # At most about sample_rows pairs of numbers: safe to broadcast.
    chosen = F.broadcast(labels.sampleBy("toxic", fractions, seed))
    sample = map_batches(docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text"),
                         "toxic int, features binary", work).collect()
    rows = [(found := np.frombuffer(f, dtype=np.int32), np.ones(len(found)), np.array([float(toxic)]))
            for toxic, f in sample]
    weights = FtrlRegression(FEATURES, 1, alpha=1.0, l1=6.0, l2=0.1).fit(rows, epochs, seed).weights[:, 0]
    index = np.flatnonzero(weights)
    return ToxicityModel(index, weights[index], float(np.log(fractions[0] / fractions[1])))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``score`` (0 to 1) and ``predicted``
    (1 from 0.5 on).

    Null and empty texts get the score of a text without words.  The whole text
    counts, however long.  Repeated rows get equal results.
    """
    schema = docs.select(*keep).schema.add("score", "double").add("predicted", "integer")

    def work(batches):
        score = model.scorer()
        for batch in batches:
            found = [score(t) for t in batch.pop("_text")]
            yield batch | {"score": found, "predicted": [int(f >= 0.5) for f in found]}

    return map_batches(docs.select(*keep, F.col("text").alias("_text")), schema, work)
