"""Language of a text: sparse multinomial regression on character n-grams.

Texts become TF-IDF vectors over hashed n-grams of one to three characters.
Document frequencies cover every labelled row; the regression is fitted on a
bounded sample, spread evenly over the languages, with an elastic-net penalty.
A temperature found on a fifth of the sample, which the fit has not seen, makes
the scores probabilities.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.batches import map_batches
from carteira.llm.ftrl import FtrlRegression, probabilities

#: Hashed n-grams; a power of two.
FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
BLOCK = 1 << 20
MIX = np.uint32(0x9E3779B1)
UNKNOWN = "und"


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram (1 to 3 characters) occurs in the whole text."""
    counts = np.zeros(FEATURES, dtype=np.int64)
    shift = np.uint32(32 - FEATURE_BITS)
    for at in range(0, len(text), BLOCK):
        # Two characters of the next block complete the n-grams at the edge.
        part = text[at:at + BLOCK + 2].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) * MIX
        n = min(BLOCK, len(codes))
        two = (codes[:-1] ^ (codes[1:] >> np.uint32(7))) * MIX
        three = (two[:-1] ^ (codes[2:] >> np.uint32(11))) * MIX
        counts += np.bincount(np.concatenate([codes[:n], two[:n], three[:n]]) >> shift,
                              minlength=FEATURES)
    return counts


@dataclass
class LanguageModel:
    """``weights`` has a column per language; one language alone is weighed
    against a second column, which stands for none."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nonzero features of a text and their TF-IDF values, of length 1."""
        index = np.flatnonzero(counts)
        values = (1.0 + np.log(counts[index])) * self.rarity[index]
        return index, values / max(np.sqrt(values @ values), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        index, values = self.vector(ngram_counts(text))
        chances = probabilities(values @ self.weights[index] / self.temperature)
        best = int(chances[:len(self.languages)].argmax())
        return self.languages[best], float(chances[best])


def _document_frequencies(rows: DataFrame) -> np.ndarray:
    """In how many rows each n-gram occurs; one total per n-gram reaches the driver."""

    def work(batches):
        found = np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                found += ngram_counts(text) > 0
        yield {"feature": np.arange(FEATURES, dtype=np.int32), "n": found}

    totals = (map_batches(rows.select("text"), "feature int, n long", work)
              .groupBy("feature").agg(F.sum("n").alias("n")).toPandas())
    found = np.zeros(FEATURES)
    found[totals["feature"]] = totals["n"]
    return found


def _temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the margins under which the labels are likeliest.

    One label in the sample is taken to be wrong, so that a flawless fit does
    not claim certainty.
    """
    doubt = 1.0 / (len(labels) + 2)
    wanted = np.full(margins.shape, doubt / margins.shape[1])
    wanted[np.arange(len(labels)), labels] += 1.0 - doubt
    grid = np.geomspace(0.02, 20.0, 120)
    losses = [-(wanted * np.log(probabilities(margins / t) + 1e-12)).sum(axis=1).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def train(labelled: DataFrame, sample_rows: int = 4000, epochs: int = 3, seed: int = 0) -> LanguageModel:
    """Fit on ``labelled`` (text, lang); rows where either is null are ignored.

    ``sample_rows`` bounds the rows that the regression itself is fitted on.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(FEATURES), np.zeros((FEATURES, 0)))
    frequencies = _document_frequencies(labelled)
    model = LanguageModel(languages, np.log((1.0 + sum(sizes.values())) / (1.0 + frequencies)) + 1.0,
                          np.zeros((FEATURES, max(2, len(languages)))))

    def work(batches):
        for batch in batches:
            counts = [ngram_counts(t) for t in batch["text"]]
            found = [np.flatnonzero(c) for c in counts]
            yield {"lang": batch["lang"], "features": [f.astype(np.int32).tobytes() for f in found],
                   "counts": [c[f].astype(np.int32).tobytes() for c, f in zip(counts, found)]}

    fractions = {k: min(1.0, sample_rows / len(languages) / n) for k, n in sizes.items()}
    sample = map_batches(labelled.sampleBy("lang", fractions, seed),
                         "lang string, features binary, counts binary", work).collect()
    rows, labels = [], []
    for lang, features, counts in sample:
        whole = np.zeros(FEATURES, dtype=np.int64)
        whole[np.frombuffer(features, dtype=np.int32)] = np.frombuffer(counts, dtype=np.int32)
        labels.append(languages.index(lang))
        rows.append((*model.vector(whole), np.eye(model.weights.shape[1])[labels[-1]]))
    fitted, checked = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    model.weights = FtrlRegression(FEATURES, model.weights.shape[1], alpha=2.0, l1=0.02, l2=0.001).fit(
        fitted or rows, epochs, seed).weights
    if checked:
        model.temperature = _temperature(
            np.array([values @ model.weights[index] for index, values, _ in checked]), np.array(labels[::5]))
    return model


def identify(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter, and any text if the model knows no
    language, is ``und`` with score 0.  The whole text counts, however long.
    Repeated rows get equal results.
    """
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")

    def work(batches):
        for batch in batches:
            found = [model.predict(t) for t in (batch["text"] if "text" in keep else batch.pop("_text"))]
            yield batch | {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    extra = [] if "text" in keep else [F.col("text").alias("_text")]
    return map_batches(docs.select(*keep, *extra), schema, work)


def in_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text the model places with a score of ``least``.

    With three languages or fewer an undecided text may score as much, so the
    score must also be a fifth above an even chance.
    Other columns pass through, whatever their names; none is read.
    """
    names = [c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)]
    placed = identify(docs.toDF(*names), model, names)
    least = max(least, 1.2 / max(1, model.weights.shape[1]))
    return (placed.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least))
            .select(*names).toDF(*docs.columns))
