"""Personal data in texts.

Four kinds have exact patterns, and what these find always counts: e-mail and
IP addresses, payment cards and phone numbers.  Secrets and bare numbers have
no such pattern.  For them, three labelers vote on every candidate: its shape
(regular expression), the word before it (gazetteer) and the marks around it
(context).  Expectation-maximisation over the votes of the whole corpus
estimates how reliable each labeler is, without any labels, and a span
classifier is trained on the resulting beliefs.  It has the last word on every
candidate.  What the models see are counts of equal votes and features, so all
candidates take part and little reaches the driver.
"""

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.batches import keep, map_batches

BASE = ("email", "ip", "card", "phone")
ADDED = ("number", "secret")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
#: The dotted part is optional, so a run of digits is passed over in one go.
IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"\(?[0-9](?:[ ().-]?[0-9]){6,}")
SECRET = re.compile(r"[A-Za-z0-9_]{16,}+")
#: Words before a value that say it is personal or secret.
CUES = {
    "number": frozenset({"account", "call", "card", "fax", "iban", "id", "mobile", "passport", "phone", "ssn", "tel"}),
    "secret": frozenset({"access", "apikey", "auth", "credential", "key", "pass", "passwd", "password", "pin",
                         "pwd", "secret", "token"}),
}
SHAPES = {"number": re.compile(r"\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}"),
          "secret": re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])(?:[0-9a-f]{24,}|[0-9A-F]{24,}|[A-Za-z0-9_]{32,})")}
WORD = re.compile(r"[A-Za-z]+")
LABELERS = 3
SPAN = "array<struct<kind:string,start:long,stop:long,votes:int,features:int>>"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every exact match, by kind, then start; linear in
    the text's length."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        run = text[free:at]
        start = free + len(run.rstrip(LOCAL))
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append(("email", start, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if m[2] and all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m.groups()):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def candidates(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, int, int]]:
    """(kind, start, end, votes, features) of spans that overlap none ``taken``.

    Each labeler has a bit in ``votes``.  ``features`` packs the kind, the length
    and the shares of digits and of distinct characters, in steps.
    """
    borders = np.array(sorted((a, b) for _, a, b in taken), dtype=np.int64).reshape(-1, 2)
    reach = np.maximum.accumulate(borders[:, 1]) if len(borders) else borders[:, 1]
    for number, (kind, pattern) in enumerate((("number", NUMBER), ("secret", SECRET))):
        for m in pattern.finditer(text):
            span = m[0]
            digits = sum(map(str.isdigit, span))
            if kind == "secret" and not 0 < digits < len(span):
                continue
            before = int(np.searchsorted(borders[:, 0], m.end()))
            if before and reach[before - 1] > m.start():
                continue
            left, right = text[max(0, m.start() - 24):m.start()], text[m.end():m.end() + 1]
            words = WORD.findall(left)
            votes = (bool(SHAPES[kind].fullmatch(span))
                     | (bool(words) and words[-1].lower() in CUES[kind]) << 1
                     | (left.rstrip()[-1:] in ("=", ":", '"', "'") or right in ('"', "'")) << 2)
            length, distinct = min(len(span) // 8, 7), min(len(set(span)) // 3, 7)
            yield kind, *m.span(), int(votes), ((number * 8 + length) * 8 + 7 * digits // len(span)) * 8 + distinct


def labeler_beliefs(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Chance that candidates with these votes are real, from agreement alone.

    Two classes and independent labelers, fitted by expectation-maximisation;
    to begin with, a labeler is taken to be right in four cases of five.
    """
    cast = (votes[:, None] >> np.arange(LABELERS)) & 1
    hit, false, share = np.full(LABELERS, 0.8), np.full(LABELERS, 0.2), 0.5
    for _ in range(steps):
        yes = share * np.prod(np.where(cast, hit, 1 - hit), axis=1)
        no = (1 - share) * np.prod(np.where(cast, false, 1 - false), axis=1)
        belief = yes / (yes + no)
        real, other = belief * counts, (1 - belief) * counts
        # One imagined case of each outcome keeps every rate inside (0, 1).
        hit = (real @ cast + 0.8) / (real.sum() + 1)
        false = (other @ cast + 0.2) / (other.sum() + 1)
        share = (real.sum() + 0.5) / (counts.sum() + 1)
    return belief


def _inputs(votes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """One column per vote and per step of each feature, and a constant."""
    steps = [features // 512, features // 64 % 8, features // 8 % 8, features % 8]
    return np.column_stack([(votes[:, None] >> np.arange(LABELERS)) & 1,
                            *[s[:, None] == np.arange(8) for s in steps], np.ones(len(votes))]).astype(float)


def train_classifier(votes: np.ndarray, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on the labelers' beliefs, per kind."""
    beliefs = np.zeros(len(votes))
    for kind in np.unique(features // 512):
        rows = features // 512 == kind
        beliefs[rows] = labeler_beliefs(votes[rows], counts[rows])
    inputs, share = _inputs(votes, features), counts / max(counts.sum(), 1)
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):  # Newton's method
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (share * (chance - beliefs)) + 1e-3 * weights
        bend = (inputs * (share * chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for every row of ``docs`` (doc_id, text).

    ``base`` holds the exact matches and ``spans`` these and the added ones, as
    (kind, start, stop) in code points, ordered by kind and start.  Null and
    empty texts have none.  Repeated rows get equal results.
    """
    def work(batches):
        for batch in batches:
            found = []
            for text in batch["text"]:
                base = base_spans(text or "")
                spans = [(*s, -1, 0) for s in base] + list(candidates(text or "", base))
                found.append([dict(zip(("kind", "start", "stop", "votes", "features"), s)) for s in spans])
            yield {"doc_id": batch["doc_id"], "spans": found}

    marked = keep(spark, map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                                     f"doc_id long, spans {SPAN}", work), "personal-spans")
    seen = (marked.select(F.explode("spans").alias("s")).where("s.votes >= 0")
            .groupBy("s.votes", "s.features").count().toPandas().sort_values(["features", "votes"]))
    votes, features = seen["votes"].to_numpy(dtype=int), seen["features"].to_numpy(dtype=int)
    chosen = [-1]
    if len(seen):
        margins = _inputs(votes, features) @ train_classifier(votes, features, seen["count"].to_numpy(dtype=float))
        chosen += (votes * 4096 + features)[margins >= 0].tolist()
    wanted = F.array(*[F.lit(int(c)) for c in chosen])
    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"))
    base = F.filter("spans", lambda s: s["votes"] < 0)
    both = F.filter("spans", lambda s: (s["votes"] < 0) | F.array_contains(wanted, s["votes"] * 4096 + s["features"]))
    return marked.select("doc_id", F.transform(base, plain).alias("base"), F.transform(both, plain).alias("spans"))
