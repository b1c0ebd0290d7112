"""Judge texts by length and repetition rules and a classifier trained on labelled rows.

The classifier is a logistic regression over hashed character trigrams, words and word pairs. Its
score is turned into a probability on labelled rows that it has not seen, and a text is kept if the
probability of good quality reaches a fixed threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.tables import store

#: Hashed features of each of the two kinds, characters and words.
WIDTH = 2048
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SPACES = np.isin(np.arange(256), list(b"\x20\x09\x0a\x0b\x0c\x0d"))
SPREAD = np.uint64(0x9E3779B97F4A7C15)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], "u8")


def measure(text: bytes, words: np.ndarray) -> list[int]:
    """The counts named in ``COUNTS`` of a text with the given word hashes."""
    data = np.frombuffer(text, "u1")
    chars = np.count_nonzero((data & 0xC0) != 0x80) - np.count_nonzero(SPACES[data])
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) >= 3:
        windows = (words[:-2] * SPREAD + words[1:-1]) * SPREAD + words[2:]
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        again = times[which] > 1
        covered = np.zeros(len(words), bool)
        for i in range(3):
            covered[i:len(again) + i] |= again
        repeated = np.count_nonzero(covered)
    return [len(words), int(chars), int(np.count_nonzero(SYMBOLS[data])), len(lines) - len(set(lines)), int(repeated)]


def features(text: bytes, words: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed character trigrams, then of words and word pairs."""
    data = np.frombuffer(text, "u1").astype("u8")
    trigrams = data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]
    both = np.concatenate([words, words[:-1] * SPREAD + words[1:]])
    counted = [np.bincount((h * SPREAD >> np.uint64(53)).astype("i8"), minlength=WIDTH) / max(1, len(h)) for h in (trigrams, both)]
    return np.sqrt(np.concatenate(counted))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and slope and offset that turn a score into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def __call__(self, text: bytes, words: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(self.slope * (features(text, words) @ self.weights) + self.offset))))


def train(docs: DataFrame, labels: DataFrame, rows: int = 4000, seed: int = 5) -> QualityModel | None:
    """Fit the classifier on about ``rows`` labelled documents; None without rows of both kinds.

    ``labels`` needs ``doc_id, quality`` (1 good, 0 bad). The sample is drawn by a hash of the id; a
    quarter of it calibrates the probability.
    """
    known = labels.select("doc_id", F.col("quality").cast("double").alias("label")).dropna().dropDuplicates(["doc_id"])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = store(known.withColumn("draw", draw).where(F.col("draw") < rows / max(1, known.count())), "quality-labels")

    @F.arrow_udf("array<double>")
    def hashed(texts: pa.Array) -> pa.Array:
        data = [t.as_py() or b"" for t in texts.cast(pa.binary())]
        return pa.array([features(t, hash_words(t.split())) for t in data], pa.list_(pa.float64()))

    sample = store(docs.select("doc_id", "text").join(chosen, "doc_id").select("label", "draw", hashed("text").alias("x")), "quality-sample")
    part = F.pmod(F.floor(F.col("draw") * (1 << 30)), F.lit(4)) == 0
    fit, held = (store_vectors(sample.where(p)) for p in (~part, part))
    if any(s.select("label").distinct().count() < 2 for s in (fit, held)):
        return None
    model = LogisticRegression(regParam=1e-3, standardization=False, maxIter=40).fit(fit)
    score = F.get(vector_to_array("rawPrediction"), F.lit(1))
    scale = LogisticRegression(regParam=1e-4).fit(model.transform(held).select("label", array_to_vector(F.array(score)).alias("features")))
    slope = float(scale.coefficients[0])
    return QualityModel(model.coefficients.toArray(), slope, float(slope * model.intercept + scale.intercept))


def store_vectors(sample: DataFrame) -> DataFrame:
    return sample.select("label", array_to_vector("x").alias("features"))


def judge(text: Column, model: QualityModel | None, least: float = 0.5) -> Column:
    """A struct of the counts in ``COUNTS``, ``base_failed``, ``probability`` and ``kept``.

    A text fails the base rules with under 50 words, or if over half its words lie in three-word
    windows that occur twice or more; null and empty texts do. Others are kept if the classifier gives
    them at least ``least``; without a classifier the base rules decide.
    """
    names = [*COUNTS, "base_failed", "probability", "kept"]

    @F.arrow_udf(", ".join(f"{n} long" for n in COUNTS) + ", base_failed boolean, probability double, kept boolean")
    def judged(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts.cast(pa.binary()):
            data = value.as_py() or b""
            words = hash_words(data.split())
            counts = measure(data, words)
            failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
            good = model(data, words) if model else None
            rows.append((*counts, failed, good, not failed and (good is None or good >= least)))
        types = [pa.int64()] * len(COUNTS) + [pa.bool_(), pa.float64(), pa.bool_()]
        columns = zip(*rows) if rows else [[] for _ in names]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return judged.asNondeterministic()(text)  # else Spark may run it once for the filter and again for the columns


def apply_quality_rules(docs: DataFrame, labels: DataFrame, least: float = 0.5, rows: int = 4000) -> DataFrame:
    """Judge every document: ``row, rules``, the input row and the struct of ``judge``.

    ``docs`` needs ``doc_id, text``; further columns of any name pass through in ``row``. An empty table
    gives an empty one.
    """
    model = train(docs, labels, rows)
    return docs.select(F.struct("*").alias("row")).select("row", judge(F.col("row.text"), model, least).alias("rules"))
