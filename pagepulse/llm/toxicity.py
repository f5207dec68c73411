"""Toxicity scores: gradient-boosted trees over a few dense text features,
calibrated by isotonic regression.

The features are densities of words that toxic training texts favour, how
often those words stand near a second-person pronoun, and the rates of
capitals, punctuation and disguised spellings.  The word list is learned from
the training texts: whole words and word beginnings with high log-odds.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.shared import Memo, stored

SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine tu te toi ton ta tes vous votre vos "
    "usted ustedes vosotros tú ti tus".split())
# Characters that stand for letters in disguised spellings.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
                           "@": "a", "$": "s", "!": "i"})
EDGES = ".,;:!?\"'()[]{}<>|*#%&$+-=_~/\\"
SHORTEST_STEM, LONGEST_STEM = 5, 8
UPPER = bytes(range(65, 91))
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
# Bits of a word's code; the three lowest hold the rounded-down log-odds.
PRONOUN, DISGUISED = 8, 16
NEAR = 5

FEATURES = ["strong", "weak", "heaviest", "weight", "hits", "near_pronoun", "pronouns",
            "capitals", "punctuation", "disguised", "length"]
FEATURE_TYPE = ", ".join(f"{name} double" for name in FEATURES)


def word_code(lexicon: dict[str, int], starts: frozenset[str], chunk: str) -> int:
    """Log-odds tier and flags of one white-space separated chunk.  ``starts``
    holds the first letters of the lexicon's entries and of the pronouns."""
    core = chunk.strip(EDGES).lower()
    code = 0
    if not core.isalpha() and core:
        plain = core.translate(DISGUISES)
        if plain != core and plain.isalpha() and any(map(str.isalpha, core)):
            core, code = plain, DISGUISED
    if core[:SHORTEST_STEM] not in starts:
        return code
    if core in SECOND_PERSON:
        code |= PRONOUN
    units = [core] + [core[:k] + "*" for k in range(SHORTEST_STEM, min(LONGEST_STEM, len(core)) + 1)]
    return code | max(lexicon.get(unit, 0) for unit in units)


def word_codes(lexicon: dict[str, int]) -> Memo:
    starts = frozenset(unit.rstrip("*")[:SHORTEST_STEM] for unit in [*lexicon, *SECOND_PERSON])
    return Memo(lambda chunk: word_code(lexicon, starts, chunk))


def text_features(codes: Memo, text: str | None) -> tuple[float, ...]:
    """The feature values of one whole text (null counts as empty)."""
    text = text or ""
    chunks = text.split()
    n = max(len(chunks), 1)
    code = np.fromiter(map(codes.__getitem__, chunks), np.uint8, len(chunks))
    tier = code & 7
    hits = np.flatnonzero(tier)
    pronouns = np.flatnonzero(code & PRONOUN)
    near = 0
    if len(hits) and len(pronouns):
        right = np.searchsorted(pronouns, hits)
        after = pronouns[np.minimum(right, len(pronouns) - 1)]
        before = pronouns[np.maximum(right - 1, 0)]
        near = int(((np.abs(after - hits) <= NEAR) | (np.abs(before - hits) <= NEAR)).sum())
    raw = text.encode("utf-8", "replace")
    size = max(len(raw), 1)
    strong = int((tier >= 4).sum())
    return (strong / n, (len(hits) - strong) / n, float(tier.max(initial=0)),
            float(tier.sum(dtype=np.int64)) / n, math.log1p(len(hits)), near / n, len(pronouns) / n,
            (size - len(raw.translate(None, UPPER))) / size if raw else 0.0,
            (size - len(raw.translate(None, PUNCTUATION))) / size if raw else 0.0,
            float(np.count_nonzero(code & DISGUISED)) / n, math.log1p(len(chunks)))


def with_features(docs: DataFrame, lexicon: dict[str, int], column: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf(FEATURE_TYPE)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codes = word_codes(shared.value)
        for texts in batches:
            yield pd.DataFrame([text_features(codes, t) for t in texts], columns=FEATURES, dtype=float)

    return docs.withColumn(column, measure("text"))


def learn_lexicon(examples: DataFrame, size: int = 4000, least: int = 4) -> dict[str, int]:
    """Words and word beginnings (``stem*``) that toxic texts favour, each
    with its log-odds rounded down (2 to 7).  Counts are of texts a word
    occurs in; ``size`` bounds the list."""
    words = (examples
             .select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
             .where(F.length("word") > 1)
             .groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")))
    stems = [F.when(F.length("word") >= k, F.concat(F.substring("word", 1, k), F.lit("*")))
             for k in range(SHORTEST_STEM, LONGEST_STEM + 1)]
    units = (words.select("toxic", "n", F.explode(F.array_compact(F.array("word", *stems))).alias("unit"))
             .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    totals = examples.agg(F.sum("label"), F.count("*")).first()
    toxic_texts, clean_texts = (totals[0] or 0), totals[1] - (totals[0] or 0)
    odds = (F.log((F.col("toxic") + 0.5) / (toxic_texts + 1.0))
            - F.log((F.col("n") - F.col("toxic") + 0.5) / (clean_texts + 1.0)))
    kept = (units.where(F.col("toxic") >= least).withColumn("odds", odds).where("odds >= 2")
            .orderBy(F.desc(F.col("odds") * F.log1p("toxic")), "unit").limit(size).collect())
    return {row.unit: min(7, int(row.odds)) for row in kept}


@dataclasses.dataclass
class ToxicityModel:
    """A fitted scorer.  Without training texts of both classes ``trees`` is
    null and every text scores 0."""

    lexicon: dict[str, int]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """``docs`` with a double from 0 to 1: how likely the text is toxic.

        Needs a string column ``text``; null and empty texts get a score too.
        Every other column is kept, whatever its name.
        """
        if self.trees is None:
            return docs.withColumn(column, F.lit(0.0))
        packed = docs.select(F.struct("*").alias("row"), "text")
        raw = raw_scores(with_features(packed, self.lexicon, "measured"), self.trees)
        calibrated = self.calibration.transform(raw)
        # A hundredth of the raw score keeps texts of one calibration step in order.
        score = F.col("calibrated") * 0.99 + F.col("raw") * 0.01
        return calibrated.withColumn("final", score).select("row.*", F.col("final").alias(column))


def raw_scores(measured: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(as_vector(measured)).withColumn("raw", vector_to_array("probability")[1])


def as_vector(measured: DataFrame) -> DataFrame:
    flat = measured.select("*", *[F.col(f"measured.{name}").alias(f"f_{name}") for name in FEATURES])
    return VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features").transform(flat)


def fit_toxicity(examples: DataFrame, rounds: int = 12, depth: int = 3, seed: int = 7) -> ToxicityModel:
    """Fit on ``examples`` (text string, label 0 or 1, both not null).

    The caller bounds their number.  One text in four is left out of the trees
    and calibrates their scores, unless one class is missing from either part.
    """
    examples = stored(examples.select("text", F.col("label").cast("int").alias("label"),
                                      (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("held")))
    lexicon = learn_lexicon(examples)
    measured = stored(with_features(examples, lexicon, "measured").drop("text"))
    classes = {(r.held, r.label) for r in measured.select("held", "label").distinct().collect()}
    if len({label for _, label in classes}) < 2:
        return ToxicityModel(lexicon, None, None)
    split = len(classes) == 4
    training = measured.where("not held") if split else measured
    # Few partitions: each tree level is a job, and the table is small.
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=rounds, maxDepth=depth,
                          seed=seed).fit(as_vector(training).coalesce(2))
    scored = raw_scores(measured.where("held") if split else measured, trees)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label",
                                     predictionCol="calibrated").fit(scored.select("raw", "label"))
    return ToxicityModel(lexicon, trees, calibration)
