"""Language identification by mixture inference.

A text's letters are read as overlapping trigrams.  Each language gives every
n-gram a probability, learned from texts whose language is known.  A text is
then explained as a mixture: expectation-maximisation estimates what share of
its n-grams each language produced.  Languages join the mixture one at a time,
and only while the gain in log-likelihood exceeds a penalty per language.
"""

from __future__ import annotations

import dataclasses
import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
# Word characters include signs such as fractions, which aren't letters.
WORD = re.compile(r"[^\W\d_]")
RESULT = "lang string, score double, langs array<string>, shares array<double>"


@functools.cache
def letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is none."""
    return np.fromiter((ord(c.lower()[0]) if (c := chr(k)).isalpha() else 32 for k in range(0x110000)), np.uint32, 0x110000)


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in WORD.finditer(text))


def buckets_of(text: str) -> np.ndarray:
    """Hash buckets of the letter trigrams of ``text``, in lower case; any run
    of other characters counts as one space."""
    codes = letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "<u4")]
    space = codes == 32
    repeated = space[1:] & space[:-1]
    if repeated.any():
        codes = codes[1:][~repeated]
    mixed = codes[:-2] * np.uint32(2654435761) ^ codes[1:-1] * np.uint32(2246822519)
    return (mixed * np.uint32(3266489917) ^ codes[2:] * np.uint32(668265263)) * np.uint32(374761393) >> np.uint32(16)


def counts_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    found = np.bincount(buckets_of(text), minlength=BUCKETS)
    present = np.flatnonzero(found)
    return present, found[present].astype(np.float64)


def mix(likelihood: np.ndarray, counts: np.ndarray, members: list[int], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of ``members`` by expectation-maximisation, and each n-gram's
    probability under that mixture."""
    chosen = likelihood[:, members]
    shares = np.full(len(members), 1 / len(members))
    for _ in range(rounds):
        weighted = chosen * shares
        new = (counts / weighted.sum(1)) @ weighted / counts.sum()
        done = np.abs(new - shares).max() < 1e-3
        shares = new
        if done:
            break
    return shares, chosen @ shares


def explain(log_table: np.ndarray, table: np.ndarray, text: str, penalty: float,
            rounds: int = 30) -> tuple[list[int], np.ndarray]:
    """The languages (column numbers) of a text, and their shares."""
    present, counts = counts_of(text)
    likelihood = table[present]
    alone = counts @ log_table[present]
    members = [int(alone.argmax())]
    best, shares = float(alone.max()), np.ones(1)
    mixture = likelihood[:, members[0]]
    while len(members) < table.shape[1]:
        # How fast the log-likelihood rises if a language gets a small share.
        gain = (counts / mixture) @ likelihood
        gain[members] = -np.inf
        trial = [*members, int(gain.argmax())]
        if gain.max() <= counts.sum():
            break
        new_shares, new_mixture = mix(likelihood, counts, trial, rounds)
        value = float(counts @ np.log(new_mixture))
        if value - best <= penalty * np.log(counts.sum() + 1):
            break
        members, best, shares, mixture = trial, value, new_shares, new_mixture
    return members, shares


@dataclasses.dataclass
class LanguageModel:
    """Learned languages and their n-gram probabilities (bucket x language)."""

    languages: list[str]
    table: np.ndarray

    def identify(self, docs: DataFrame, column: str = "language", penalty: float = 8.0) -> DataFrame:
        """``docs`` with a struct: main language, its share, and the full
        language set with shares, largest first.

        Texts that are null or hold no letter get ``und``, 0 and empty lists;
        so does every text if no language was learned.  Equal shares keep the
        order of the language names.
        """
        shared = docs.sparkSession.sparkContext.broadcast((self.languages, self.table))

        @F.pandas_udf(RESULT)
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            languages, table = shared.value
            log_table = np.log(table)

            def one(text: str | None):
                if not text or not languages or not has_letter(text):
                    return "und", 0.0, [], []
                members, shares = explain(log_table, table, text, penalty)
                order = sorted(range(len(members)), key=lambda k: (-shares[k], members[k]))
                return (languages[members[order[0]]], min(1.0, float(shares[order[0]])),
                        [languages[members[k]] for k in order], [float(shares[k]) for k in order])

            for texts in batches:
                yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score", "langs", "shares"])

        return docs.withColumn(column, predict("text"))


def fit_languages(examples: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from ``examples`` (text, lang).  Rows with a null are left out.

    N-grams are counted where the texts lie; the driver receives one number
    for each language and bucket at most.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if has_letter(text):
                    present, counts = counts_of(text)
                    totals.setdefault(lang, np.zeros(BUCKETS))[present] += counts
        for lang, counts in totals.items():
            present = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": present, "n": counts[present]})

    rows = (examples.where("text is not null and lang is not null").select("lang", "text")
            .mapInPandas(count, "lang string, bucket int, n double")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    table = np.full((BUCKETS, len(languages)), smoothing)
    column = {lang: k for k, lang in enumerate(languages)}
    table[rows["bucket"], rows["lang"].map(column).astype(int)] += rows["n"]
    return LanguageModel(languages, table / table.sum(0) if languages else table)
