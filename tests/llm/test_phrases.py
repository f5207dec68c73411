"""Collocations against a plain count of all phrases, on texts made up here."""

import collections
import random
import re

import pytest

from pagepulse.llm import phrases

WORDS = "red lake The the of old stone Éa ß a\x1cb x\x00y 東京 run".split(" ")


def plain(rows, longest=3, least=10, top=2000):
    """Every phrase counted and compared with every longer one."""
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in kept.items():
            if any(100 * b >= 50 * a and len(q) > len(p) and any(q[k:k + len(p)] == p for k in range(len(q))) for q, b in kept.items()):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, totals[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def texts(seed, count):
    pick = random.Random(seed)
    return [(pick.choice(["en", "en", "de", None, "und"]),
             "".join(pick.choice(WORDS) + pick.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x85"]) for _ in range(pick.randint(0, 90))))
            for _ in range(count)]


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_a_plain_count(spark, monkeypatch, top):
    rows = texts(1, 150) + [("en", None), (None, ""), ("en", "..."), ("fr", "a"), ("en", "one two " * 40)] + texts(1, 5)
    # Small parts and blocks, so that phrases cross their borders.
    monkeypatch.setattr(phrases, "SLICE", 50)
    monkeypatch.setattr(phrases, "BLOCK", 70)
    docs = spark.createDataFrame([(l, t, 1, 2) for l, t in rows], "lang string, text string, n long, phrase long")
    assert sorted(map(tuple, phrases.collocations(docs, top=top).collect())) == plain(rows, top=top)


def test_parts_of_a_text_keep_their_phrases(monkeypatch):
    text = " ".join(t for _, t in texts(2, 20))
    whole = [w for part in phrases.words_of(text) for w in part]
    monkeypatch.setattr(phrases, "SLICE", 10)
    assert [w for part in phrases.words_of(text) for w in part] == whole


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_cohesion_is_exact_for_large_counts(spark):
    rows = [(3_000_000_019, 3_000_000_020, 3_000_000_021), (10, 10, 10), (999_999_999_989, 10 ** 12, 999_999_999_999)]
    scored = spark.createDataFrame(rows, "a long, l long, r long")
    from pyspark.sql import functions as F
    found = scored.select("a", "l", "r", phrases.cohesion(F.col("a"), F.col("l"), F.col("r")).alias("s")).collect()
    assert all(row.s == 10 ** 6 * row.a ** 2 // (row.l * row.r) for row in found)
