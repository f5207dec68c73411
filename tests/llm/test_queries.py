"""The ready-made runs over stored tables, compared with plain versions.  Learned
scores and neighbours are only checked for range, order and number of rows.
Texts, names, addresses and secrets are made up."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from pagepulse.llm import personal_data, queries

WORDS = "lake stone river cloud paper winter garden silver copper window letter market engine violin".split()
SPACES = r"[^\x20\x09-\x0D]+"


def prose(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def build_texts():
    pick = random.Random(9)
    texts = [prose(k, 20 + k) for k in range(60)]
    texts += [texts[3], texts[3] + " end", prose(70, 50) + texts[9] + "é", prose(71, 3000), prose(72, 30) + " " + prose(73, 40)]
    texts += [f'{prose(k, 5)} api_key: "{pick.randrange(10 ** 9):x}abc" AKIA{"Q7" * 9} {"0f" * 13} secret=ab token=a.b/c=d1' for k in range(4)]
    texts += [f"{prose(k, 5)} mia{k}@post.example.org 10.0.{k}.255 999.1.1.1 4111 1111 1111 1111 +44 (20) 7946-095{k}" for k in range(9)]
    return [*texts, None, "", " \n", "12 ½ !?", "ÄÖ ß \U0001f600 東京", "the the the the the"]


TEXTS = build_texts()
SOURCES = [("b", "a", None, "ü", "big")[min(4, k % 9)] for k in range(len(TEXTS))]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, columns):
        spark.createDataFrame(rows, columns).write.parquet(f"{folder}/{name}.parquet")

    write("documents", [(k, t, ("en", "xx", None)[k % 3], s, 1, "other") for k, (t, s) in enumerate(zip(TEXTS, SOURCES))],
          "doc_id long, text string, lang string, source string, size int, found string")
    write("labels", [(k, int(k % 5 == 0)) for k in range(60)] + [(61, None), (9999, 1)], "doc_id long, toxic int")
    write("benchmark", [(1, prose(73, 40)), (2, prose(999, 30)), (3, None)], "item_id long, text string")
    vectors = np.random.default_rng(3).standard_normal((120, 16))
    write("embeddings", [(k, v.tolist()) for k, v in enumerate(vectors)] + [(150, None), (200, [0.0] * 16)],
          "vec_id long, embedding array<double>")
    return folder


def fold(key, folds):
    return zlib.crc32(str(key).encode()) % folds


def by_id(result):
    rows = result.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows) == len(TEXTS)
    return [found[k] for k in range(len(TEXTS))]


def spans_of(text, patterns):
    """kind:start:end of all accepted matches of (kind, pattern, test)."""
    found = [(m.start(), k, m.end()) for k, (_, pattern, fits) in enumerate(patterns)
             for m in re.finditer(pattern, text or "") if fits(m)]
    return [f"{patterns[k][0]}:{start}:{end}" for start, k, end in sorted(found)]


def check_spans(rows, patterns):
    for row, text in zip(rows, TEXTS):
        base = spans_of(text, patterns)
        for kind, *_ in patterns:
            assert row[f"n_{kind}"] == sum(s.startswith(kind + ":") for s in base)
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(row.spans.split(","))


def test_toxicity_scores(spark, root):
    for row in by_id(queries.toxicity_scores(spark, root)):
        assert row.held_out == (fold(row.doc_id, 4) == 2)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)


def test_token_count_report(spark, root):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counts = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    assert [tuple(r)[1:] for r in by_id(queries.token_count_report(spark, root))] == [
        (len((t or "").encode()), n, n > 2048) for t, n in zip(TEXTS, counts)]
    assert max(counts) > 2048


def test_document_languages(spark, root):
    for row, text in zip(by_id(queries.document_languages(spark, root)), TEXTS):
        assert row.held_out == (fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        assert row.lang_pred in (["en", "xx"] if any(c.isalpha() for c in text or "") else ["und"])


def test_secret_spans(spark, root):
    check_spans(by_id(queries.secret_spans(spark, root)), [
        ("assign", r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
         lambda m: len(m[1]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)])


def test_personal_data_spans(spark, root):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    check_spans(by_id(queries.personal_data_spans(spark, root)), [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)])


def test_repeated_passages(spark, root):
    raw = [(t or "").encode() for t in TEXTS]
    seen = {}
    for text in raw:
        for k in range(len(text) - 199):
            seen[text[k:k + 200]] = seen.get(text[k:k + 200], 0) + 1
    for row, text in zip(by_id(queries.repeated_passages(spark, root)), raw):
        gone = bytearray(b"." * len(text))
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = b"x" * 200
        kept = bytes(c for c, g in zip(text, gone) if g == ord("."))
        assert tuple(row)[1:] == (len(text), gone.count(b"x"), len(re.findall(b"x+", gone)), hashlib.sha256(kept).hexdigest())


def test_benchmark_leaks(spark, root):
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, root).collect()}
    assert found == {(TEXTS.index(prose(72, 30) + " " + prose(73, 40)), 1)}


def test_source_mix(spark, root):
    sizes = [len(re.findall(SPACES, t or "")) for t in TEXTS]
    names = sorted({s for s in SOURCES if s is not None}) + [None]
    totals = {s: sum(n for n, source in zip(sizes, SOURCES) if source == s) for s in names}
    weights, targets = {s: k % 3 + 1 for k, s in enumerate(names)}, {}
    while len(targets) < len(names):
        rest = (sum(sizes) - sum(targets.values())) / sum(w for s, w in weights.items() if s not in targets)
        full = {s: 3.0 * totals[s] for s in names if s not in targets and rest * weights[s] > 3 * totals[s]}
        targets |= full or {s: rest * weights[s] for s in names if s not in targets}
    rows = by_id(queries.source_mix(spark, root))
    for row, size, source in zip(rows, sizes, SOURCES):
        assert (row["size"], row.source_size) == (size, totals[source]) and math.isclose(row.target, targets[source])
        assert 0 <= row.taken <= 3 * size
    for source in names:
        own = [n for n, s in zip(sizes, SOURCES) if s == source]
        assert abs(sum(r.taken for r, s in zip(rows, SOURCES) if s == source) - targets[source]) <= max(own)


def test_near_duplicate_groups(spark, root):
    prints = []
    for text in TEXTS:
        words = re.findall(SPACES, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[b] for b in range(len(prints)) if (p ^ prints[b]).bit_count() <= 4) for p in prints]
    assert [tuple(r)[1:] for r in by_id(queries.near_duplicate_groups(spark, root))] == [
        (f"{p:016x}", g) for p, g in zip(prints, group)]


def test_nearest_embeddings(spark, root):
    rows = queries.nearest_embeddings(spark, root).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"]) for r in rows] == [(q, n) for q in (0, 50, 100) for n in range(1, 6)]
    assert all(a.score >= b.score for a, b in zip(rows, rows[1:]) if a.query_id == b.query_id)
