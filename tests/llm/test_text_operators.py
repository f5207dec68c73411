"""Each operator against a plain version of what it computes, on small texts
built here.  Names, numbers, addresses and secrets in them are made up."""

import collections
import itertools
import os
import random
import re
import string

import numpy as np
import pytest
from tokenizers import Tokenizer

from pagepulse.llm import (components, decontamination, languages, mixing, neighbours, personal_data,
                           repeated_passages, secret_scan, shared, simhash, token_counts, toxicity)

WORDS = "lake stone river cloud paper winter garden silver copper window letter market engine violin".split()
ODD = [None, "", " ", "\n\t", "x", "ÄÖ ß \u2028 \U0001f600", "a" * 3000, "the the the the the"]


def prose(seed, count):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ed"]) for _ in range(count))


def docs(spark, texts, **more):
    rows = [(k, t, *(v[k] for v in more.values())) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in more)]))


def test_repeated_passages_equal_a_plain_count(spark):
    shared = prose(1, 60)
    texts = [prose(2, 80) + shared + prose(3, 50), shared, prose(4, 30) + shared[20:] + "é" * 150, prose(5, 90),
             prose(5, 90), prose(5, 90)[:-9] + "!", "ab" * 300, *ODD]
    seen = collections.Counter(t[k:k + 200] for t in [(t or "").encode() for t in texts] for k in range(len(t) - 199))
    for row in repeated_passages.without_repeats(docs(spark, texts)).collect():
        raw = (texts[row.doc_id] or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 199):
            if seen[raw[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        assert (row.n_removed, row.n_spans, bytes(row.kept)) == (sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)


def test_pieces_of_a_long_text_don_t_change_the_passages(monkeypatch):
    raw = prose(8, 900).encode()
    whole = {(p, s) for _, f, l, _, p, _ in repeated_passages.blocks(raw) for s in range(f, l + 1)}
    monkeypatch.setattr(repeated_passages, "PIECE", 333)
    assert whole == {(p, s) for _, f, l, _, p, _ in repeated_passages.blocks(raw) for s in range(f, l + 1)}


def test_near_duplicate_groups_equal_all_pairs(spark):
    base = prose(11, 300)
    texts = [base, base.upper(), base + " more", prose(12, 200), *ODD, base]
    found = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    prints = [simhash.fingerprint(t, 4) & (2 ** 64 - 1) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            group[a] = min(group[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert [found[k].component for k in range(len(texts))] == group
    assert found[0].component == found[1].component == found[len(texts) - 1].component


def test_crowded_table_values_are_linked_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    prints = [1 << a | 1 << b for a in range(8) for b in range(a)] + [0xFFFF << 40]
    rows = spark.createDataFrame([(p,) for p in prints], "print long")
    linked = components.connected_components(simhash.fingerprint_links(rows)).collect()
    assert {r.node for r in linked} == set(prints[:-1]) and len({r.component for r in linked}) == 1


def test_components_of_a_chain_and_a_loop(spark):
    links = [(k, k + 1) for k in range(30)] + [(50, 52), (52, 51), (51, 50), (60, 60), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), 50: 50, 51: 50, 52: 50}


def test_benchmark_passages_with_changed_words_are_found(spark):
    item = prose(21, 30)
    words = item.split()
    words[4] = words[12] = words[20] = "other"
    texts = [prose(22, 40) + " " + item.upper().replace(" ", "!! ") + prose(23, 9), " ".join(words), prose(24, 200), *ODD]
    bench = spark.createDataFrame([(7, item), (8, None), (9, ""), (None, item)], "item_id long, text string")
    found = decontamination.contaminated(docs(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 7)}
    assert decontamination.without_contaminated(docs(spark, texts), bench).count() == len(texts) - 2


def test_masks_meet_every_window_with_two_changes():
    for a in range(decontamination.WINDOW):
        for b in range(a):
            assert any(not {a, b} & {start + k for k in mask} for mask in decontamination.MASKS
                       for start in range(decontamination.WINDOW - decontamination.SPAN + 1))


def test_short_benchmark_items_are_found_inside_long_texts(spark):
    items = {n: " ".join(f"{w}{n}" for w in WORDS[:n]) for n in range(1, 13)} | {20: "法国的首都是哪里"}
    texts = {n: f"{prose(n, 90)} {item} {prose(-n, 90)}" for n, item in items.items()} | {20: "请问法国的首都是哪里呢", 21: prose(21, 200)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.contaminated(table, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(n, n) for n in items]


def test_short_items_share_a_seed_with_every_allowed_change():
    for length in range(1, decontamination.WINDOW):
        item = decontamination.word_hashes(" ".join(WORDS[:length]))
        seeds = {int(s) for _, found, _ in decontamination.item_seeds(item) for s in found}
        allowed = max(n for n in range(length) if length - n >= decontamination.AGREEMENT * length)
        for changed in itertools.combinations(range(length), allowed):
            words = ["other" if k in changed else w for k, w in enumerate(WORDS[:length])]
            text = decontamination.word_hashes(f"{prose(1, 20)} {' '.join(words)} {prose(2, 20)}")
            assert seeds & {int(s) for _, found, _ in decontamination.text_seeds(text, [length]) for s in found}


def test_sources_are_mixed_to_their_targets(spark):
    texts = [prose(k, 5 + k % 40) for k in range(900)] + ODD
    names = [("a", "b", "c", None)[min(3, k * k % 7)] for k in range(len(texts))]
    table = docs(spark, texts, source=names, mix=names)
    mixed = mixing.mix(table.drop("mix")).collect()
    for source in set(names):
        rows = [r.mix for r in mixed if r.source == source]
        assert sum(r["size"] for r in rows) == rows[0].source_size
        assert abs(sum(r["size"] * r.repeats for r in rows) - rows[0].target) <= 45
    assert all(0 <= r.mix.repeats <= 3 for r in mixed) and len(mixed) == len(texts)
    assert mixing.share_targets([10, 100, 0], [1, 1, 5]) == [30.0, 80.0, 0.0]
    assert mixing.mix(table.limit(0).drop("mix")).count() == 0


def test_token_counts_equal_the_library(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    texts = [*ODD, "Don't STOP, it's 12.5% <|endoftext|>x", "naïve cafe\u0301 İstanbul 東京 ½", "a\x1cb\x85c\u00a0d", prose(31, 90)]
    library = Tokenizer.from_str(definition)
    for row in token_counts.count_tokens(docs(spark, texts), definition).collect():
        assert row.tokens.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text


def test_personal_data_rules_equal_plain_patterns():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    fits = [lambda t: True, lambda t: all(int(p) <= 255 for p in t.split(".")),
            lambda t: 14 <= len(re.sub("[^0-9]", "", t)) <= 19 and personal_data.luhn(re.sub("[^0-9]", "", t)),
            lambda t: 10 <= len(re.sub("[^0-9]", "", t)) <= 15]
    pick = random.Random(5)
    for _ in range(5000):
        text = "".join(pick.choices("aé@..1123+- (4444.b", k=50))
        assert personal_data.rule_spans(text) == sorted(
            (m.start(), k, m.end()) for k, p in enumerate(plain) for m in re.finditer(p, text) if fits[k](m.group()))


def test_the_tagger_adds_other_layouts_and_redaction_keeps_the_rest(spark):
    pick = random.Random(6)
    texts = [f"{prose(k, 9)} +1 (555) {pick.randint(200, 999)}-{pick.randint(1000, 9999)} {prose(-k, 9)} "
             f"{pick.choice(WORDS)}{k}@{pick.choice(WORDS)}.example.org {k}.{k % 7}.3.4 so" for k in range(250)]
    tagger = personal_data.fit_tagger(docs(spark, texts))
    table = docs(spark, ["call 555-321-7654 today", "ann@example.org or +1 555 321 7654", prose(1, 50), *ODD])
    found = [r.text for r in personal_data.redact(table, tagger).orderBy("doc_id").collect()]
    assert found == ["call [phone] today", "[email] or [phone]", prose(1, 50), *ODD]
    assert personal_data.fit_tagger(table.limit(0)) is None


def test_the_tagger_learns_from_rare_personal_data(spark):
    texts = [f"{prose(k, 12)} {k * 7919} {prose(-k, 12)}" for k in range(12_000)]
    texts[700] += " write to ann@example.org"
    texts[9000] += " call +1 555 321 7654"
    pieces = personal_data.training_pieces(docs(spark, texts))
    kinds = [{k for _, k, _ in personal_data.rule_spans(piece)} for piece in pieces]
    assert {0} in kinds and {3} in kinds and len(pieces) == 2 + len(personal_data.KINDS) * personal_data.PIECES_EACH
    assert personal_data.fit_tagger(docs(spark, texts)) is not None


def test_a_long_text_of_numbers_needs_little_memory():
    class Tagger:
        """Stands for a trained tagger, and finds nothing."""
        largest = 0

        def scores(self, windows):
            self.largest = max(self.largest, len(windows))
            return np.zeros((*windows.shape, 9), np.float32)

    pick = random.Random(1)
    text = "".join(pick.choices("0123456789 ", k=2_000_000))
    tagger = Tagger()
    assert personal_data.tagged_spans(tagger, [text]) == [[]]
    assert tagger.largest < personal_data.GROUP + personal_data.SECTION // personal_data.STRIDE + 20
    assert max(map(len, personal_data.surroundings(text))) <= personal_data.PIECE + 2 * personal_data.WINDOW


def test_sections_of_a_text_don_t_change_its_spans(spark, monkeypatch):
    # Numbers made up for the test.
    pick = random.Random(2)
    texts = [" ".join(f"call {pick.randint(200, 999)}-{pick.randint(200, 999)}-{pick.randint(1000, 9999)} at {pick.randint(1, 12)}"
                      for _ in range(60)) for _ in range(4)]
    examples = [f"call +1 (555) {pick.randint(200, 999)}-{pick.randint(1000, 9999)} at {pick.randint(1, 12)}" for _ in range(200)]
    tagger = personal_data.fit_tagger(docs(spark, examples))
    whole = personal_data.tagged_spans(tagger, texts)
    monkeypatch.setattr(personal_data, "SECTION", 300)
    assert sum(map(len, whole)) > 100 and personal_data.tagged_spans(tagger, texts) == whole


def test_parts_outside_of_spans():
    pick = random.Random(3)
    for _ in range(200):
        spans = sorted((s, 0, s + pick.randint(1, 9)) for s in pick.choices(range(60), k=pick.randint(0, 6)))
        free = shared.outside(spans)
        for start, end in itertools.combinations(range(0, 70, 3), 2):
            assert free(start, end) == all(e <= start or end <= s for s, _, e in spans)


def test_secrets(spark):
    noise = "".join(random.Random(4).choices(string.ascii_letters + string.digits, k=32))
    texts = [f'Token="abcdef12" AKIA{"A1" * 8} {"0a" * 12}', f"the auth key is {noise} ok", f"plain {noise}",
             "the auth key is authentication_token_provider", "secret=abc", *ODD]
    rows = secret_scan.find_secrets(docs(spark, texts)).orderBy("doc_id").collect()
    assert [[s.kind for s in r.found.spans] for r in rows] == [
        ["assign", "access", "hex"], ["novel"], [], [], []] + [["hex"] if t == "a" * 3000 else [] for t in ODD]
    assert texts[1][rows[1].found.spans[0].start:rows[1].found.spans[0].end] == noise


def test_secrets_in_unquoted_assignments_and_far_from_the_word():
    # Random strings made up for the test, not real credentials.
    noise = "".join(random.Random(4).choices(string.ascii_letters + string.digits, k=32))
    judge = secret_scan.NoveltyJudge(secret_scan.CODE)
    for before in ("aws_secret_access_key=", "private_key=", "pwd=", "auth=", "auth:", "a key, auth: " + "so " * 15):
        for value in (noise, noise[:22] + "=="):
            text = f"{before}{value} ok"
            assert secret_scan.novel_spans(judge, text, []) == [(len(before), 3, len(before) + len(value))], text
    assert secret_scan.novel_spans(judge, "auth " + "so " * 17 + noise, []) == []


def test_the_compressor_tells_random_strings_from_names():
    # Random strings made up for the test, not real credentials.
    identifiers = "counter intelligence international theme preferences refresh header http-equiv"
    judge = secret_scan.NoveltyJudge(f"{identifiers}\n{secret_scan.CODE}")
    pick = random.Random(8)
    expected = {string.ascii_uppercase + "234567": 0.98, string.ascii_letters: 0.95, string.ascii_uppercase: 0.98,
                string.ascii_letters + string.digits: 0.95, "0123456789abcdef": 0.9, string.ascii_lowercase: 0.4}
    for before in ("auth ", prose(71, 90) + " auth "):
        for characters, share in expected.items():
            values = ["".join(pick.choices(characters, k=20)) for _ in range(100)]
            found = sum(secret_scan.novel_spans(judge, before + v, []) != [] for v in values)
            assert found >= 100 * share, (characters, found)
        for name in ("CounterIntelligence", "authentication_token_provider", "2024-01-15-10-22-33", "internationalization",
                     "user.preferences.theme", "http-equiv-refresh-header", "1234567890123456"):
            assert secret_scan.novel_spans(judge, before + name, []) == [], name


def test_languages_and_their_mixture(spark):
    sounds = {"aa": "lo mi ra su te".split(), "bb": "grk zwt pflu schn ox".split()}

    def text(lang, seed, count=60):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(sounds[lang], k=3)) for _ in range(count))

    langs = ["aa", "bb"] * 40
    model = languages.fit_languages(docs(spark, [text(lang, k) for k, lang in enumerate(langs)], lang=langs))
    table = docs(spark, [text("aa", 91), text("bb", 92), text("aa", 93) + " " + text("bb", 94, 25), "12 !?", "½ ² ③", *ODD[:4]])
    found = [r.language for r in model.identify(table).orderBy("doc_id").collect()]
    assert [f.lang for f in found] == ["aa", "bb", "aa"] + ["und"] * 6
    assert [f.langs for f in found[:3]] == [["aa"], ["bb"], ["aa", "bb"]] and 0.5 < found[2].score < 0.9


def test_toxicity_on_held_out_texts(spark):
    bad = ["you grotbag", "grotbags all", "what a zounderkite"]
    texts = [prose(k, 25) + (" " + bad[k % 3] if k % 4 == 0 else "") for k in range(400)]
    examples = docs(spark, texts[:300]).selectExpr("text", "int(doc_id % 4 = 0) as label")
    model = toxicity.fit_toxicity(examples)
    scored = model.score(docs(spark, texts[300:] + ODD, raw=["kept"] * (100 + len(ODD)))).orderBy("doc_id").collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in scored[:100])
    assert all(0 <= r.score <= 1 and r.raw == "kept" for r in scored)
    assert toxicity.fit_toxicity(examples.where("label = 0")).score(docs(spark, ODD)).where("score = 0").count() == len(ODD)


def test_neighbours_equal_brute_force_when_every_leaf_is_opened(spark):
    vectors = np.random.default_rng(1).standard_normal((300, 8))
    vectors[20:40] = vectors[3]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, "vec_id % 3 = 0", share=1.0).orderBy("query_id", "rank").collect()
    for query in range(0, 300, 3):
        scores = neighbours.cosines(vectors[query], vectors)
        order = [k for k in np.lexsort((np.arange(300), -scores)) if k != query][:5]
        assert [r.vec_id for r in found if r.query_id == query] == order
    assert neighbours.nearest(table.limit(0), "true").count() == 0


def test_neighbours_in_small_tables_and_recall(spark):
    random = np.random.default_rng(2)
    for count in (1, 4, 12):
        table = spark.createDataFrame([(k, random.standard_normal(8).tolist()) for k in range(count)], "vec_id long, embedding array<double>")
        found = neighbours.nearest(table, "true").groupBy("query_id").count().collect()
        assert sorted(r["count"] for r in found) == [min(5, count - 1)] * (count if count > 1 else 0)
    vectors = random.standard_normal((3000, 24))
    vectors[100:160] = vectors[0] * np.arange(1, 61)[:, None]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows, hits = neighbours.nearest(table, "vec_id % 50 = 0").collect(), 0
    for query in range(0, 3000, 50):
        scores = neighbours.cosines(vectors[query], vectors)
        best = [k for k in np.lexsort((np.arange(3000), -scores)) if k != query][:5]
        hits += len({r.vec_id for r in rows if r.query_id == query} & set(best))
    assert hits >= 0.9 * 300


def test_rows_without_an_id_and_repeated_rows(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    one, two, three, leak = (prose(k, 60) for k in range(51, 55))
    rows = [(None, one), (None, two), (4, two), (3, two), (7, three), (7, three), (7, three), (None, leak)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, str(tmp_path))
    assert {tuple(r) for r in kept.collect()} == {(None, one), (3, two), (7, three), (None, leak)} and kept.count() == 4
    spark.createDataFrame([(1, leak), (2, WORDS[0])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.drop_benchmark_leaks(spark, kept, str(tmp_path)).count() == 3


def test_row_keys_of_files_and_of_other_rows(spark, tmp_path):
    table = docs(spark, [prose(k, 5) for k in range(50)] + ODD)
    table.repartition(7).write.parquet(f"{tmp_path}/texts")
    for source in (table, spark.read.parquet(f"{tmp_path}/texts"), spark.read.parquet(f"{tmp_path}/texts").where("doc_id % 3 = 0")):
        keyed = shared.with_row_key(source, "row")
        first = {(r.row, r.doc_id) for r in keyed.collect()}
        assert len({row for row, _ in first}) == len(first) == source.count()
        assert first == {(r.row, r.doc_id) for r in keyed.where("row >= 0").select("row", "doc_id").collect()}


def test_samples_hold_rare_values_and_are_not_empty_in_huge_tables(spark):
    counts = spark.createDataFrame([(10 ** k,) for k in range(16)], "n long")
    for n, limit in counts.select("n", shared.hash_limit(counts["n"], 10_000)).collect():
        assert abs(limit / 2 ** 63 * n - min(n, 10_000)) < 1
    table = spark.range(20_000).selectExpr("id", "case when id < 5 then 'rare' when id < 30 then null else 'common' end as lang", "1 as limit_")
    picked = shared.sampled_each(table, "id", "lang", 2000)
    found = {r.lang: r["count"] for r in picked.groupBy("lang").count().collect()}
    assert picked.columns == table.columns and set(found) == {"rare", "common"}
    assert found["rare"] == 5 and 1700 < found["common"] < 2300


def test_pipeline_keeps_the_columns(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    texts = [prose(k, 40) for k in range(60)] + ODD
    table = docs(spark, texts, lang=["en"] * len(texts), source=["s", None] * (len(texts) // 2)).selectExpr(
        "*", "length(text) as n_chars", "1 as mix", "2 as row", "3 as found", "4 as toxicity", "5 as `_row`", "6 as component")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == table.columns
    assert {tuple(r) for r in result.select("mix", "row", "found", "toxicity", "_row", "component").collect()} == {(1, 2, 3, 4, 5, 6)}
    assert result.where("doc_id = 5").count() == 0 and result.where("doc_id < 60").select("doc_id").distinct().count() > 30
