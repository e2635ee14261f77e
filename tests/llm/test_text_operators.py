"""Text operators against brute-force versions on small tables that the tests make up."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import string
import time

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import (
    byte_bpe,
    fingerprints,
    jaccard_join,
    passage_dedup,
    personal_data,
    quality_ledger,
    quality_model,
    queries,
    repeats,
    source_mixing,
    substring_dedup,
    url_filter,
)
from marketlens.llm.arrow_columns import add_columns

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ODD_TEXTS = [None, "", " \t\n", "a", "A", "a " * 300, "é" * 200, "x\ny\nx\ny\n" * 20, "漢字かな " * 40]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: shared passages, near copies with a few changed words, exact copies and odd texts."""
    rnd = random.Random(11)
    passage = " ".join(f"p{rnd.randrange(90)}" for _ in range(60))
    made = []
    for _ in range(20):
        base = [f"w{rnd.randrange(2000)}" for _ in range(rnd.choice([3, 8, 40, 150]))]
        for _ in range(rnd.choice([1, 2, 6])):
            words = list(base)
            for _ in range(rnd.randrange(1 + len(words) // 20)):
                words[rnd.randrange(len(words))] = f"e{rnd.randrange(99)}"
            made.append(" ".join(words) + ("\n" + passage[rnd.randrange(80):] if rnd.random() < 0.3 else ""))
    return list(enumerate(made + ODD_TEXTS + made[:3]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A clashing column name from another step must not get in the way.
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "en", 1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, spans int").repartition(3)


def words_of(text):
    return WORDS.findall(text or "")


def shingles(text, size=5):
    words = words_of((text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_repeated_passages_equal_a_scan_of_all_windows(docs, texts):
    seen, expected = set(), {}
    for i, text in texts:
        words, gone = words_of(text), set()
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            gone |= set(range(a, a + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for a, w in enumerate(words) if a not in gone))
    found = passage_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
    assert any(v[1] for v in expected.values())


def test_repeated_byte_strings_equal_a_scan_of_all_windows(docs, texts):
    seen, expected = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        own = {data[a : a + 50] for a in range(len(data) - 49)}
        gone = {b for a in range(len(data) - 49) if data[a : a + 50] in seen for b in range(a, a + 50)}
        seen |= own
        expected[i] = bytes(c for a, c in enumerate(data) if a not in gone)
    found = substring_dedup.remove_repeated_bytes(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert all(len(r.kept) + sum(s.end - s.start for s in r.removed) == len((r.text or "").encode()) for r in found)


def test_a_common_phrase_in_many_surroundings_is_no_repeat(spark):
    # Made-up texts: 36 shared bytes between random letters, so that no two have 50 bytes in common; only the last text is a copy.
    rnd, n, phrase = random.Random(9), 250_000, "the same thirty-six bytes every time"
    letters = "".join(rnd.choices(string.ascii_letters, k=60 * n))
    rows = [(i, letters[60 * i : 60 * i + 30] + phrase + letters[60 * i + 30 : 60 * i + 60]) for i in range(n)]
    docs = spark.createDataFrame([*rows, (n, rows[7][1])], "doc_id long, text string").repartition(8)
    found = substring_dedup.remove_repeated_bytes(docs).filter(F.size("removed") > 0)
    assert [(r.doc_id, bytes(r.kept)) for r in found.collect()] == [(n, b"")]


def test_first_shuffle_is_gone_once_its_result_is_stored(spark, docs):
    def shuffles():
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}

    texts, before = repeats.keyed_texts(docs, "doc_id", "text"), shuffles()
    found = repeats.find_repeats(texts, repeats.Scheme("bytes", 50, 24, within=False))
    assert shuffles() <= before
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
    assert found.count() > 0


def test_long_minimum_lengths_find_the_whole_repeat(spark):
    rnd, rows, expected = random.Random(5), [], {}
    for i in range(0, 16, 2):
        shared, *own = ("".join(rnd.choices(string.ascii_lowercase, k=1200)) for _ in range(3))
        rows += [(i, own[0] + "A" + shared), (i + 1, own[1] + "B" + shared + "C")]
        expected |= {i: (own[0] + "A" + shared).encode(), i + 1: (own[1] + "BC").encode()}
    found = substring_dedup.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), min_bytes=900)
    assert {r.doc_id: bytes(r.kept) for r in found.collect()} == expected


def test_linked_groups_equal_all_pairs(docs, texts):
    sets, parent = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    found = jaccard_join.link_near_duplicates(docs, keep=["doc_id"]).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), top(i)) for i in sets}


def test_one_document_of_each_group_stays_with_null_or_repeated_ids(spark):
    # Made-up texts: three groups of near copies, and three rows without words.
    near = {g: [" ".join(f"{g}{i}" for i in range(n)) for n in (60, 61, 62)] for g in "abc"}
    rows = [*((None, t) for t in near["a"] + near["a"][:1]), *((7, t) for t in near["b"]), (None, near["c"][0]), (9, near["c"][1]), (8, near["c"][2]),
            (None, ""), (5, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text[:1]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert collections.Counter(kept) == collections.Counter([(None, "a"), (7, "b"), (8, "c"), (None, ""), (5, "")])


def test_fingerprints_and_edits(docs, texts):
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    order = [(i, t or "") for i, t in reversed(texts)]
    for at, (i, text) in enumerate(order):
        following, half = order[(at + 1) % len(order)][1], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        a, b = shingles(text), shingles(edited)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(found[i].near_edited - (len(a & b) / len(a | b) if a | b else 1)) < 0.2
    assert found[0].fingerprint == found[len(texts) - 3].fingerprint


def test_mix_reaches_targets(docs):
    rows = source_mixing.mix_sources(docs, [5, 2, 1]).collect()
    assert len(rows) == docs.count() and sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    taken = collections.Counter()
    for r in rows:
        taken[r.source] += r.taken
        assert r.size == len(words_of(r.text)) and 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[r.source] - r.target) <= 0.05 * r.target + 5 for r in rows)
    again = source_mixing.mix_sources(docs.repartition(5), [5, 2, 1]).collect()
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in again}


@pytest.fixture(scope="module")
def ranks():
    return queries.tokenizer_ranks()


def test_token_ids_equal_the_public_encoder_and_decode_to_the_text(docs, texts, ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    public = tiktoken.Encoding("public", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()
    for r in coded:
        ids = [int.from_bytes(r.token_ids[i : i + 4], "little") for i in range(0, len(r.token_ids), 4)]
        assert ids == public.encode_ordinary(r.text or "") and r.decoded == (r.text or "")
    in_one_pass = byte_bpe.encode_documents(docs, ranks, decoded="back", keep=["doc_id"])
    assert in_one_pass.columns == ["doc_id", "token_ids", "back"]
    assert {(r.doc_id, bytes(r.token_ids), r.back) for r in in_one_pass.collect()} == {(r.doc_id, bytes(r.token_ids), r.decoded) for r in coded}
    rnd, known = random.Random(2), byte_bpe.PieceIds(byte_bpe.MergeTransducer(ranks))
    for alphabet in ("ab", "the in", "aab \n", "\x1c\x85\u3000 a", "漢字💥🏽é", "!*# 09"):
        for _ in range(200):
            text = "".join(rnd.choices(alphabet, k=40))
            packed = b"".join(i.to_bytes(4, "little") for i in public.encode_ordinary(text))
            assert byte_bpe.encode_text(text, known) == packed


def test_bpe_forgetting_in_the_middle_of_a_piece_changes_no_token(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_TRANSITIONS", 20)
    merges = [b"ab", b"bc", b"abc", b"ca", b"cab", b"aa", b"aaaa", b"abca", b"bb"]
    ranks = {bytes((b,)): b for b in range(256)} | {token: 256 + i for i, token in enumerate(merges)}
    transducer, rnd = byte_bpe.MergeTransducer(ranks), random.Random(5)
    for _ in range(500):
        piece = "".join(rnd.choices("abc", k=rnd.randint(0, 40))).encode()
        expected = b"".join(i.to_bytes(4, "little") for i in byte_bpe.merge_bytes(piece, ranks))
        assert transducer.encode(piece) == expected


def test_sure_personal_data_equals_plain_patterns():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
             r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return [True, kind != 1 or all(int(p) < 256 for p in text.split(".")), 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                9 <= len(digits) <= 15][kind]

    rnd = random.Random(3)
    parts = ["ab@c.d", "@", "a", ".", "1", "+1", " ", "-", "(", "555", "0", "_", "é", "25", "4111 1111 1111 1111", ".1.1.1"]
    for _ in range(5000):
        text = "".join(rnd.choices(parts, k=rnd.randrange(25)))
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(plain) for m in re.finditer(p, text) if valid(k, m.group()))
        assert personal_data.sure_spans(text) == expected


def test_candidates_add_loose_notations_and_leave_other_numbers(spark):
    model = personal_data.train_candidate_model(spark)
    # Invented people and numbers.
    rows = [(1, "call me: (555) 123-4567 ok"), (2, "write to jo.reed [at] example [dot] com now"), (3, "order 1234567890 of 2021-03-04"), (4, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), model, redacted=True)
    assert {r.doc_id: r.text for r in found.collect()} == {
        1: "call me: <PHONE> ok", 2: "write to <EMAIL> now", 3: "order 1234567890 of 2021-03-04", 4: None}


def test_candidates_cover_spelled_out_addresses_slashes_and_short_numbers(spark):
    model = personal_data.train_candidate_model(spark)
    # Invented people and numbers.
    texts = {"mail jane[at]example.com now": "mail <EMAIL> now", "write to jane at example dot com please": "write to <EMAIL> please",
             "phone: 030/12345678 ok": "phone: <PHONE> ok", "call 555-1234 today": "call <PHONE> today",
             "we met at noon. Then it rained": None, "from 12/03/2021 to 2021-03-04": None, "the price is 1999-2005": None,
             "it was sold at 9.50 there": None, "order 1234567 left": None}
    found = personal_data.find_personal_data(spark.createDataFrame([(t, t) for t in texts], "was string, text string"), model, redacted=True)
    assert {r.was: r.text for r in found.collect()} == {t: new or t for t, new in texts.items()}


def test_rule_measurements_and_ablation(docs, texts):
    ledger = quality_ledger.record_failures(quality_ledger.measure_texts(docs)).cache()
    found = {r.doc_id: r for r in ledger.collect()}
    for i, text in texts:
        words = words_of(text)
        windows = [tuple(words[a : a + 5]) for a in range(len(words) - 4)]
        counts = collections.Counter(windows)
        repeated = {b for a, w in enumerate(windows) if counts[w] > 1 for b in range(a, a + 5)}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    alone = {r.rule: r.failed_alone for r in quality_ledger.policy_ablation(ledger, "base").collect()}
    bit = quality_ledger.rule_bits(["few_words"])
    both = quality_ledger.rule_bits(["few_words", "repeated_passages"])
    assert alone["few_words"] == sum(r.failures & both == bit for r in found.values())
    ledger.unpersist()


def test_url_rules_and_classifier(spark):
    model = url_filter.train_url_classifier(url_filter.labelled_urls(spark))
    rows = [("http://A.example.ORG/es/1", "block"), ("http://a.example.org/fr/1?x=/es/", "allow"), ("x://b.com/de/", "block"), (None, "allow"),
            ("nothing", "allow"), ("https://www.best-casino.example.net/en/1", "block"), ("https://garden.example.net/en/1", "allow")]
    pages = spark.createDataFrame([(u, v, "old") for u, v in rows], "url string, expected string, host string")
    assert all(r.verdict == r.expected for r in url_filter.judge_urls(pages, model, queries.URL_RULES).collect())


def test_url_ngrams_equal_slices_and_long_urls_end_soon(spark):
    texts = ["", "a", "ab", "abc", "a💥é漢b", "x" * 50]
    made = spark.createDataFrame([(t,) for t in texts], "t string").select("t", url_filter._ngrams(F.col("t"), "h").alias("grams"))
    for t, grams in made.collect():
        framed = f"^{t}$"
        assert grams == ["h" + framed[i : i + n] for n in (3, 4, 5) for i in range(max(1, len(framed) - n + 1))]
    model = url_filter.train_url_classifier(url_filter.labelled_urls(spark))
    long = spark.createDataFrame([("http://a.example.org/" + "path/" * 20_000,)], "url string")
    begun = time.monotonic()
    assert url_filter.judge_urls(long, model, {}).count() == url_filter.judge_urls(long, model, {}).filter("unwanted IS NOT NULL").count() == 1
    assert time.monotonic() - begun < 60


def test_personal_data_in_a_long_text_ends_soon(spark):
    # Invented numbers, half of them well-formed; the time for a text grows with its length, not with its square.
    model, part = personal_data.train_candidate_model(spark), "phone: (555) 123-4567 or +1 555 123 4567 ok, "
    begun, text = time.monotonic(), part * 30_000
    sure = personal_data.sure_spans(text)
    found = sorted(sure + personal_data.added_spans(text, sure, model))
    one = sorted(personal_data.sure_spans(part) + personal_data.added_spans(part, personal_data.sure_spans(part), model))
    assert len(one) == 2 and found == [(s + i * len(part), k, e + i * len(part)) for i in range(30_000) for s, k, e in one]
    assert time.monotonic() - begun < 60


def test_quality_model_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (queries.read_table(spark, root, t) for t in ("documents", "labels"))
    taught = quality_model.train_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    tested = quality_model.score_quality(docs, taught).join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    right = [r.good_quality == (r.quality == 1) for r in tested]
    assert sum(right) / len(right) > 0.95


def test_quality_model_learns_from_every_unlabelled_document(spark):
    # Made-up texts; every third one is junk.  The source "rare" has the last 40 documents by the order in which labels are chosen.
    ids = [r.doc_id for r in spark.range(6000).toDF("doc_id").orderBy(F.xxhash64("doc_id")).collect()]
    rows = [(i, "$$ 99 !! ## " * 9 if n % 3 == 0 or n >= 5960 else f"a calm walk by river {i} and home again " * 3, "en",
             "rare" if n >= 5960 else "common") for n, i in enumerate(ids)]
    labels = spark.createDataFrame([(i, int(n % 3 > 0)) for n, i in enumerate(ids[:2000])], "doc_id long, quality int")
    model = quality_model.train_quality_model(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), labels)
    place = quality_model.metadata_view(pa.array([""]), pa.array([None], pa.string()), pa.array(["rare"]))[0].argmax()
    assert model.metadata_weights[place] < 0


def test_empty_tables(spark, docs, ranks):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.train_quality_model(none, labels)
    results = [
        quality_model.score_quality(none, model), passage_dedup.remove_repeated_passages(none), substring_dedup.remove_repeated_bytes(none),
        jaccard_join.link_near_duplicates(none), fingerprints.compare_with_edits(none), source_mixing.mix_sources(none, [5, 2, 1]),
        byte_bpe.encode_documents(none, ranks), quality_ledger.measure_texts(none),
    ]
    assert all(r.count() == 0 for r in results)


def test_added_columns_are_computed_a_few_rows_at_a_time(spark):
    docs = spark.range(0, 7, 1, 1).withColumn("kept", F.col("id") * 2)
    size = lambda inputs: [pa.array([len(inputs[0])] * len(inputs[0]), pa.int64())]
    rows = add_columns(docs, [F.col("id")], lambda: size, {"together": "long"}, at_once=3).collect()
    assert [tuple(r) for r in rows] == [(i, 2 * i, 3 if i < 6 else 1) for i in range(7)]
