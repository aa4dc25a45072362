"""Operators against plain versions on small rows, made up for the tests."""

import base64
import gzip
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from mercator.llm import decontaminate, language, mixing, ngram_join, personal_data, repeats, token_files, top_k, url_filter, warc
from mercator.llm.huffman import Codebook, code_lengths
from mercator.llm.queries import tokenizer_path

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "sta", "tro") for b in ("", "na", "ple", "rix", "sum", "ted")]
DOCUMENTS = "doc_id long, text string, lang string, source string, note string"


def _text(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, a near copy, a repeated row, null and empty texts, no words, a repeated and a null id, one long text."""
    base, words = _text(1, 120), _text(1, 120).split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    rows = [
        (1, base, "en"), (2, base, "en"), (3, near, "en"), (4, _text(2, 90), "en"), (4, _text(3, 90), "de"),
        (5, None, "en"), (6, "", None), (7, "?! ...", "en"), (8, _text(4, 30_000), "de"), (None, _text(5, 50), "de"),
        (9, "Grüße, ça va? " * 40, "de"), (9, "Grüße, ça va? " * 40, "de"), (10, "a" * 700, "en"), (11, "two words", None),
    ]
    return spark.createDataFrame([(i, t, lang, f"s{n % 3}", "x") for n, (i, t, lang) in enumerate(rows)], DOCUMENTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_urls_follow_rules_then_the_model(spark):
    urls = {
        1: ("https://M.Example.ORG/en/17?x", "m.example.org", "/en/17", "example.org/en/1", "block"),
        2: ("http://a.org", "a.org", "", None, None),
        3: ("http://a.org/#top", "a.org", "/", "org/", "allow"),
        4: ("http://x.com/de/5", "x.com", "/de/5", "com/de/", "block"),
        5: (None, "", "", None, "allow"),
        6: ("no address", "", "", None, "allow"),
        7: ("http://casino-slots.example.net/win", "casino-slots.example.net", "/win", None, "block"),
        8: ("http://museum.example.net/en/4", "museum.example.net", "/en/4", None, "allow"),
        9: ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], "extra") for i, u in urls.items()], "page_id long, url string, score string")
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    for row in url_filter.judge_urls(pages, model).collect():
        _, host, path, rule, verdict = urls[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or row.verdict)
    assert url_filter.judge_urls(pages.limit(0), model).count() == 0


def test_base_spans_equal_plain_matching(spark):
    texts = [
        "mail a.b@c.d_e@f.gh, x@y x@y.z 1.2.3.4.5.6.7.8 999.1.1.1 +1 (017) 555-7713.",
        "é 4111 1111 1111 1111 and 4111-1111-1111-1112 +12 3", "1" * 5000, "a" * 20_000 + "@b.c", "", None,
    ]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(reversed(digits))) % 10 == 0
        return {
            "email": True,
            "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn,
            "phone": 10 <= len(digits) <= 15,
        }[kind]

    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = personal_data.train_span_model(personal_data.labelled_spans(spark))
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows, *model).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        plain = [
            (m.start(), place, m.end())
            for place, (kind, pattern) in enumerate(patterns.items())
            for m in re.finditer(pattern, text or "")
            if valid(kind, m.group())
        ]
        assert [tuple(s) for s in found[i].base] == sorted(plain)
        assert {tuple(s) for s in found[i].spans} >= set(plain)


def test_languages_are_told_apart(spark, documents, nothing):
    sample = language.training_sample(documents)
    model = language.train_language_model(sample)
    found = language.identify_languages(documents, model)
    assert found.columns == [*documents.columns, "language"] and found.count() == documents.count()
    unknown = {r.doc_id for r in found.where("language.lang_pred = 'und'").collect()}
    assert unknown == {5, 6, 7}
    empty = language.train_language_model(language.training_sample(nothing))
    assert {r.language.lang_pred for r in language.identify_languages(documents, empty).collect()} == {"und"}


def test_only_letters_have_a_language(spark):
    texts = {1: "plain words", 2: "🙂🙂 🎉!", 3: "𐐔𐐯𐑅𐐨𐑉𐐯𐐻", 4: "1️⃣ — 2"}
    rows = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string")
    found = language.identify_languages(rows, language.train_language_model(rows)).collect()
    assert {r.doc_id: (r.language.lang_pred, r.language.score > 0) for r in found} == {
        1: ("en", True), 2: ("und", False), 3: ("en", True), 4: ("und", False),
    }


def test_documents_without_labels_stay(spark, documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert kept.columns == documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r.doc_id) for r in documents.collect() if r.doc_id not in (5, 6, 7))


def test_held_out_languages(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = language.identify_languages(table, language.train_language_model(language.training_sample(table)))
    rows = found.where(language.held_out(found.doc_id)).select("lang", "language.lang_pred").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


@pytest.mark.parametrize("bucket_runs", [repeats.BUCKET_RUNS, 2])
def test_repeats_equal_brute_force(spark, documents, nothing, monkeypatch, bucket_runs):
    monkeypatch.setattr(repeats, "BUCKET_RUNS", bucket_runs)
    passage = _text(7, 60)
    # One passage in different surroundings, cut short or with a changed word in some.
    shared = [f"{_text(300 + i, 30)} {passage[i % 3 :]} {_text(400 + i, 30)}" for i in range(12)]
    shared += [passage[:230], passage.replace("mina", "MINA"), passage[100:] + passage[:250]]
    documents = documents.union(spark.createDataFrame([(50 + i, t, None, None, None) for i, t in enumerate(shared)], documents.schema))
    width, rows = 200, documents.select("doc_id", "text").collect()
    data = [(r.text or "").encode() for r in rows]
    places = {}
    for n, text in enumerate(data):
        for start in range(len(text) - width + 1):
            places.setdefault(text[start : start + width], []).append((n, start))
    covered = [np.zeros(len(text), bool) for text in data]
    for found in places.values():
        for n, start in found if len(found) > 1 else ():
            covered[n][start : start + width] = True
    expected = sorted(
        (str(r.doc_id), len(t), int(c.sum()), int(np.diff(c, prepend=False).nonzero()[0].size + 1) // 2, bytes(np.frombuffer(t, np.uint8)[~c]))
        for r, t, c in zip(rows, data, covered)
    )
    found = repeats.remove_repeats(documents, width).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected
    assert repeats.remove_repeats(nothing, width).count() == 0


def test_large_buckets_are_divided(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_RUNS", 3)
    shared = _text(7, 60)
    rows = [(i, f"{_text(100 + i, 40)} {shared} {_text(200 + i, 40)}") for i in range(12)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(len(shared) <= r.n_removed <= len(shared) + 20 and r.n_spans == 1 for r in found)


def test_a_divided_run_keeps_neighbouring_windows_together():
    texts = [f"{_text(100 + i, 40)} {_text(7, 60)} {_text(200 + i, 40)}".encode() for i in range(20)]
    runs = [list(repeats.divided(text, 200, repeats.END_PIECES)) for text in texts]
    windows = sum(len(text) - 199 for text in texts)
    assert sum(map(len, runs)) < windows / 5
    for ends in (repeats.END_PIECES, 1):
        keys = {}
        for text in texts:
            for key, first, part in repeats.divided(text, 200, ends):
                assert text[first:].startswith(part)
                for place in range(len(part) - 199):
                    assert keys.setdefault(part[place : place + 200], key) == key


def test_raking_meets_the_targets(documents, nothing):
    tokens = {(a, b): n for a, b, n in [("x", "p", 500), ("x", "q", 100), ("other", "p", 300), ("other", "q", 700)]}
    raked = mixing.rake(tokens, {"source": {"x": 0.5}, "kind": {"p": 0.6, "q": 0.4}}, keep=0.3)
    assert raked.error < 1e-6 and abs(raked.tokens - 480) < 1e-3 and max(raked.strata.values()) <= 1
    found = mixing.sampling_probabilities(documents, {"source": {"s0": 0.3}, "lang": {"de": 0.5}}, keep=0.5).collect()
    assert len(found) == documents.count()
    assert all(not r.selected for r in found if not (r.text or "").split())
    assert mixing.sample_mixture(documents).columns == documents.columns
    assert mixing.sample_mixture(nothing).count() == 0


def test_unnamed_values_keep_their_share():
    named = {"lang": {"en": 0.75, "de": 0.25}}
    raked = mixing.rake({("en",): 500, ("de",): 400, ("other",): 100}, named, keep=0.4)
    expected = {("en",): 0.75 * 0.9 * 400 / 500, ("de",): 0.25 * 0.9 * 400 / 400, ("other",): 0.4}
    assert raked.strata == pytest.approx(expected) and raked.error < 1e-6
    assert mixing.rake({("other",): 100}, named, keep=0.4).strata == pytest.approx({("other",): 0.4})


def test_the_sample_shrinks_until_the_targets_are_met(spark, caplog):
    rows = [(i, "a b c d e", "rare" if i < 10 else "common") for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    with caplog.at_level("INFO"):
        found = mixing.sampling_probabilities(table, {"source": {"rare": 0.5}}, keep=0.4).collect()
    chances = {r.source: r.probability for r in found}
    assert chances["rare"] == pytest.approx(1, abs=0.01) and chances["common"] == pytest.approx(1 / 9, abs=0.01)
    assert "0.4000 asked for" in caplog.text
    contrary = {("x", "p"): 100, ("other", "other"): 900}
    raked = mixing.rake_largest(contrary, {"source": {"x": 0.5}, "kind": {"p": 0.1}}, keep=0.2)
    assert raked.tokens > 0 and max(raked.strata.values()) <= 1


def test_huffman_codes_round_trip():
    draw = np.random.default_rng(1)
    for ids in (draw.zipf(1.3, 5000) % 40_000, np.zeros(300, int), np.arange(257), np.array([7])):
        lengths = code_lengths(np.bincount(ids))
        assert lengths.max() <= 18 and sum(2.0 ** -lengths[lengths > 0].astype(float)) <= 1
        book = Codebook(lengths)
        assert (book.decode(*book.encode(ids), ids.size) == ids).all()


@given(st.text(st.one_of(st.sampled_from("a ,.!?_'\n\t\x1c\x1f\x85\xa0\xadİßéÅ5²ª\u0307\u0308ǅ中ﬁ"), st.characters(codec="utf-8")), max_size=12))
@settings(max_examples=3000, deadline=None)
def test_pieces_have_the_ids_of_whole_texts(text):
    tokenizer = token_files.load_tokenizer(tokenizer_path())
    assert tokenizer.ids(text).tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_hold_every_document(spark, documents, nothing, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = "İstanbul ΌΣΟΣ don't I'LL we're_x a_b!,c !. <|endoftext|> x\x1cy 日本 é."
    rows = documents.union(spark.createDataFrame([(12, odd, None, None, None)], DOCUMENTS))
    token_files.write_token_files(rows, f"{scratch}/a", path)
    found = token_files.read_token_files(spark, f"{scratch}/a").orderBy("start").collect()
    ids = [r.doc_id for r in found]
    assert ids[0] is None and ids[1:] == sorted(ids[1:]) and len(ids) == rows.count()
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = {(r.doc_id, tuple([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1])) for r in rows.collect()}
    for row in found:
        assert (row.doc_id, tuple(row.ids)) in texts and row.start == start
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        start += row.n_tokens
    token_files.write_token_files(nothing, f"{scratch}/b", path)
    assert token_files.read_token_files(spark, f"{scratch}/b").count() == 0


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(300, 8)) * draw.integers(1, 5, (300, 1)))]
    vectors += [(50, vectors[7][1]), (400, vectors[0][1]), (401, None), (402, [None] * 8), (403, [float("nan")] * 8), (404, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    rows = [(i, np.floor(256 * np.array([*v, *[0] * (8 - len(v))]))) for i, v in vectors if v and None not in v and v[0] == v[0]]
    expected = []
    for n, (i, v) in enumerate(rows):
        best = sorted((-int(v @ w), j) for m, (j, w) in enumerate(rows) if m != n)[:5] if i % 50 == 0 else []
        expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    assert sorted(tuple(r) for r in top_k.top_inner_products(table).collect()) == sorted(expected)
    assert top_k.top_inner_products(table.limit(0)).count() == 0


def test_negative_products_are_found(spark):
    rng = np.random.default_rng(8)
    vectors = np.concatenate([rng.integers(100, 3000, (40, 8)), -rng.integers(100, 3000, (400, 8))]) * 1000.0
    rows = [(0, vectors[0].tolist()), *((2 * i + 1, v.tolist()) for i, v in enumerate(vectors[40:])), (9001, vectors[60].tolist())]
    found = top_k.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=1.0).collect()
    scores = sorted((-int(np.dot(vectors[0], v)), i) for i, v in rows[1:])[:5]
    assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank)] == scores and scores[0][0] > 0


def test_near_copies_share_a_class(spark, documents, nothing):
    found = ngram_join.similar_documents(documents).collect()
    assert len(found) == documents.count()
    by_id = {r.doc_id: (r.class_id, r.set_id, r.n_links) for r in found}
    assert by_id[1] == by_id[2] == (1, 1, 1) and by_id[3] == (1, 3, 1) and by_id[7] == (7, 7, 0)
    kept = ngram_join.drop_near_copies(documents)
    assert kept.columns == documents.columns
    ids = sorted(str(r.doc_id) for r in kept.collect())
    assert ids == sorted(["1", "4", "4", "5", "6", "7", "8", "None", "9", "10", "11"])
    assert ngram_join.drop_near_copies(nothing).count() == 0


def test_links_of_a_large_group_are_all_counted(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 4)
    words = _text(8, 200).split()
    rows = [(i, " ".join([*words[: 10 * i], f"new{i}", *words[10 * i + 1 :]])) for i in range(15)]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 14)}


def test_benchmark_passages_are_found_with_replaced_words(spark, documents, nothing):
    item = _text(40, 30).split()
    replaced = [w if n % 8 else "other" for n, w in enumerate(item)]
    texts = {20: " ".join(item), 21: f"{_text(41, 50)} {' '.join(replaced)}. {_text(42, 9)}", 22: " ".join(item[:8]), 23: " ".join(item[5:25]).upper()}
    rows = documents.union(spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], DOCUMENTS))
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (None, "x"), (7, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(rows, benchmark).collect()} == {(20, 5), (21, 5), (23, 5)}
    kept = decontaminate.drop_contaminated(rows, benchmark)
    assert kept.columns == rows.columns and kept.count() == rows.count() - 3
    assert decontaminate.drop_contaminated(rows, benchmark.limit(0)).count() == rows.count()
    assert decontaminate.contaminated(nothing, benchmark).count() == 0


@pytest.mark.parametrize("size", [15, 20])
def test_up_to_three_replaced_words_hide_no_passage(size):
    item = decontaminate.word_hashes(" ".join(f"w{n}" for n in range(size)))
    table, around = decontaminate._seed_table([(5, item)]), decontaminate.word_hashes("some words around it")
    for count in (1, 2, 3):
        for places in itertools.combinations(range(size), count):
            words = item.copy()
            words[list(places)] += np.uint64(1)
            found = decontaminate.find_overlaps(np.concatenate([around, words, around]), table, 13, 0.8)
            assert [(i, n_equal) for i, _, _, n_equal in found] == [(5, size - count)], places


@pytest.mark.parametrize("size", range(1, 13))
def test_short_benchmark_items_are_found(size):
    item = decontaminate.word_hashes(" ".join(f"w{n}" for n in range(size)))
    table, around = decontaminate._seed_table([(5, item)]), decontaminate.word_hashes("some words around it")
    allowed = size // 5 if size >= 8 else 0
    for count in range(allowed + 2):
        for places in itertools.combinations(range(size), count):
            words = item.copy()
            words[list(places)] += np.uint64(1)
            found = decontaminate.find_overlaps(np.concatenate([around, words, around, words]), table, 13, 0.8)
            assert [(i, n_equal) for i, _, _, n_equal in found] == [(5, size - count)] * (count <= allowed), places


def test_archives_round_trip_and_refer_to_copies(spark, scratch):
    html = [(3, "<p>é</p>"), (1, "<p>é</p>"), (2, None), (5, ""), (6, "WARC/1.1\r\n\r\n\r\n"), (None, "<p>é</p>"), (7, "x" * 100_000)]
    pages = spark.createDataFrame([(i, "http://a/\nb", h) for i, h in html], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/w")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/w").collect()}
    assert len(found) == len(html) and all(r.problem is None for r in found.values())
    for i, text in html:
        payload = (text or "").encode()
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[i].payload_bytes == len(payload)
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {3: 1, None: 1, 5: 2}


def _crawled(body, digest, headers=b"HTTP/1.1 200 OK\r\nContent-Type: text/html"):
    """A response record as crawlers write it, made up for the test."""
    block = headers + b"\r\n\r\n" + body
    head = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: "
    return head + digest + b"\r\nContent-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def test_crawled_archives_are_read_whole():
    sha1 = base64.b32encode(hashlib.sha1(b"<html>").digest())
    chunked = _crawled(b"6\r\n<html>\r\n0\r\n\r\n", b"sha1:" + sha1, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked")
    content = _crawled(b"<html>", b"sha1:" + sha1) + gzip.compress(_crawled(b"<html>", b"sha256:0f")) + chunked
    assert [(r["problem"], r["payload"][:6]) for r in warc.scan_archive(content)][:2] == [(None, b"<html>")] * 2
    assert len(list(warc.scan_archive(content))) == 3 and not any(r["problem"] for r in warc.scan_archive(content))
    assert [r["problem"] is None for r in warc.scan_archive(_crawled(b"<htmL>", b"sha1:" + sha1) + content)] == [False, True, True, True]


def test_damaged_archives_are_salvaged():
    records = [f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n".encode() for i in range(4)]
    broken = records[1].replace(b"abc", b"a")  # deliberately cut short
    for pack, bad in ((bytes, broken), (gzip.compress, gzip.compress(records[1])[:-9])):
        content = pack(records[0]) + bad + pack(records[2]) + pack(records[3])
        rows = list(warc.scan_archive(content))
        assert [r.get("page_id") for r in rows] == [0, None, 2, 3]
        assert (rows[1]["start"], rows[1]["end"]) == (len(pack(records[0])), len(pack(records[0])) + len(bad))


def test_the_pipeline_keeps_all_columns(spark, documents, scratch):
    """Columns named like those that stages work with, nulls in all of them, and an empty table."""
    added = {"language": "doc_id", "n_tokens": "'many'", "probability": "lang", "selected": "null", "topic": "source", "kept_by": "1"}
    documents = documents.drop("note").withColumns({name: F.expr(value) for name, value in added.items()})
    benchmark = spark.createDataFrame([(1, _text(77, 30)), (2, None)], "item_id long, text string")
    for name, rows in (("some", documents), ("none", documents.limit(0))):
        rows.write.parquet(f"{scratch}/{name}/documents.parquet")
        benchmark.write.parquet(f"{scratch}/{name}/benchmark.parquet")
        docs = spark.read.parquet(f"{scratch}/{name}/documents.parquet")
        before = {tuple(row) for row in docs.collect()}
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, f"{scratch}/{name}")
            assert kept.dtypes == docs.dtypes and {tuple(row) for row in kept.collect()} <= before
        assert corpus_pipeline.run(spark, f"{scratch}/{name}").count() <= len(before)
