"""Corpus operators on small rows made up for the tests: nulls, empty and long texts, ties, repeated rows, empty tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from trialframe.llm import binary_search, decontamination, language_model, licenses, packing, token_files, toxicity, url_filter, warc
from trialframe.llm.texts import spaced_word_lists, spaced_words, with_row_id

DOCS = "doc_id long, text string, n_words string, score string"
ODD = [(None, None, "x", "y"), (None, "one two", "x", "y"), (3, "", None, None), (3, "", None, None), (4, " \n\t", None, None), (-5, "È Été, Ça!", None, None)]


def docs(spark, rows):
    return spark.createDataFrame([(*r, "clash", None) if len(r) == 2 else r for r in rows], DOCS)


def padding(lengths, tops):
    return sum(min(t for t in tops if t >= x) - x for x in lengths)


def test_boundaries_have_the_least_padding():
    rng = random.Random(1)
    for _ in range(20):
        lengths = [rng.randrange(30) for _ in range(12)]
        values, counts = np.unique(lengths, return_counts=True)
        best = min(padding(lengths, [*c, values[-1]]) for n in range(4) for c in combinations(values.tolist(), n))
        tops = packing.bucket_boundaries(values, counts, 4)
        assert len(tops) <= 4 and padding(lengths, tops) == best


def test_batches_hold_every_row_once(spark):
    rows = [*ODD, *((i, "w " * (i % 90)) for i in range(10, 400)), (999, "long " * 70_000)]
    got = packing.pack(docs(spark, rows), batch_tokens=600).toPandas()
    assert sorted(got.n_tokens) == sorted(len((r[1] or "").encode().split()) for r in rows)
    assert (got.n_tokens <= got.padded_tokens).all()
    batches = got.groupby(["bucket", "batch"])
    assert not got.duplicated(["bucket", "batch", "slot"]).any()
    assert ((batches.size() * batches.padded_tokens.max() <= 600) | (batches.size() == 1) | (batches.padded_tokens.max() == 0)).all()
    assert packing.pack(docs(spark, [])).count() == 0


def windows(text, n=10):
    words = decontamination.plain_words((text or "").encode())
    return words, [tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []


def test_contamination_equals_brute_force(spark):
    rng = random.Random(2)
    vocabulary = [f"v{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 9, 10, 25])))) for i in range(12)] + [(50, None), (51, "..."), (7, "v1 v2 v3 v4")]
    rows = list(ODD)
    for i in range(100, 160):
        words = rng.choices(vocabulary, k=rng.randrange(120))
        words[5:5] = items[i % 12][1].split() if i % 3 == 0 else []
        rows.append((i, ", ".join(words).upper()))
    rows[-1] = (159, items[3][1])
    items = [x for x in items if x[1] != "..."] + [(51, "...")]
    got = decontamination.contamination(docs(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    want = []
    for r in rows:
        words, _ = windows(r[1])
        hit, found = set(), set()
        for item, text in items:
            for w in windows(text)[1]:
                for at in range(len(words) - len(w) + 1):
                    if tuple(words[at : at + len(w)]) == w:
                        hit |= set(range(at, at + len(w)))
                        found.add(str(item))
        want.append((r[0], len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted(want, key=key)


def test_proximity_matches(spark):
    text = "a0 a1 a2 a3 a4 a5 a6 a7 a8 a9"
    rows = docs(spark, [(1, text), (2, text.replace("a5", "a5 extra")), (3, text.replace("a5", "b"))])
    got = {r.doc_id: (r.contaminated, r.n_near) for r in decontamination.contamination(rows, spark.createDataFrame([(1, text)], "item_id long, text string")).collect()}
    assert got == {1: (True, 0), 2: (False, 1), 3: (False, 0)}


def test_templates():
    matched = lambda template, text: licenses.find_notices(text.encode(), [licenses.Template(template)])[1]
    optional = "one <<beginOptional>>two three<<endOptional>> four"
    assert matched(optional, "One, TWO three four. one four; one two four") == [(0, 0, 4, 4), (0, 4, 2, 2)]
    assert matched('a <<var;match="1,3">> b', "a x b, a x y z b, a x y z z b, a b") == [(0, 0, 3, 2), (0, 3, 5, 2)]
    assert matched("aa aa", "aa aa aa") == [(0, 0, 2, 2), (0, 1, 2, 2)]
    with pytest.raises(ValueError):
        licenses.Template("<<beginOptional>>x<<endOptional>> y")


def test_license_notices(spark):
    rows = [*ODD, (10, "Released under the MIT\n License."), (11, "licensed under the terms of the GNU General Public License, version 3")]
    got = {(r.doc_id, r.n_words): [(x.label, x.first_word) for x in r.notices] for r in licenses.license_notices(docs(spark, rows)).collect()}
    assert got[10, 5] == [("mit", 3)] and got[11, 12] == [("gpl", 6), ("gpl-3.0", 0)] and got[None, 0] == [] and got[-5, 3] == []
    assert licenses.license_notices(docs(spark, [])).count() == 0


def test_elias_fano():
    rng = random.Random(3)
    for values in ([], [0], [0, 0, 0], [5] * 700, sorted(rng.randrange(10**12) for _ in range(1000)), list(range(600))):
        packed, end = token_files.EliasFano.read(b"??" + token_files.EliasFano.of(np.array(values, np.int64)).to_bytes(), 2)
        assert [packed[i] for i in range(len(values))] == values == packed.to_numpy().tolist()
    assert end < 600


def test_token_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    rows = [*ODD, (9, "it's <|endoftext|> naïve İstanbul Word, word. x.. 12ab"), (8, "many words " * 3000), (2, "e\u0301 \u00a0 z\u0085y")]
    files = token_files.write_token_files(docs(spark, rows), path, file_text_bytes=8000)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert files.count() > 1
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [r[0] for r in want]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == [tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in want]
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) // 4 for r in got)])[:-1].tolist()


def test_token_ids_of_words_with_punctuation_need_no_text_each():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        encoder = token_files.WordEncoder(source.read(), 2)
    tokenizer, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    words = ["".join(p) + mark for p in combinations("aeilnorstÉ", 4) for mark in ("", "!!", "'", ".###", "_")]
    texts = [" ".join(words[i::7]) for i in range(7)] + ["", "it's x_y 4th", " "]
    got = encoder.encode(pa.array([t.encode() for t in texts], pa.binary()), 2).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in got] == [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert len(given) < 20 < len(words)


def test_url_rules_and_parts(spark):
    urls = [None, "", "no scheme", "http://A.Example.ORG/es/x?q#f", "http://example.org", "x://y://z/", "http://b.com/de/1", "http://b.com/De/1", "http://notorg/", "http://u.net?x=/"]
    got = url_filter.judge_urls(spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")).collect()
    rows = {r.page_id: (r.host, r.path, r.rule) for r in got}
    assert rows == {0: ("", "", None), 1: ("", "", None), 2: ("", "", None), 3: ("a.example.org", "/es/x", "example.org/es/"), 4: ("example.org", "", None), 5: ("y:", "//z/", None), 6: ("b.com", "/de/1", "com/de/"), 7: ("b.com", "/De/1", None), 8: ("notorg", "/", None), 9: ("u.net", "", None)}
    assert {r.verdict for r in got} <= {"allow", "block"}


def test_url_regression_learns_from_labelled_urls(spark):
    names = lambda word, n: [f"http://h{i}.net/{word}/{i}" for i in range(n)]
    labelled = spark.createDataFrame([(u, 1) for u in names("casino", 40)] + [(u, 0) for u in names("science", 40)], "url string, label int")
    pages = spark.createDataFrame(list(enumerate(f"http://new{i}.com/{w}/p" for i in range(20) for w in ("casino", "science"))), "page_id long, url string")
    got = url_filter.judge_urls(pages, labelled, rules=()).collect()
    assert all((r.verdict == "block") == ("casino" in r.path) for r in got)


def test_warc_round_trip(spark):
    pages = [(5, "http://www.b.com/x", "same"), (2, "http://a.org/é\n", "same"), (None, None, "same"), (7, "http://b.com/a", None), (8, "http://b.com/a", ""), (9, "z", "a\r\n\r\nb"), (9, "z", "a\r\n\r\nb")]
    index = warc.read_archives(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()
    got = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in index)
    digest = lambda t: warc.payload_digest(t.encode())
    assert got == Counter([("5", 4, digest("same"), "revisit", "2"), ("2", 4, digest("same"), "response", None), (None, 4, digest("same"), "revisit", "2"), ("7", 0, digest(""), "response", None), ("8", 0, digest(""), "revisit", "7"), ("9", 6, digest("a\r\n\r\nb"), "response", None), ("9", 6, digest("a\r\n\r\nb"), "revisit", "9")])
    history = warc.capture_history(spark.createDataFrame(index, warc.INDEX)).collect()
    assert [(r.url_key, r.time, r.record) for r in history] == sorted((r.url_key, r.time, r.record) for r in index)


def test_runs_merge_in_order():
    rng = random.Random(4)
    runs = [sorted((rng.randrange(50),) for _ in range(rng.randrange(30))) for _ in range(11)]
    assert list(warc.merge_runs(runs)) == sorted(x for r in runs for x in r)
    assert list(warc.merge_runs([])) == []


def test_toxic_words_are_restored_and_scored(spark):
    rng = random.Random(5)
    plain = ["river", "stone", "garden", "window", "paper", "little", "number", "people", "morning", "water"]
    text = lambda bad: " ".join([*rng.choices(plain, k=30), *(["dreadful"] if bad else [])])
    rows = [(i, text(i % 4 == 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0), "clash") for i in range(400)] + [(None, 1, None), (3, None, None)], "doc_id long, toxic int, text string")
    extra = [(1001, "river dr3adful stone"), (1002, "d r e a d f u l"), (1003, "dreeeeadful!"), (1004, "river 2024 stone"), (1005, None)]
    got = {r.doc_id: r for r in toxicity.toxicity(docs(spark, rows + extra), labels).collect()}
    assert [got[i].predicted for i in range(1001, 1006)] == [1, 1, 1, 0, 0]
    assert all(got[i].predicted == (i % 4 == 0) and got[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i in range(400))
    assert toxicity.drop_toxic(docs(spark, ODD), labels.limit(0)).count() == len(ODD)


def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(6)
    rows = [(i, rng.getrandbits(64) - 2**63) for i in range(300)] + [(i, 77) for i in range(300, 340)] + [(1, 5), (None, 3), (400, None)]
    rows += rows[:3]
    table = spark.createDataFrame(rows, "id long, code long")
    got: dict = {}
    for r in binary_search.nearest_codes(table, table.where("id % 50 = 0"), k=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.neighbour_id))
    known = {(i, c) for i, c in rows if i is not None and c is not None}
    for q, code in [x for x in known if x[0] % 50 == 0]:
        assert got[q] == sorted((((c ^ code) % 2**64).bit_count(), i) for i, c in known if i != q)[:4]
    few = spark.createDataFrame([(1, 0), (2, 7)], "id long, code long")
    assert [tuple(r) for r in binary_search.nearest_codes(few, few).orderBy("query_id").collect()] == [(1, 1, 2, 3), (2, 1, 1, 3)]


def test_language_model_counts_and_held_out_scores(spark):
    rng = random.Random(8)
    parts = ["ta", "ri", "mo", "len", "sku"]
    rows = [(i, " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(60))) for i in range(1000, 1200)] + list(ODD)
    got = {r.doc_id: r for r in language_model.score_texts(docs(spark, rows)).collect()}
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for r in rows if not out(r[0]) for w in tokens(r[1]))
    total = sum(counts.values())
    for i, text in rows[:200]:
        r, words = got[i], tokens(text)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out(i), len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert language_model.score_texts(docs(spark, [(10**6, "zq xj")])).first().score < 0
    assert language_model.score_texts(docs(spark, [])).count() == 0


def test_language_model_splits_words_only_at_ascii_white_space():
    texts = [b" Two  words\n", b"", b"\x1cone\xc2\xa0WORD\x85 x\x0b\x0c\rY", b"\t "]
    lists = spaced_word_lists(pa.array(texts, pa.binary()))
    assert [[w for w in words if w] for words in lists.to_pylist()] == [spaced_words(t) for t in texts]


def test_language_model_reads_each_bit_of_a_group_once():
    codes = language_model.WordCodes([9, 1, 1, 5, 30, 2])
    group = language_model.Coded(np.array([0, 0, 4, 2, 5, 4, 0], np.int32), np.array([-1, -1, 0, 0, 0, 0, 0]))
    bits = {i: "" for i in range(len(group.own))}
    for which, _, place in codes.in_context(group):
        for i, bit in zip(which.tolist(), codes.bits[place]):
            bits[i] += str(bit)
    assert bits[0] == bits[3] and len(bits[0]) == 1 < len(bits[1])
    assert not any(a != b and b.startswith(a) for a in bits.values() for b in bits.values())


def test_language_model_tells_word_order(spark):
    cycle = ["river", "stone", "garden", "window", "paper", "little"]
    rows = [(i, " ".join(cycle[(i + j) % 6] for j in range(30))) for i in range(300)]
    new = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 7 == 2]  # not learned from
    rows += [(new[0], " ".join(cycle * 5)), (new[1], " ".join(cycle[::-1] * 5))]
    got = {r.doc_id: r for r in language_model.score_texts(docs(spark, rows)).collect()}
    assert math.isclose(got[new[0]].base_score, got[new[1]].base_score) and got[new[0]].score > got[new[1]].score + 10


def test_stored_codes_keep_their_context_in_groups_of_any_size(monkeypatch):
    texts = [[0, 0, 5, 6, 1, 8, 9, 0], [0, 0, 0], [0, 0, 7, 0]]  # two ends before each text, one after it
    column = pa.array([np.array(t, np.int32).tobytes() for t in texts], pa.binary())
    expected = [(i, t[k - 2], t[k - 1], t[k]) for i, t in enumerate(texts) for k in range(2, len(t))]
    for size in (2, 3, 5, 100):
        monkeypatch.setattr(language_model, "GROUP_WORDS", size)
        got = [(i, *g.codes[k - 2 : k + 1]) for g in language_model.coded(column) for i, k in zip(g.text, g.own)]
        assert got == expected


def test_bits_of_long_texts_take_little_memory_at_a_time():
    codes = language_model.WordCodes([*range(1, 3000)])
    text = np.random.default_rng(4).integers(2, 2999, 400_000, np.int32)
    column, read = pa.array([np.r_[np.zeros(2, np.int32), text].tobytes()], pa.binary()), 0
    tracemalloc.start()
    for group in language_model.coded(column):
        held = [slots for _, slots, _ in codes.in_context(group)]
        read += len(group.own)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert read == len(text) and held and peak < 40_000_000


def test_row_numbers_outlast_a_change_of_cores(spark, tmp_path):
    path, cores, splits = str(tmp_path / "docs"), "spark.default.parallelism", "spark.sql.leafNodeDefaultParallelism"
    spark.range(0, 240, 1, 24).write.parquet(path)
    conf, before = spark.sparkContext._jsc.sc().conf(), spark.conf.get(splits, None)
    spark.conf.unset(splits)
    conf.set(cores, "12")
    try:
        numbered = with_row_id(spark.read.parquet(path))
        first = {r.id: r._row for r in numbered.select("id", "_row").collect()}
        conf.set(cores, "2")
        assert {r.id: r._row for r in numbered.select("_row", "id").collect()} == first
    finally:
        conf.remove(cores)
        spark.conf.unset(splits) if before is None else spark.conf.set(splits, before)
