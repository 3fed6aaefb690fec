"""Corpus operators on small made-up documents, against plain Python versions."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from readmit.llm import bpe, exact_dedup, fingerprints, line_dedup, near_dedup, packing, passages, quality, secret_scan, url_filter
from readmit.llm.queries import URL_RULES, word_vocabulary

DOCS = "doc_id long, text string, lang string, text_sha256 string"  # the last column clashes with results
rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


LONG = prose(9000)
BASE = prose(120)
TEXTS = [None, "", " \n", "one", BASE, BASE + " tail", BASE.upper(), prose(80), prose(30) + "\n" + BASE, LONG, LONG, "é" * 50, prose(40), "x" * 70000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(TEXTS)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_copies(docs, empty):
    got = {r.doc_id: r for r in exact_dedup.find_copies(docs).collect()}
    texts = [t or "" for t in TEXTS]
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if u == t]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    assert exact_dedup.find_copies(empty).count() == 0


def test_polynomial_fingerprints_combine():
    import pyarrow as pa

    places = [exact_dedup._place_values(b, m) for b, m in zip(exact_dedup._BASES, exact_dedup._MODULI)]
    a, b = LONG * 3, "tail" * 20000
    left, right, whole = (int(x) for x in exact_dedup.fingerprints(pa.array([a, b, a + b]), places))
    assert exact_dedup.combine(left >> 31, right >> 31, len(b)) == whole >> 31


def test_fingerprints_follow_the_next_document(docs, empty):
    got = {r.doc_id: r for r in fingerprints.compare_edits(docs).collect()}
    texts = [t or "" for t in TEXTS]
    for i, t in enumerate(texts):
        cut = len(t) // 4
        edited = t[: len(t) - cut] + texts[(i + 1) % len(texts)][:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1
    assert got[9].fingerprint == got[10].fingerprint and got[9].near_next == 1.0
    assert fingerprints.compare_edits(empty).count() == 0


def test_sketches_merge_and_estimate():
    a, b = LONG[:20000].encode(), LONG[10000:30000].encode()
    x, y = (fingerprints.sketch(np.frombuffer(t, np.uint8)) for t in (a, b))
    sets = [{t[i : i + 12] for i in range(len(t) - 11)} for t in (a, b)]
    assert abs(fingerprints.resemblance(x, y) - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.15
    assert abs(fingerprints.distinct_windows(fingerprints.merge(x, y)) / len(sets[0] | sets[1]) - 1) < 0.35
    assert (fingerprints.decode(fingerprints.encode(x)) == x).all()


def near_groups(texts):
    """Shingle sets and smallest reachable document of each text, by comparing all pairs."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    want = list(range(len(sets)))
    for _ in sets:
        for i, j in links:
            want[i] = want[j] = min(want[i], want[j])
    return sets, want


def test_near_duplicates(docs, empty):
    sets, want = near_groups(TEXTS)
    got = {r.doc_id: r for r in near_dedup.find_near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(sets))] == want
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert near_dedup.find_near_duplicates(empty).count() == 0


def test_loose_copies_are_linked_only_where_they_are_alike(spark):
    # Made-up copies of one text with a few words changed: many share most of it, some pairs 80 %.
    own, texts = random.Random(3), []
    for i in range(150):
        words = (texts[own.randrange(len(texts))] if i % 3 == 2 else BASE).split()
        for _ in range(own.randint(1, 2) if i % 3 == 2 else own.randint(3, 7)):
            words[own.randrange(len(words))] = own.choice(WORDS[:20])
        texts.append(" ".join(words))
    _, want = near_groups(texts)
    assert 10 < len(set(want)) < 140
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.component_id for r in near_dedup.find_near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_repeated_lines(spark, empty):
    # Made-up lines: a notice, a short line that repeats only beside it, and one that repeats alone.
    notice, short = "All rights are reserved here.", "Ok."
    rows = [(1, f"{notice}\n{short}\nfirst text here"), (2, f"second text here\n{notice}\n{short}\nend"), (3, f"{short}\nthird text here"), (4, notice), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in rows], DOCS)
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {1: rows[0][1], 2: "second text here\nend", 3: rows[2][1], 5: None, 6: ""}
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    """Every later copy of a run with enough characters goes, whatever its length; copies that overlap their first run stay."""
    texts = ["\n".join(rng.choices(["", "a", "ok.", "four", "a longer line"], k=rng.randint(1, 12))) for _ in range(40)] + ["\n".join(["ok."] * 10)]
    first, gone = {}, set()
    runs = [(i, a, b) for i, t in enumerate(texts) for a in range(t.count("\n") + 1) for b in range(a + 1, t.count("\n") + 2)]
    for i, a, b in runs:
        run = tuple(texts[i].split("\n")[a:b])
        if sum(map(len, run)) >= 10:
            at, line = first.setdefault(run, (i, a))
            if at != i or line + b - a <= a:
                gone |= {(i, n) for n in range(a, b)}
    rows = [(i, t, "x", 1, [2], len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, version string, repeated int, line array<int>, n_chars int")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    for i, t in enumerate(texts):
        left = [line for n, line in enumerate(t.split("\n")) if (i, n) not in gone]
        if "".join(left) or t == "\n".join(left):
            assert got[i] == (i, "\n".join(left), "x", 1, [2], len("\n".join(left)))
        else:
            assert i not in got


def test_passages(docs, empty):
    found = {(r.doc_id, r.match_doc_id) for r in passages.find_repeated_passages(docs).collect()}
    assert {(5, 4), (6, 4), (8, 4), (10, 9)} <= found and not {0, 1, 2, 3, 7, 11, 12, 13} & {i for pair in found for i in pair}
    assert passages.find_repeated_passages(empty).count() == 0


def test_passages_with_a_replaced_word_are_found():
    own, other = np.arange(1, 57), np.arange(1000, 1300)  # the shingles of 60 words, and of unrelated text
    for word in range(60):
        edited = own.copy()
        edited[max(0, word - 4) : word + 1] += 5000
        text = np.concatenate((other[:150], edited, other[150:]))
        (first, end, share), = passages.common_passages(text, own, 46)
        assert share >= 0.8 and 150 <= first <= end - 46 <= 160
    phrase = np.concatenate((own[:35], other[:90], own[:26], own[26:31] + 5000, own[31:]))  # a short exact phrase before the passage
    assert [(a, b) for a, b, _ in passages.common_passages(phrase, own, 46)] == [(125, 181)]


def test_copies_are_found_behind_a_looser_copy(spark):
    rows = []
    for i in range(0, 120, 3):  # the first of three has two words changed, and each passage stands in other text
        words = prose(50).split()
        loose = [w + "x" if k in (16, 33) else w for k, w in enumerate(words)]
        rows += [(i + k, " ".join([prose(60), *passage, prose(60)])) for k, passage in enumerate((loose, words, words))]
    found = passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.match_doc_id) for r in found} == {(i + 2, i + 1) for i in range(0, 120, 3)}


def test_compact_windows_hold_every_run_once():
    values = np.array([0, *rng.sample(range(1, 99), 40), 0], np.uint64)
    least, first, last = passages.compact_windows(values, 6)
    for i in range(1, 36):
        low = i + int(values[i : i + 6].argmin())
        assert [(a, b) for c, a, b in zip(least, first, last) if c == low and a <= i and i + 5 <= b]


def test_encoding_matches_the_tokenizers_library(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(word_vocabulary())
    odd = ["It's <|endoftext|>x ==== ---- aaaaaa", "ΣΑΣ İ é ½ 日本 \x1c a\x85b", "ab" * 400]
    coder = bpe.load(word_vocabulary())
    for text, ids in zip([*TEXTS, *odd], coder.encode([*TEXTS, *odd])):
        want = reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert coder.decode(want) == reference.decode(want, skip_special_tokens=False)
    assert bpe.encode_documents(docs, word_vocabulary()).where("size(ids) = 0").count() == 3
    assert bpe.encoding_digests(empty, word_vocabulary()).count() == 0


def test_packing_fills_sequences_without_gaps(docs, empty):
    rows = sorted(packing.pack_documents(docs, word_vocabulary(), 256).collect(), key=lambda r: (r.sequence_id, r.offset))
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    end = {}
    for r in rows:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 256
    assert packing.pack_documents(empty, word_vocabulary()).count() == 0


def test_a_single_piece_shares_its_sequence_with_a_shorter_one():
    assert {tuple(r[3:]) for r in packing.plan_sequences({1000: 1, 900: 1}, 2048).tolist()} == {(0, 0), (0, 1000)}
    assert packing.plan_sequences({1000: 3, 900: 1}, 2048)[:, 3].max() == 1


def test_packing_plan_uses_each_piece_once():
    counts = {n: rng.randint(0, 40) for n in range(1, 101)}
    used = {}
    for length, first, each, sequence, offset in sorted(map(tuple, packing.plan_sequences(counts, 100))):
        used.setdefault(length, []).append((first, each, sequence, offset))
    fill = {}
    for length, rows in used.items():
        for k in range(counts[length]):
            first, each, sequence, offset = [r for r in rows if r[0] <= k][-1]
            place = (sequence + (k - first) // each, offset + (k - first) % each * length)
            fill.setdefault(place[0], []).append((place[1], length))
    for items in fill.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= 100
    assert len(fill) <= 1.05 * sum(n * c for n, c in counts.items()) / 100 + 2


def test_secrets(spark, empty):
    # Made-up credentials; none of them opens anything.
    key, word = "Zx9Qm2Lp7Vt4Kd8Rw3Hn", "one-two-three-four-five-6"
    text = f"é my Password: 'hunter22' and token=abc, AKIA{'Q7' * 9} {'0f' * 13} {key} {word} 12345678901234567890123"
    docs = spark.createDataFrame([(1, text, None, "x"), (2, None, None, "x"), (3, "plain words", None, "x")], DOCS)
    got = {r.doc_id: r for r in secret_scan.scan_secrets(docs).collect()}
    spans = [(kind, text[int(a) : int(b)]) for kind, a, b in (s.split(":") for s in got[1].spans.split(","))]
    assert spans == [("assign", "Password: 'hunter22"), ("access", "AKIA" + "Q7" * 9), ("hex", "0f" * 13), ("entropy", key)]
    assert got[2].spans == got[3].spans == "" and got[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[1] == f"é my [SECRET]' and token=abc, [SECRET] [SECRET] [SECRET] {word} 12345678901234567890123"
    assert clean[2] is None and clean[3] == "plain words"
    assert secret_scan.scan_secrets(empty).count() == 0


def test_entropy_of_windows(spark):
    def plain(text, window=20):
        counts = [[text[i : i + window].count(c) for c in set(text[i : i + window])] for i in range(len(text) - window + 1)]
        return max((-sum(n / window * np.log2(n / window) for n in c) for c in counts), default=0.0)

    texts = ["".join(rng.choices("abcAB1+", k=k)) for k in (19, 20, 21, 90)] + ["a" * 50, "ab" * 30 + "".join(map(chr, range(65, 90)))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = dict(rows.select("text", secret_scan.greatest_entropy(rows.text)).collect())
    assert all(abs(got[t] - plain(t)) < 1e-9 for t in texts)


def test_secrets_in_very_long_strings(spark):
    # Made-up strings: joined syllables, an encoded image, and a key of letters alone.
    letters, name = "qXvTbRzKwPmYdGhLsNcJ", "HttpServerConnectionFactoryBuilder"
    image = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=300_000))
    rows = [(1, "ab-" * 300_000 + "1", "k", "a", 4, [1]), (2, f"see {image} end", "k", "a", 4, [1]), (3, f"{letters} {name}", "k", "a", 4, [1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known string, added string, n_chars int, doc array<int>")
    got = {r.doc_id: r for r in secret_scan.redact_secrets(docs).collect()}
    assert got[1] == rows[0] and got[2] == (2, "see [SECRET] end", "k", "a", 16, [1]) and got[3].text == f"[SECRET] {name}"


def test_url_rules_and_templates(spark):
    urls = {1: "https://a.example.org/en/12?q", 2: "http://example.org/en/2", 3: "x.com/de/", 4: None, 5: "HTTP://Shop.COM/de/7#x", 6: "s://shop.com", 7: "s://notexample.org/es/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, URL_RULES).collect()}
    assert got[1] == ("a.example.org", "/en/12", "example.org/en/1", "block") and got[2][2:] == ("org/", "allow")
    assert got[3] == got[4] == ("", "", None, "allow") and got[5] == ("shop.com", "/de/7", "com/de/", "block")
    assert got[6] == ("shop.com", "", None, "allow") and got[7][2:] == ("org/", "allow")
    many = [(i, f"http://bad.com/{'de' if i % 2 else 'buy'}/{i}") for i in range(200)]
    judged = url_filter.judge_urls(spark.createDataFrame(many, "page_id long, url string"), [("com/de/", "block")])
    assert judged.where("verdict = 'block'").count() == 200
    assert url_filter.judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_trees_learn_and_docs_are_scored(spark, docs, empty):
    x = np.random.default_rng(1).random((3000, 4)).astype(np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    trees = quality.fit_trees(x[:2000], y[:2000])
    assert ((trees.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
    labels = spark.createDataFrame([(4, 1), (13, 0), (7, None)], "doc_id long, quality int")
    assert quality.score_quality(docs, labels).where("score between 0 and 1").count() == len(TEXTS)
    assert quality.score_quality(empty, labels).count() == 0
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert os.environ.get("TOKENIZER_DIR")


def test_copies_are_found_behind_several_looser_ones(spark):
    """Each of a few groups of copies has its own loose version of one passage; all copies point to an earlier one."""
    base = prose(60).split()
    loose = [[w if rng.random() > 0.12 else f"{w}{k}" for w in base] for k in range(12)]
    texts = [f"{prose(40)} {' '.join(loose[k % 12])} {prose(40)}" for k in range(36)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id for r in passages.find_repeated_passages(docs).collect()}
    assert set(range(12, 36)) <= found
