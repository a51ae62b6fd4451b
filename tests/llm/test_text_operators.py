"""Text operators against brute force, on small rows built here; all texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import os
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
import tiktoken

from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, copies, language, language_model, near_copies, packing, passages, quality, urls, warc
from ledgerlens.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, kept string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(40)]
    long = "\n".join(rng.choices(prose, k=60))
    near = [prose[0] + " " + prose[1] + " end" + str(i) for i in range(6)]
    return [None, "", " \n\t", "one", "a a a a a a a", *prose, *prose[:5], *near, long, prose[2] + ".\r\n" + prose[3] * 2]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    rows = [(i, t, None if i % 5 == 0 else "xx", None if i % 7 == 0 else "s", "x", None) for i, t in enumerate(texts)]
    return [*rows, rows[8], rows[8], (None, texts[9], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _same(df, columns, expected):
    assert Counter(tuple(r) for r in df.select(*columns).collect()) == Counter(expected)


def test_quality_measures(docs, rows, empty):
    expected = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = list(zip(words, words[1:], words[2:]))
        counts = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered), failed))
    _same(quality.review(docs), ["doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed"], expected)
    assert quality.clean(empty).columns == empty.columns and quality.clean(empty).isEmpty()


def test_frequent_lines_go_and_copies_stay(spark):
    rng = random.Random(1)
    body = [" ".join(str(rng.random()) for _ in range(60)) for _ in range(30)]
    rows = [(i, f"Menu  HOME about\n{x}", "", "host", "", "") for i, x in enumerate(body)]
    rows += [(100 + i, body[0] + "\nsecond line", "", "host", "", "") for i in range(40)]
    found = quality.clean(spark.createDataFrame(rows, SCHEMA), max_documents=10).collect()
    assert {r.doc_id: r.text for r in found} == {r[0]: r[1].removeprefix("Menu  HOME about\n") for r in rows}


def test_menus_of_many_lines_go_and_edited_copies_of_a_text_stay(spark):
    rng = random.Random(6)

    def words(n):
        return " ".join(str(rng.random()) for _ in range(n))

    menu = "".join(f"entry {i} of menu\n" for i in range(10))
    rows = [(i, menu + words(60), "", "large", "", "") for i in range(100)]
    rows += [(100 + i, menu + words(12), "", "large", "", "") for i in range(9)]
    rows += [(1000 + i, words(55), "", "large", "", "") for i in range(850)]
    rows += [(2000 + i, menu + words(60), "", f"small{i % 3}", "", "") for i in range(90)]
    article = [[str(rng.random()) for _ in range(12)] for _ in range(20)]
    for i in range(40):
        changed = [list(line) for line in article]
        changed[i % 20][i % 12] = f"edit{i}"
        rows.append((3000 + i, "\n".join(map(" ".join, changed)), "", "large", "", ""))
    found = {r.doc_id: r.text for r in quality.clean(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {r[0]: r[1].removeprefix(menu) for r in rows if not 100 <= r[0] < 1000}


def test_verdicts_equal_a_count_of_documents_per_line(docs, rows):
    holders: dict[tuple, set] = {}
    texts: dict[str | None, set] = {}
    for _, text, _, source, *_ in rows:
        texts.setdefault(source, set()).add(text)
        for line in (text or "").split("\n"):
            if WORD.search(line):
                holders.setdefault((source, tuple(WORD.findall(line.lower()))), set()).add(text)
    frequent = {k for k, found in holders.items() if len(found) > 1 and 100 * len(found) > 5 * len(texts[k[0]])}
    expected = []
    for doc_id, text, _, source, *_ in rows:
        lines = [WORD.findall(line) for line in (text or "").split("\n")]
        lost = sum(len(x) for x in lines if (source, tuple(WORD.findall(" ".join(x).lower()))) in frequent)
        expected.append((doc_id, lost))
    found = quality.review(docs, max_documents=1)
    _same(found, ["doc_id", "removed_words"], expected)
    assert found.where("removed_words > 0").count() and found.where("kept != (not base_failed and 2 * removed_words <= n_words)").isEmpty()


def test_exact_copies(docs, rows, empty):
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    found = copies.mark_copies(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        group = groups[r.text or ""]
        assert (r.keep_id, r.group_size) == (max((x for x in group if x is not None), default=None), len(group))
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert Counter(r.text or "" for r in found if r.kept) == Counter(groups.keys())
    assert Counter(r.text or "" for r in copies.drop_copies(docs).collect()) == Counter(groups.keys())
    assert copies.mark_copies(empty).isEmpty()


def test_near_copies(docs, rows, empty):
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = [(r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group)]
    _same(near_copies.group_near_copies(docs), ["doc_id", "n_shingles", "component_id"], expected)
    assert near_copies.drop_near_copies(empty).isEmpty()


def test_divide_skip_counts_like_a_counter():
    rng = random.Random(2)
    for _ in range(300):
        lists = [np.sort(rng.sample(range(40), rng.choice([1, 2, 5, 30]))) for _ in range(rng.randint(1, 12))]
        least = rng.randint(1, 8)
        counts = Counter(x for one in lists for x in one.tolist())
        assert near_copies.divide_skip(lists, least) == {x: n for x, n in counts.items() if n >= least}


def test_repeated_passages(docs, rows, empty):
    words = [WORD.findall(r[1] or "") for r in rows]
    counts = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for row, own in zip(rows, words):
        gone = {k for i in range(len(own) - 34) if counts[tuple(own[i : i + 35])] > 1 for k in range(i, i + 35)}
        expected.append((row[0], len(own), len(gone), tuple(w for i, w in enumerate(own) if i not in gone)))
    found = passages.cut_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, tuple(WORD.findall(r.text or ""))) for r in found) == Counter(expected)
    assert passages.cut_repeats(empty).isEmpty()


def test_byte_bpe_is_exact(docs, rows, empty):
    path = byte_bpe.default_vocabulary_file()
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    exact = tiktoken.Encoding("test", pat_str=byte_bpe.PIECE.pattern, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    for r in found:
        assert r.ids == exact.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    assert len(found) == len(rows) and byte_bpe.encode(empty, path).isEmpty()
    coder, rng = byte_bpe.ByteBpe(open(path, "rb").read()), random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("aabet hern=-.'s \n\té中1", k=rng.randint(0, 40)))
        assert np.frombuffer(coder.encode(text), np.int32).tolist() == exact.encode_ordinary(text)


def test_packing(docs, rows, empty):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    whole, places = Counter(), {}
    pieces = packing.pack(docs, path, sequence_tokens=64, open_sequences=4).collect()
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
        whole[p.doc_id] += p.length
    for place in places.values():
        place.sort()
        assert [a for a, _ in place] == [sum(n for _, n in place[:i]) for i in range(len(place))]
        assert sum(n for _, n in place) <= 64
    expected = Counter()
    for doc_id, text, *_ in rows:
        expected[doc_id] += len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    assert whole == expected and packing.pack(empty, path).isEmpty()


def test_packed_ids_are_the_tokenizers(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer_file())
    rng = random.Random(2)
    # Made-up strings of letters, marks and control characters.
    parts = ["a", "Be", "é", "Σ", "ß", "7", ".", ",", "-", "_", " ", "\n", "\t", "\r", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", "\u2028", "'", "</w>"]
    texts = [",\x1c", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(4000))]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), packing.default_tokenizer_file())
    found = {r.doc_id: np.frombuffer(r.tokens, "<u4").tolist() for r in rows.collect()}
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        assert found[i] == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], repr(text)


def test_language_model(docs, rows, empty):
    tokens = [[w.lower() for w in WORD.findall(r[1] or "")] + [None] for r in rows]
    counts = Counter(x for own in tokens for x in own)
    total, size = sum(counts.values()), len(counts)
    found = language_model.score(docs, docs).collect()
    expected = Counter((r[0], len(own), round(sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (size + 1))) for x in own), 5)) for r, own in zip(rows, tokens))
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 5)) for r in found) == expected
    assert all(r.n_known == r.n_tokens and r.train_tokens == total and r.score < 0 for r in found)
    assert {r.n_known for r in language_model.score(docs, empty).collect()} == {0}


def test_language_model_keeps_rare_words_of_a_large_corpus(docs):
    whole, cut = (
        np.array([(r.n_tokens, r.score) for r in language_model.score(docs, docs, words).orderBy("doc_id", "n_tokens").collect()])
        for words in (1 << 16, 64)
    )
    change = abs(cut[:, 1] - whole[:, 1])
    assert change.sum() < 0.02 * whole[:, 0].sum() and np.median(change / whole[:, 0]) < 0.02


def test_language_model_knows_pairs_seen_once(spark):
    seen, turned = "red fox jumps over it", "it over jumps fox red"
    docs = spark.createDataFrame([(1, seen, "", "", "", ""), (2, turned, "", "", "", "")], SCHEMA)
    scores = {r.doc_id: r.score for r in language_model.score(docs, docs.where("doc_id = 1")).collect()}
    assert scores[1] > scores[2] + 1


def test_language_identification(spark, empty):
    rng = random.Random(4)
    parts = {"aa": ["the", "tion", "ing", "and"], "bb": ["sch", "ung", "ein", "über"]}
    rows = [(i, " ".join("".join(rng.choices(parts[x], k=2)) for _ in range(30)), x, "", "", "") for i, x in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa", "", "", ""), (901, "12 !", None, "", "", "")], SCHEMA)
    model = language.fit(docs.where("doc_id < 80"))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[r[0]].lang_pred == r[2] and 0 < found[r[0]].score <= 1 for r in rows)
    assert {found[900].lang_pred, found[901].lang_pred} == {"und"}
    assert {r.lang_pred for r in language.identify(docs, language.fit(empty)).collect()} == {"und"}


def test_url_rules_and_exact_list(spark):
    hosts = ["A.example.com", "www.example.com", "x.net", "example.org", "net"]
    rows = [(i, f"https://{hosts[i % 5]}/{['en', 'es', 'fr', 'de'][i % 4]}/{i}?q=/#x", "x") for i in range(3000)]
    odd = [(9000, None, "x"), (9001, "no scheme/en/", "x"), (9002, "http://com", "x"), (9003, "http://a.com?x", "x")]
    pages = spark.createDataFrame([*rows, *odd], "page_id long, url string, rule string")
    keys = urls.split_url(pages).where("page_id % 7 = 3 and page_id < 9000").select(urls.url_key().alias("key"))
    found = {r.page_id: r for r in urls.judge_urls(pages, keys, urls.RULES).collect()}
    assert {i for i, r in found.items() if r.listed} == {i for i, *_ in rows if i % 7 == 3}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.example.com", "/en/0", "example.com/en/", "block")
    assert found[16].rule == "www.example.com/en/" and found[17].rule == "net/es/" and found[5].rule == "com/"
    assert [(found[i].host, found[i].path, found[i].rule) for i in (9000, 9001, 9002)] == [("", "", None), ("", "", None), ("com", "", None)]


def test_warc_records(spark, tmp_path):
    digest = base64.b32encode(hashlib.sha1(b"payload").digest()).decode()
    first = warc.record(1, "http://a/\r\nb", b"payload", 7, digest, None)
    again = warc.record(2, None, b"", 7, digest, 1)
    found = list(warc.read_records(io.BytesIO(first + again)))
    assert [(r.headers["warc-type"], r.payload_bytes, r.payload_digest) for r in found] == [("response", 7, digest), ("revisit", 7, digest)]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(warc.record(1, "", b"changed", 7, digest, None))))
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(first[:-9])))
    pages = spark.createDataFrame([(3, "u", "é"), (2, "u", "é"), (2, "u", "é"), (4, None, None), (None, "u", "z")], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}", archive_bytes=100)).collect()
    assert Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in rows) == Counter(
        [(2, 2, "response", None), (2, 2, "revisit", 2), (3, 2, "revisit", 2), (4, 0, "response", None), (None, 1, "response", None)]
    )
    assert os.listdir(tmp_path)


def test_asking_the_filter_takes_little_memory_per_ngram():
    grams = np.random.default_rng(5).integers(0, 1 << 63, 2_000_000).astype(np.uint64)
    full = SimpleNamespace(value=np.full(1 << 10, ~np.uint64(0)))
    tracemalloc.start()
    found = language_model.quantised([full], grams)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.min() > 1 and peak < 48 * len(grams)


def test_only_sets_that_are_asked_for_are_shuffled(spark):
    sets = spark.range(1000).select(F.col("id").alias("class"), F.lit(b"12345678").alias("shingles"))
    members = sets.where("class in (3, 500)").select("class", F.lit(1).alias("block"))
    found = {r[0] for r in near_copies.asked_for(sets, members).select("class").collect()}
    assert {3, 500} <= found and len(found) < 100
    assert sorted(r["class"] for r in near_copies.with_sets(members, sets).collect()) == [3, 500]
    assert near_copies.with_sets(members.limit(0), sets).isEmpty()


def test_only_keys_of_several_groups_are_kept(spark):
    keys = spark.createDataFrame([(1, [10, 11]), (2, [10, 12]), (3, [11, 12]), (4, [10, 13])], "class long, keys array<long>")
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "class long, group long")
    found = near_copies.keys_between(keys, groups).select("class", "group", "key")
    assert sorted(map(tuple, found.collect())) == [(1, 1, 11), (2, 1, 12), (3, 3, 11), (3, 3, 12)]


def test_sets_of_near_copies_are_stored_once(spark):
    rng = random.Random(7)
    texts = [" ".join(str(rng.randrange(1 << 30)) for _ in range(10_000)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate([*texts, *(t + " end" for t in texts)])), "doc_id long, text string")
    folder = urlparse(shared_dir(spark)).path

    def stored_bytes() -> int:
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    before = stored_bytes()
    found = near_copies.group_near_copies(docs).collect()
    assert all(r.component_id == r.doc_id % 20 for r in found)
    assert stored_bytes() - before < 1.5 * 8 * sum(r.n_shingles for r in found)


def test_a_large_group_of_near_copies_is_joined_by_few_links(spark, monkeypatch):
    rng = random.Random(8)
    base = [str(rng.random()) for _ in range(200)]
    texts = []
    for _ in range(160):
        words = list(base)
        for at in rng.sample(range(200), rng.randint(2, 5)):
            words[at] = str(rng.random())
        texts.append(words)
    sets = [{tuple(words[i : i + 5]) for i in range(196)} for words in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]

    join, counts = near_copies.join_groups, []

    def counted(groups, links):
        links = links.localCheckpoint()
        counts.append(links.count())
        return join(groups, links)

    monkeypatch.setattr(near_copies, "join_groups", counted)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    monkeypatch.setattr(near_copies, "BLOCK_SETS", 30)
    found = near_copies.group_near_copies(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert len(set(group)) > 1 and len(counts) == 4 and max(counts) < len(texts), counts
