"""Corpus operators against brute-force versions, on made-up texts with odd rows among them."""

import collections
import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tidewater.llm import (
    benchmark_leaks, bpe, byte_encoding, common_lines, exact_copies, licenses, near_copies, personal_data, quality,
    token_counts, toxicity,
)

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, row string"
PARTS = [
    "the", " ", "  ", "\n", "'ll", "'re", "é", "日本", "12", "!!", "\t", "<|endoftext|>", "\xa0", "😀", "ing", "A b\n", "Same line\n", " same LINE\n",
    "user@mail.example.com", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (222) 333-4444", "under the MIT license ", "CC BY-NC ",
]


@pytest.fixture(scope="module")
def rows():
    """Texts with nulls, blanks, copies, repeated rows, repeated and null ids, and long runs without a space."""
    dice = random.Random(5)
    texts = ["".join(dice.choice(PARTS) for _ in range(dice.randint(0, 14))) for _ in range(300)]
    texts += [None, "", " ", "a" * 20_000, "1 " * 10_000, "=" * 3_000, "same line\n" * 500] + texts[:40]
    found = [(i, text) for i, text in enumerate(texts)]
    return found + found[:3] + [(None, "no id"), (None, "no id"), (7, "another text of document 7")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """The rows with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(*row, "en", None, "x", "y") for row in rows], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def same(frame, expected):
    assert sorted(map(repr, map(tuple, frame.collect()))) == sorted(map(repr, expected))


def test_prefix_counts_equal_the_encoding_of_every_prefix(spark):
    tokenizer = Tokenizer.from_file(JSON)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    dice = random.Random(1)
    texts = ["".join(dice.choice(PARTS) for _ in range(dice.randint(0, 8))) for _ in range(150)]
    found = token_counts.prefix_token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), JSON)
    for row in found.withColumn("within", token_counts.characters_within(found.prefix_tokens, 5)).collect():
        counts = [count(row.text[:i]) for i in range(len(row.text) + 1)]
        assert row.prefix_tokens == counts
        assert row.within == max(i for i, tokens in enumerate(counts) if tokens <= 5)


def test_token_counts(documents, rows, nothing):
    tokenizer = Tokenizer.from_file(JSON)
    counts = [(i, text or "", len(tokenizer.encode(text or "", add_special_tokens=False).ids)) for i, text in rows]
    same(token_counts.token_counts(documents, JSON), [(i, len(t.encode()), n, n > 512) for i, t, n in counts])
    assert token_counts.token_counts(nothing, JSON).count() == 0


def test_byte_encoding(documents, rows, nothing, monkeypatch):
    pairs = bpe.from_ranks(bpe.read_file(RANKS))
    library = tiktoken.Encoding("expected", pat_str=bpe.PATTERN, mergeable_ranks=pairs.ids, special_tokens={})
    ids = [(i, text or "", library.encode_ordinary(text or "")) for i, text in rows]
    expected = [(i, len(found), sha(",".join(map(str, found))), sha(text)) for i, text, found in ids]
    same(byte_encoding.encoding_digests(documents, RANKS), expected)
    assert byte_encoding.encoding_digests(nothing, RANKS).count() == 0
    monkeypatch.setattr(byte_encoding, "LEAF_CHARS", 3)  # many seams
    assert all(byte_encoding.cut(text) == bpe.SPLIT.findall(text) for _, text, _ in ids if len(text) < 500)


@pytest.mark.parametrize("table_bytes", [exact_copies.TABLE_BYTES, 2_000])
def test_exact_copies(documents, rows, nothing, table_bytes):
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[plain(text)].append(i)
    least = lambda ids: min((i for i in ids if i is not None), default=None)
    found = exact_copies.copy_groups(documents, table_bytes=table_bytes)
    same(found.drop("kept"), [(i, least(g := groups[plain(t)]), len(g), sha(plain(t))) for i, t in rows])
    assert found.where("kept").count() == found.where("kept and id <=> keep_id").count() == len(groups)
    stay = exact_copies.drop_copies(documents, table_bytes=table_bytes)
    assert stay.columns == documents.columns
    same(stay.select("doc_id"), [(least(ids),) for ids in groups.values()])
    assert exact_copies.copy_groups(nothing).count() == exact_copies.drop_copies(nothing).count() == 0


def brute_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies(documents, rows, nothing):
    marks = np.array([brute_fingerprint(text) for _, text in rows], np.uint64)
    group = np.arange(len(rows))
    for i, mark in enumerate(marks):
        for j in np.flatnonzero(np.bitwise_count(marks ^ mark) <= 3):
            group[group == group[j]] = group[i]
    least = lambda i: min((rows[j][0] for j in np.flatnonzero(group == group[i]) if rows[j][0] is not None), default=None)
    same(near_copies.near_copies(documents), [(rows[i][0], f"{mark:016x}", least(i)) for i, mark in enumerate(marks)])
    stay = near_copies.drop_near_copies(documents)
    assert stay.columns == documents.columns and stay.count() == len(set(group))
    assert near_copies.near_copies(nothing).count() == near_copies.drop_near_copies(nothing).count() == 0


@pytest.mark.parametrize("bucket_rows", [near_copies.BUCKET_ROWS, 8])
def test_close_links_connect_what_all_pairs_connect(spark, bucket_rows):
    dice = np.random.default_rng(3)
    centres = dice.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = [np.bitwise_xor.reduce(np.uint64(1) << dice.integers(0, 64, 3).astype(np.uint64)) for _ in range(600)]
    marks = np.unique(np.array([centres[i % 12] ^ flip for i, flip in enumerate(flips)], np.uint64))
    table = spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "fingerprint long")
    links = [(np.int64(a).view(np.uint64), np.int64(b).view(np.uint64)) for a, b in near_copies.close_links(table, 3, bucket_rows).collect()]
    assert all(int(a ^ b).bit_count() <= 3 for a, b in links)

    def groups(pairs):
        root = {int(m): int(m) for m in marks}
        for a, b in pairs:
            old, new = root[int(a)], root[int(b)]
            root = {k: new if v == old else v for k, v in root.items()} if old != new else root
        found = collections.defaultdict(set)
        for k, v in root.items():
            found[v].add(k)
        return sorted(map(sorted, found.values()))

    assert groups(links) == groups((a, b) for a in marks for b in marks[np.bitwise_count(marks ^ a) <= 3])


def test_common_lines(documents, rows, nothing):
    key = lambda line: lower(line).strip(" \t\n\x0b\x0c\r")
    counts = collections.Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")})
    expected = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or counts[key(line)] < 10]
        expected.append((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    batches = [documents.where(f"coalesce(doc_id, 0) % 9 = {i}") for i in range(9)]  # enough to merge levels
    same(common_lines.common_line_report(batches), expected)
    assert common_lines.common_line_report([nothing]).count() == 0


def test_license_notices(documents, rows, nothing):
    expected = []
    for i, text in rows:
        words, places, labels = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or "")), [], set()
        for label, phrase in licenses.PHRASES:
            at = [n for n in range(len(words)) if words[n : n + len(phrase.split())] == phrase.split()]
            places, labels = places + at, labels | ({label} if at else set())
        expected.append((i, len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))))
    same(licenses.license_report(documents).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"), expected)
    assert licenses.license_report(nothing).count() == 0


def test_a_changed_notice_is_found(spark):
    notice = licenses.NOTICES[0][1].replace("free of charge", "entirely free of charge")
    found = licenses.license_report(spark.createDataFrame([(1, f"Some words. {notice}, and more")], "doc_id long, text string")).first()
    assert (found.n_base, found.labels) == (0, "mit") and found.score > 0.7


SEEDS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def seed_spans(text):
    found = []
    for kind, pattern in enumerate(SEEDS):
        for match in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", match[0])]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            fits = (True, kind != 1 or max(map(int, match[0].split("."))) < 256, 12 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15)
            if fits[kind]:
                found.append((match.start(), kind, match.end()))
    return ",".join(f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found))


def test_personal_data(documents, rows, nothing):
    found = personal_data.personal_data_report(documents)
    same(found.select("doc_id", "base_sha256"), [(i, sha(seed_spans(text or ""))) for i, text in rows])
    assert personal_data.personal_data_report(nothing).count() == 0


def test_contexts_of_known_values_find_new_ones(spark):
    # Made-up numbers: the word before the phone numbers leads to the account number.
    texts = [f"Some words, hotline: +1 222 333 44{i:02d} and more" for i in range(20)]
    texts += ["Some words, hotline: AB12345678 and more", "order AB99999999 of words"]
    found = personal_data.personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.spans for r in found.where("doc_id >= 20").collect()} == {20: "found:21:31", 21: ""}


def test_found_values_lead_to_further_contexts(spark):
    # Made-up numbers: those behind "hotline:" also stand behind "account", which introduces no phone number.
    texts = [f"Some words, hotline: +1 222 333 44{i:02d} and more" for i in range(20)]
    texts += [f"Some words, hotline: AB123456{i:02d} and account AB123456{i:02d} too" for i in range(10)]
    texts += ["Some words, account XY87654321 and more", "order XY99999999 of words"]
    found = personal_data.personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.spans for r in found.where("doc_id >= 30").collect()} == {30: "found:20:30", 31: ""}


@pytest.mark.parametrize("label, seed", [("tel:", "+1 222 333 44{:02d}"), ('{{"email":"', 'a{:02d}@b.example"}}'), ("/?id=", "a{:02d}@c.example"), ("mail: ", "a{:02d}@mail.example")])
def test_contexts_may_touch_their_values(spark, label, seed):
    # Made-up contact data, written as in JSON, logs and links.
    texts = [f"Some words {label}{seed}".format(i) for i in range(20)] + [f"Some words {label}AB12345678".format()]
    found = personal_data.personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    start = texts[20].index("AB")
    assert found.where("doc_id = 20").first().spans == f"found:{start}:{start + 10}"


def test_each_place_counts_once(spark):
    # Made-up card numbers without spaces, which look like identifiers too: "order" introduces them in 12 of 43 uses.
    texts = [f"Some words, order {n} and more" for n in range(4111111111111111, 4111111111111231) if seed_spans(str(n))]
    assert len(texts) == 12
    texts += ["Some words in order of words"] * 30 + ["Some words, order AB12345678"]
    found = personal_data.personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.spans for r in found.where("doc_id in (0, 42)").collect()} == {0: "card:18:34", 42: ""}


def test_benchmark_places(spark, documents, nothing):
    dice = random.Random(2)
    items = [(i, "".join(dice.choice("abcdefgh ") for _ in range(length))) for i, length in enumerate([5, 40, 120, 300])] + [(9, None), (10, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = items[3][1][:100] + "z" + items[3][1][102:200] + "yy" + items[3][1][200:]
    texts = [f"xyz. {items[i][1].upper()} XYZ" for i in range(4)] + [f"xyz. {changed} xyz", items[3][1][:150], None, ""]
    leaks = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (benchmark_leaks.BLOCK_CHARS, 150):
        found = benchmark_leaks.benchmark_places(leaks, benchmark, block_chars=block)
        assert {(r.doc_id, r.item_id) for r in found.collect()} >= {(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)}
        assert {r.doc_id for r in benchmark_leaks.clean_documents(leaks, benchmark.where("item_id > 0"), block_chars=block).collect()} == {0, 5, 6, 7}
    assert benchmark_leaks.clean_documents(documents, benchmark).columns == documents.columns
    assert benchmark_leaks.benchmark_places(nothing, benchmark).count() == 0
    assert benchmark_leaks.clean_documents(documents, benchmark.limit(0)).count() == documents.count()


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented prose; toxic texts hold a made-up insult, poor ones are shouted."""
    dice = random.Random(6)
    found = []
    for i in range(1500):
        words = [dice.choice("stone river light paper the and of green window seven".split()) for _ in range(dice.randint(5, 60))]
        toxic, good = int(i % 3 == 0), int(i % 4 != 0)
        words[dice.randrange(len(words))] = dice.choice(["blorgface", "snarkwit"]) if toxic else "friend"
        found.append((i, " ".join(words) if good else "!! ".join(words).upper(), toxic, good))
    documents = spark.createDataFrame([(i, t, "en", "s", "x", "y") for i, t, *_ in found] + [(None, None, None, None, None, None)], SCHEMA)
    return documents, spark.createDataFrame([(i, *rest) for i, _, *rest in found] + [(1, None, None)], "doc_id long, toxic int, quality int")


def test_toxicity_on_documents_it_has_not_seen(labelled, nothing):
    documents, labels = labelled
    rows = toxicity.toxicity(documents, labels).collect()
    assert len(rows) == 1501 and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out]
    assert {r.doc_id for r in unseen} == {i for i in range(1500) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in unseen) >= 0.98 * len(unseen)
    assert toxicity.toxicity(nothing, labels).count() == 0
    assert {r.score for r in toxicity.toxicity(documents, labels.limit(0)).collect()} == {0.5}


def test_quality_on_documents_it_has_not_seen(labelled, nothing):
    documents, labels = labelled
    rows = quality.quality_scores(documents, labels.where("doc_id < 800")).where("doc_id >= 800").collect()
    assert sum(r.accepted == (r.doc_id % 4 != 0) for r in rows) >= 0.98 * len(rows)
    assert quality.good_documents(documents, labels).columns == documents.columns
    assert quality.quality_scores(nothing, labels).count() == 0
    assert {r.quality_score for r in quality.quality_scores(documents, labels.limit(0)).collect()} == {0.5}


def test_any_unlabelled_document_can_be_chosen(labelled):
    # The surest ones are found among all documents, whatever their order and length.
    documents, _ = labelled
    dice = np.random.default_rng(1)
    weights = [dice.normal(size=quality.PAIRS + 3) * 3, dice.normal(size=3 * quality.PLACES + 1) * 3]
    rows = [(r.doc_id, quality._views(r.source, r.lang, r.text)) for r in documents.collect() if r.doc_id is not None]
    for view, judge in ((0, 1), (1, 0)):
        scores = {i: float(v[judge] @ weights[judge][:-1] + weights[judge][-1]) for i, v in rows}
        for label, sign in ((0, -1), (1, 1)):
            clear = sorted((sign * s for s in scores.values() if sign * s >= np.log(19)), reverse=True)[:7]
            found = [f for v, l, f in quality.surest_documents(documents, weights, 7) if (v, l) == (view, label)]
            assert len(found) == len(clear)
            if clear:  # features of documents that are at least as sure as the last one chosen
                sure = [v[view] for i, v in rows if sign * scores[i] >= clear[-1] - 1e-6]
                assert all(any(np.array_equal(f, one) for one in sure) for f in found)


def test_long_clean_texts_are_good():
    # Invented prose; poor texts repeat a few words, and the long text is as clean as the short good ones.
    dice = random.Random(8)
    known = ["".join(dice.choice("abcdefghij") for _ in range(6)) for _ in range(5000)]
    prose = lambda count, words: " ".join(dice.choices(words, k=count))
    row = collections.namedtuple("Row", "source lang text label")
    rows = [row("s", "en", prose(dice.randint(100, 2500), known if good else dice.sample(known, 60)), good) for good in [0] * 200 + [1] * 200]
    (weights, _), combined = quality.co_train(rows)
    assert combined[0] > 0 and quality.text_view(prose(400_000, known)) @ weights[:-1] + weights[-1] > 0


@pytest.mark.parametrize("text, labels", [
    ("Creative Commons Attribution, Creative Commons Attribution", ""),
    ("Creative Commons Attribution. " * 4 + "Creative Commons Attribution-NonCommercial", "cc-by-nc"),
    ("Creative Commons Attribution-ShareAlike and, far from it, Creative Commons Attribution-NonCommercial", "cc-by-nc,cc-by-sa"),
])
def test_repeated_phrases_are_no_notice(spark, text, labels):
    assert licenses.license_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == labels


def test_each_copy_of_a_notice_has_its_span(spark):
    notice = licenses.NOTICES[0][1]
    changed = notice.replace("free of charge", "entirely free of any charge")
    spans = licenses.license_spans(spark.createDataFrame([(1, f"{notice} and {changed} {notice}")], "doc_id long, text string"))
    size = len(notice.split())
    expected = [(0, size - 1), (size + 1, 2 * size + 2), (2 * size + 3, 3 * size + 2)]
    assert sorted((r["first"], r["last"]) for r in spans.collect() if r.label) == expected


def test_access_tokens_lead_to_their_word(spark):
    # Made-up tokens: hexadecimal ones teach the word, which then leads to one of another form.
    texts = [f'token = "{i:02x}{"a7" * 19}" is set' for i in range(10, 22)] + ["token = ab47-11xyz", "the number ab47-11xyz"]
    found = personal_data.personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in found.collect()}
    assert all(spans[i] == "found:9:49" for i in range(12)) and spans[12] == "found:8:18" and spans[13] == ""


def test_long_runs_of_one_character_are_counted_in_pieces():
    title = "a table " + "=" * 80 + " with a title and some words below it"
    passages = benchmark_leaks.Passages([(1, "=" * 80), (2, title)], benchmark_leaks.EDIT_SHARE)
    tracemalloc.start()
    found = passages.search("x" * 50 + "=" * 200_000 + " end. " + title)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(start for item, start, _, _ in found if item == 0) == [*range(50, 200_050, 80), 200_064]
    assert [place for place in found if place[0] == 1] == [(1, 200_056, 200_056 + len(title), 0)]
    assert peak < 300e6
