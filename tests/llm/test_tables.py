"""Operators on whole tables, against brute-force versions on small made-up rows with NULLs, copies and ties."""

import hashlib
import os
import random
import subprocess
import sys
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from moodgauge.llm import bpe, exact_dedup, licenses, near_dedup, packing, quality, queries, suffix_dedup, tokens, toxicity, url_filter, wavelet
from moodgauge.llm.bitmaps import bitmap_of, unpacked
from moodgauge.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, component_id int"


def made_up_documents():
    pick = random.Random(11)
    words = ["".join(pick.choice("abcdefghiklmnoprstuvwé") for _ in range(pick.randint(1, 9))) for _ in range(3000)]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage, original = text(60), text(200).split(" ")
    texts = [None, "", None, "", " ", "one two", "one two", "Ünïcode", text(5000)]
    texts += [text(30)] * 12
    for share in (3, 3, 3, 10, 10, 40):
        near = list(original)
        for i in pick.sample(range(200), share):
            near[i] = pick.choice(words)
        texts.append(" ".join(near))
    texts += [f"{text(20)} {passage}\n{text(15)}" for _ in range(15)] + [text(pick.randint(3, 80)) for _ in range(20)]
    ids = pick.sample(range(1000), len(texts))
    return [(i, t, "xx", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "clash", 5) for i, t in zip(ids, texts)]


ROWS = made_up_documents()
TEXT = {r[0]: r[1] or "" for r in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


def by_id(df):
    rows = df.collect()
    assert len(rows) == len(ROWS)
    return {r["doc_id"]: r for r in rows}


def test_text_copies(docs):
    found = by_id(exact_dedup.text_copies(docs))
    for i, text in TEXT.items():
        same = [j for j, t in TEXT.items() if t == text]
        r = found[i]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), i == max(same))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_only_rows_with_a_copied_text_are_dropped(spark):
    rows = [(None, "a"), (None, "b"), (None, "c"), (7, "a"), (9, "a"), (7, "d"), (8, None), (None, "")]
    left = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in left} == {(None, "b"), (None, "c"), (9, "a"), (7, "d"), (8, None)} and len(left) == 5


def test_one_row_stays_of_a_table_loaded_twice(spark, docs):
    twice = docs.unionByName(docs).unionByName(spark.createDataFrame([(None, "no id", "xx", "s", 5, "clash", 5)] * 3, SCHEMA))
    marked = [r for r in exact_dedup.text_copies(twice).collect() if r.kept]
    left = exact_dedup.drop_copies(twice).collect()
    texts = sorted({*TEXT.values(), "no id"})
    assert sorted(r.text or "" for r in left) == texts and len(marked) == len(texts)
    assert {r.doc_id for r in left} == {r.doc_id for r in marked} == {max(i for i, t in TEXT.items() if t == text) for text in TEXT.values()} | {None}


def test_near_duplicate_groups(docs):
    found = by_id(near_dedup.near_duplicate_groups(docs))
    sets = {}
    for i, text in TEXT.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = min(group[i], group[j])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_that_share_an_id_are_told_apart(spark):
    pick = random.Random(4)
    text = lambda n: " ".join(str(pick.randrange(10**6)) for _ in range(n))
    one, other = text(80), text(80)
    rows = [(1, one), (2, f"{one} end"), (2, other), (2, None), (3, f"{other} end"), (None, f"end {one}"), (None, text(9)), (None, None)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, component string")
    kept = near_dedup.drop_near_duplicates(docs).collect()
    expected = [rows[i] for i in (0, 2, 3, 6, 7)]
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(expected, key=str)


def test_families_that_resemble_each_other_are_compared_as_a_whole(spark):
    """Two made-up families of texts, just too different to be linked: twice the texts may take twice the rows, not four times."""
    pick = random.Random(8)
    base = [str(pick.randrange(10**6)) for _ in range(400)]
    other = base[:330] + [str(pick.randrange(10**6)) for _ in range(70)]

    def compared(many):
        member = lambda words: " ".join(w if i % 400 else str(pick.randrange(10**6)) for i, w in enumerate(words, pick.randrange(400)))
        texts = [member(words) for words in (base, other) for _ in range(many)]
        sets = near_dedup._sets
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        shingle_sets = docs.mapInArrow(sets, "node long, set array<long>").cache()
        family = {near_dedup.set_id(near_dedup.shingles(t)): i // many for i, t in enumerate(texts)}
        nodes = spark.createDataFrame([(i, True, g) for i, g in family.items()], "a long, outside boolean, group long")
        return near_dedup.sharing_rare(nodes, shingle_sets).count()

    assert compared(20) == compared(40) == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, 103), (103, 101)]
    pairs = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in pairs} == {i: 10 for i in range(10, 61)} | {100: 100, 101: 100, 103: 100}


def without_earlier(rows):
    """Each row's text without the 50-byte strings that a row with a smaller id has, and which bytes are gone."""
    first, found = {}, []
    for i, text in sorted(rows, key=lambda r: float("inf") if r[0] is None else r[0]):
        data, order = (text or "").encode(), float("inf") if i is None else i
        gone = np.zeros(len(data) + 1, int)
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], order) < order:
                gone[k : k + 50] = 1
        found.append((i, data, gone, bytes(b for b, g in zip(data, gone) if not g)))
    return found


def test_one_stranger_leaves_a_large_group_inside(spark):
    members = spark.createDataFrame([(band, 5, a, 100) for band in range(8) for a in range(21)] + [(9, 6, 3, 100), (9, 6, 4, 100)], "band int, key long, a long, n long")
    groups = spark.createDataFrame([(a, 0) for a in range(20)], "node long, component long")
    found = {r.a: (r.group, r.outside) for r in near_dedup.apart_from_largest(members, groups).collect()}
    assert found == {a: (0, False) for a in range(20)} | {20: (20, True)}


def test_leftovers_are_compared_with_the_text_that_others_were_made_from(spark):
    """Node 9 shares each of its buckets with two made-up copies, which share none of the others'."""
    rows = [(band, 5, a, 100, 3) for band in range(8) for a in (2 * band + 10, 2 * band + 11, 9)]
    members = spark.createDataFrame(rows, "band int, key long, a long, n long, members long")
    groups = spark.createDataFrame([(9, 9), (10, 9)], "node long, component long")
    found = near_dedup.with_central(members, groups).collect()
    assert len(found) == 24 and {(r.b, r.m, r.main) for r in found} == {(9, 100, 9)}


def test_single_nodes_are_compared_without_counting_their_shingles(spark):
    nodes = spark.createDataFrame([(1, 10), (2, 20), (3, 20), (4, 40)], "a long, group long")
    met = spark.createDataFrame([(4, 10), (4, 20), (1, 40), (2, 40)], "c long, group long")
    single, larger = near_dedup.by_members(met, nodes)
    assert sorted(map(tuple, single.select("a", "c").collect())) == [(1, 4), (4, 1), (4, 2)]
    assert [(r.c, r.group) for r in larger.collect()] == [(4, 20)]


def test_repeated_passages(docs):
    found = by_id(suffix_dedup.remove_repeats(docs))
    for i, data, gone, kept in without_earlier(TEXT.items()):
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), gone.sum(), (np.diff(gone, prepend=0) == 1).sum())
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest() and r.kept == kept.decode("utf-8", "ignore")


def test_repeated_passages_of_negative_ids(docs):
    found = by_id(suffix_dedup.remove_repeats(docs.withColumn("doc_id", docs["doc_id"] - 1000)))
    assert {i + 1000: r.kept_sha256 for i, r in found.items()} == {i: hashlib.sha256(kept).hexdigest() for i, _, _, kept in without_earlier(TEXT.items())}


def test_repeated_passages_of_texts_that_share_an_id(spark):
    pick = random.Random(5)
    text = lambda n: "".join(pick.choice("abcdefgh ") for _ in range(n))
    whole, part = text(400), text(70)
    rows = [(1, whole + text(50)), (2, text(90) + part + text(80)), (None, text(30) + whole), (None, text(900)), (None, text(200) + part + text(300))]
    rows += [(7, text(500) + whole), (7, text(60) + part + text(10)), (7, text(1000)), (8, text(40) + part)] + [(None, part + text(60))] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = sorted((i or 0, kept.decode()) for i, _, _, kept in without_earlier(rows))
    for operator, column in ((suffix_dedup.remove_repeats, "kept"), (suffix_dedup.without_repeats, "text")):
        assert sorted((r.doc_id or 0, r[column]) for r in operator(docs).collect()) == expected


def test_buckets_grow_with_the_texts(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "repeat('x', 1 << 20) AS text").coalesce(1)
    assert suffix_dedup.bucket_count(docs) >= 40 * (1 << 20) // suffix_dedup.HELD_BYTES
    assert suffix_dedup.bucket_count(docs.limit(0)) >= 1


def test_memory_for_blocks_does_not_depend_on_the_batch(spark, monkeypatch):
    pick = random.Random(8)
    texts = [pick.randbytes(4000).hex() for _ in range(400)]
    monkeypatch.setattr(suffix_dedup, "HELD_BYTES", 1 << 18)
    nothing = bitmap_of(spark.createDataFrame([], "hash long"))
    find = suffix_dedup.find_blocks(1, nothing)

    def peak(n):
        batch = pa.RecordBatch.from_pydict({"doc_id": range(n), "text": texts[:n], "twin": [0] * n})
        tracemalloc.start()
        for _ in find([batch]):
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most - unpacked(nothing).nbytes

    peak(1)
    assert peak(400) < 2 * peak(40)
    rows = [(i, t + texts[i // 2][:300]) for i, t in enumerate(texts[:60])]
    found = {r.doc_id: r.kept for r in suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert found == {i: kept.decode() for i, _, _, kept in without_earlier(rows)}


def test_memory_goes_back_once_blocks_are_found(tmp_path):
    """In a process of its own, as others' memory would count too."""
    script = tmp_path / "find.py"
    script.write_text("""
import random, re
import pyarrow as pa, zstandard
from moodgauge.llm import bitmaps, suffix_dedup

def held():
    with open("/proc/self/smaps_rollup") as file:
        return int(re.search(r"Pss_Anon: +([0-9]+)", file.read())[1]) >> 10

pick = random.Random(4)
find = suffix_dedup.find_blocks(20, zstandard.compress(bytes(bitmaps.BITS // 8)))
batches = lambda n: (pa.RecordBatch.from_pydict({"doc_id": range(4000), "text": [pick.randbytes(2000).hex() for _ in range(4000)], "twin": [0] * 4000})
                     for _ in range(n))
before = held()
for _ in find(batches(3)):
    pass
del _
print(held() - before)
""")
    found = subprocess.run([sys.executable, script], capture_output=True, text=True, check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert int(found.stdout) < 130


def test_a_common_phrase_in_different_surroundings_is_spread(spark, monkeypatch):
    pick = random.Random(3)
    text = lambda n: "".join(pick.choice("abcdefgh ") for _ in range(n))
    phrase, longer = text(40), text(64)
    rows = [(i, text(60) + phrase + text(60) + longer + text(60)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(suffix_dedup, "SAMPLED", 1)
    crowded = unpacked(suffix_dedup.crowded_keys(docs))

    def most_blocks(*more):
        """Different blocks under the most frequent key."""
        found = {pair for _, t in rows for pair in zip(*(c.tolist() for c in suffix_dedup.blocks(t.encode(), *more)[:2]))}
        return max(Counter(key for key, _ in found).values())

    assert most_blocks() >= suffix_dedup.CROWDED and most_blocks(crowded) < suffix_dedup.CROWDED
    found = {r.doc_id: r.kept for r in suffix_dedup.remove_repeats(docs).collect()}
    assert found == {i: kept.decode() for i, _, _, kept in without_earlier(rows)}


def test_token_files_and_packing_hold_all_ids(spark, docs, tmp_path):
    path = queries.vocabulary("byte_bpe_50k.json")
    wavelet.write_shards(docs, path, 0, str(tmp_path / "shards"))
    read, start = by_id(wavelet.read_shards(spark, str(tmp_path / "shards"))), 0
    encoded = by_id(bpe.encode_documents(docs, path))
    for i in sorted(TEXT):
        assert read[i].ids == encoded[i].ids + bytes(4) and read[i].start == start
        start += read[i].n_tokens
        assert encoded[i].decoded_sha256 == hashlib.sha256(TEXT[i].encode()).hexdigest()
    pieces = {}
    for p in packing.pack_documents(docs, path, 0).orderBy("doc_id", "start").collect():
        assert p.ids_crc32 == zlib.crc32(p.ids)
        pieces[p.doc_id] = pieces.get(p.doc_id, b"") + p.ids
    assert pieces == {i: bytes(r.ids) for i, r in read.items()}


def test_hosts_that_mostly_fail_lose_all_documents(spark):
    good = " ".join(map(str, range(30)))
    rows = [(i, good if i % 10 else "bad", "fine") for i in range(200)] + [(1000 + i, "bad" if i % 10 else good, "spam") for i in range(200)]
    rows += [(5000, "bad", "small"), (5001, good, "small"), (5002, good, None), (5003, None, None)]
    found = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, site string"), "site").collect()}
    assert all(found[i].kept == (t == good) for i, t, host in rows if host != "spam")
    assert not any(found[i].kept for i, _, host in rows if host == "spam")


def test_url_rules_and_links(spark):
    link = '<a HREF="https://www.bad.org/x">'
    pages = [
        (1, "http://A.com/x?y#z", None), (2, "http://example.com/en/1", ""), (3, "https://www.example.com/en/1", ""), (4, "http://b.net/es/", ""),
        (5, "http://b.net/en/", ""), (6, "http://com", ""), (7, None, link), (8, "no url", ""), (9, "http://friend.org/", '<a href="//b.net/">'),
        (10, "http://other.org/", link), (11, "http://notexample.com/en/", ""),
    ]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {
        1: ("a.com", "/x", "com/", "allow"), 2: ("example.com", "/en/1", "example.com/en/", "block"),
        3: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 4: ("b.net", "/es/", "net/es/", "block"),
        5: ("b.net", "/en/", None, "block"), 6: ("com", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("friend.org", "/", None, "block"), 10: ("other.org", "/", None, "allow"), 11: ("notexample.com", "/en/", "com/", "allow")}


@pytest.mark.parametrize("operator", [
    exact_dedup.text_copies, exact_dedup.drop_copies, near_dedup.near_duplicate_groups, near_dedup.drop_near_duplicates, suffix_dedup.remove_repeats,
    suffix_dedup.without_repeats, licenses.find_licences, lambda d: quality.judge_documents(d, "source"),
    lambda d: packing.pack_documents(d, queries.vocabulary("word_bpe_49k.json"), 2), lambda d: bpe.encode_documents(d, queries.vocabulary("byte_bpe_50k.json")),
    lambda d: toxicity.drop_toxic(d, toxicity.fit([], [], 0.0), 0.3)])
def test_empty_tables_and_missing_ids(docs, operator):
    assert operator(docs.limit(0)).count() == 0
    odd = docs.limit(3).selectExpr("CAST(NULL AS BIGINT) AS doc_id", *[f"`{c}`" for c in docs.columns[1:]])
    assert operator(odd).count() >= 1


def test_held_out_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits / sum(r.predicted for r in rows) > 0.75 and hits / sum(r.toxic for r in rows) > 0.65


def test_pipeline_stages_keep_columns_and_drop_copies(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count(), name
    assert corpus_pipeline.run(spark, folder).agg({"length": "sum"}).first()[0] > 0


def test_distrust_reaches_the_far_end_of_a_chain_of_links(spark):
    pages = [(0, "http://bad.net/es/", None)] + [
        (i, f"http://h{i}.org/", f'<a href="http://{"bad.net" if i == 1 else f"h{i - 1}.org"}/">') for i in range(1, 27)]
    found = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.verdict for r in found.collect()} == {"block"}


def test_host_scores_equal_page_rank_by_power_iteration(spark):
    pick = random.Random(2)
    links = {(pick.randrange(12), pick.randrange(12)): pick.randint(1, 4) for _ in range(30)}
    links = {(a, b): n for (a, b), n in links.items() if a != b}
    seeds = {0: 0.5, 3: 1.0}
    step = np.zeros((12, 12))
    for (a, b), n in links.items():
        step[b, a] = n / sum(m for (c, _), m in links.items() if c == a)
    start = np.array([seeds.get(i, 0.0) for i in range(12)])
    score = start
    for _ in range(500):
        score = 0.15 * start + 0.85 * step @ score
    found = url_filter.host_scores(
        spark.createDataFrame([("trust", str(h), s) for h, s in seeds.items()], "kind string, host string, share double"),
        spark.createDataFrame([(str(a), str(b), n) for (a, b), n in links.items()], "source string, target string, n long")).collect()
    assert np.allclose([next((r.score for r in found if r.host == str(i)), 0) for i in range(12)], score, atol=1e-3)


def test_whole_pipeline_keeps_every_unique_text(spark, tmp_path):
    pick = random.Random(6)
    text = lambda n: " ".join(f"{pick.randrange(10**8):x}" for _ in range(n))
    unique, near = [text(30) for _ in range(12)], text(60)
    rows = [(i // 2, t) for i, t in enumerate(unique[:8])] + [(None, t) for t in unique[8:]]  # two texts for each id
    rows += [(50, None), (51, ""), (None, None), (60, near), (61, f"{near} end"), (0, f"{near} too"), (0, unique[0]), (70, unique[1]), (70, unique[1])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "clash") for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, kept string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
    left = [r.text for r in docs.collect()]
    assert sorted(t for t in left if t and not t.startswith(near[:200])) == sorted(unique)
    assert sum(t.startswith(near[:200]) for t in left) == 1 and left.count("") == 1
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() >= 7


def test_long_words_are_not_kept():
    words = tokens.ByteLevelWords(lambda piece: piece.encode())
    for i in range(50):
        words("x" * 1000 + str(i))
    assert words.plain.size == 0
    words("one two")
    assert 0 < words.plain.size + words.after_blank.size < 1000


def test_frequent_words_stay_when_most_words_are_given_up(monkeypatch):
    monkeypatch.setattr(tokens, "LOWER_CASE_BYTES_KEPT", 1 << 16)
    met = []
    words = tokens.LowerCaseWords(lambda piece: met.append(piece) or piece.encode())
    for i in range(5000):  # made-up text in which all but one word are rare
        assert words(f"the word{i}") == f"theword{i}".encode()
        assert words.words.size < (1 << 16) + 1000
    assert met.count("the") == 1


def test_letters_are_encoded_apart_from_any_marks_after_them():
    met = []
    words = tokens.ByteLevelWords(lambda piece: met.append(piece) or piece.encode())
    text = "Made### up!! (up)\nMade%% don't. up"
    assert words(text) == text.encode()
    assert sorted(met) == sorted(["Made", "###", " up", "!!", " (up)", "\n", "%%", " don't."])
