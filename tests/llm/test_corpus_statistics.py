"""Sampling, phrase mining and vector search against brute-force versions on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from tokenizers import Regex, pre_tokenizers

from moodgauge.llm import bitmaps, phrases, resampling, vector_search

SCHEMA = "doc_id long, text string, lang string, score long, rank string"


def made_up_texts():
    pick = random.Random(5)
    words = "Sun moon star sea wind rain cold Éire naïve 7th x-ray don't".split()
    line = lambda n: " ".join(pick.choice(words) for _ in range(n))
    texts = [None, "", " \t\n", "one", "one, two", "ONE two one TWO", line(3000), "a\x1cb \x85c  d\te", "ÀÉ àé!"]
    texts += [f"New York City is far. {line(pick.randint(1, 60))};{line(9)}" for _ in range(60)]
    texts += ["the same text as others have, word by word, for twenty words or more than that at least to be drawn at all"] * 9
    rows = [(i * 7 % 101, t, pick.choice(["en", "en", None, "fr"]), 1, "clash") for i, t in enumerate(texts)]
    return rows + [(None, line(30), "en", 1, "clash"), rows[20]]


ROWS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(4)


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
    return len(words), [zlib.crc32(x.encode()) % 10_000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_features_are_words_and_pairs_joined_by_one_blank():
    split = pre_tokenizers.Split(Regex(resampling.BETWEEN), "removed")
    for _, text, *_ in ROWS:
        n, buckets = resampling.feature_buckets(text or "", split)
        assert (n, buckets.tolist()) == features(text)


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_resampling(spark, docs, percent):
    target = spark.createDataFrame([("sun and SEA",), (None,), ("new york city",)], "text string")
    source = Counter(b for r in ROWS for b in features(r[1])[1])
    wanted = Counter(b for r in target.collect() for b in features(r.text)[1])
    s_all, t_all = source.total() + 10_000, wanted.total() + 10_000
    expected = []
    for doc_id, text, *_ in ROWS:
        n, found = features(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        drawn = int(hashlib.sha256(f"3:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), n >= 20))
    eligible = sorted((r for r in expected if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = {i: k for k, i in enumerate((tuple(r) for r in eligible[: len(eligible) * percent // 100]), 1)}
    result = resampling.resample(docs, target, percent, seed=3).collect()
    assert sorted(map(str, (r[:4] for r in expected))) == sorted(str(tuple(r)[:4]) for r in result)
    assert sorted(r["rank"] for r in result if r["rank"]) == list(range(1, len(eligible) * percent // 100 + 1))
    copies = Counter(r[0] for r in expected)
    assert all(r["rank"] == ranks.get((*tuple(r)[:4], True)) for r in result if copies[r["doc_id"]] == 1)


def test_drawn_documents_keep_their_columns(spark, docs):
    drawn = resampling.drawn_documents(docs, spark.createDataFrame([("sun",)], "text string"), 25, seed=3)
    assert drawn.columns == docs.columns and 0 < drawn.count() < len(ROWS)


def strongest(rows, least, most):
    """All phrases counted without pruning."""
    counts, totals, result = {}, Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.setdefault(lang or "und", Counter()).update(
                " ".join(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        found = []
        phrases_ = {p: a for p, a in count.items() if a >= least and " " in p}
        for phrase, a in phrases_.items():
            if any(f" {phrase} " in f" {other} " and phrase != other and 100 * b >= 80 * a for other, b in phrases_.items()):
                continue
            w = phrase.split(" ")
            parts = [(count[" ".join(w[:k])], count[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, (l, r) = min((2_000_000 * a // sum(p), k, p) for k, p in enumerate(parts))
            found.append((-score, -a, phrase.encode(), l, r))
        result += [(lang, k, p.decode(), -a, l, r, totals[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(result)


@pytest.mark.parametrize("least,most", [(8, 2000), (30, 5)])
def test_collocations(docs, least, most):
    found = sorted(map(tuple, phrases.collocations(docs, least, 80, most).collect()))
    assert found == strongest(ROWS, least, most)
    assert len(found) > 5


def test_saturated_bitmap_changes_no_count(docs, monkeypatch):
    monkeypatch.setattr(phrases, "bitmap_of", lambda hashes: zstandard.compress(b"\xff" * (bitmaps.BITS // 8)))
    assert sorted(map(tuple, phrases.collocations(docs, 8, 80, 50).collect())) == strongest(ROWS, 8, 50)


def test_phrases_are_sent_on_a_few_times_however_many_tasks_meet_them(spark, monkeypatch):
    pick = random.Random(9)
    rows = [(i, " ".join(f"w{pick.randrange(30)}" for _ in range(100)), "en") for i in range(1280)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(64)
    sent, spell_out = spark.sparkContext.accumulator(0), phrases.spell_out

    def counted(wanted):
        run = spell_out(wanted)

        def counting(batches):
            for batch in run(batches):
                sent.add(batch.num_rows)
                yield batch

        return counting

    monkeypatch.setattr(phrases, "spell_out", counted)
    found = {r.phrase: r.n for r in phrases.phrase_counts(docs, 30).collect()}
    assert found[None] == 128_000 and len(found) > 900
    assert sent.value < 10 * len(found)


def test_scores_are_exact_beyond_64_bits(spark):
    huge = spark.createDataFrame([(6 * 10**18, 7 * 10**18, 8 * 10**18)], "a long, l long, r long")
    a, l, r = (huge[c].cast("decimal(20,0)") for c in "alr")
    assert huge.select(phrases._whole(a * 2_000_000, l + r)).first()[0] == 6 * 10**18 * 2_000_000 // (15 * 10**18)


def vectors(width, many):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(4, width))
    rows = [(i, (centres[i % 4] + 0.2 * pick.normal(size=width)).tolist()) for i in range(many)]
    same = rows[0][1]
    return rows + [(many + i, same) for i in range(50)]


@pytest.mark.parametrize("scale", [64, 1e4, 1e8])
def test_vector_search(spark, scale):
    rows = vectors(12, 700) + [(2000 + i, [0.5, float(i)]) for i in range(5)]
    unusable = [(3000, None), (3020, [None] * 12), (3040, [float("nan")] * 12), (3060, [float("inf")] * 12), (None, rows[0][1])]
    df = spark.createDataFrame([(*r, "clash") for r in rows + unusable], "vec_id long, embedding array<double>, score string").repartition(3)
    expected = []
    for query, x in rows:
        if query % 20 == 0:
            whole = [math.floor(scale * v) for v in x]
            scored = sorted((-sum(a * math.floor(scale * b) for a, b in zip(whole, y)), i) for i, y in rows if i != query and len(y) == len(x))
            expected += [(query, k, i, -s) for k, (s, i) in enumerate(scored[:20], 1)]
    found = vector_search.most_similar(df, df["vec_id"] % 20 == 0, 20, scale).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_bounds_skip_far_cells_without_losing_matches():
    pick = np.random.default_rng(1)
    centres = 100 * np.eye(30)
    groups = np.repeat(np.arange(30), 1000)
    x = np.floor(centres[groups] + pick.normal(size=(30_000, 30))).astype("i8")
    ids = pick.permutation(30_000)
    table = vector_search.PivotTable(ids, x)
    queries = x[:40]
    assert (table.most(queries) < 9_000).mean() > 0.5
    place, found, score = table.search(ids[:40], queries, 5)
    for q in range(40):
        all_scores = x @ queries[q]
        best = [i for i in np.lexsort((ids, -all_scores)) if i != q][:5]
        assert found[place == q].tolist() == ids[best].tolist() and score[place == q].tolist() == all_scores[best].tolist()


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    target = spark.createDataFrame([], "text string")
    assert resampling.resample(empty, target, 25, 7).count() == 0
    assert phrases.collocations(empty, 30, 80, 2000).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.most_similar(none, none["vec_id"] > 0, 20, 64).count() == 0
