"""Operators inside a task, against the tokenizers library and brute-force versions. All texts are made up."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodgauge.llm import bpe, licenses, packing, quality, toxicity
from moodgauge.llm.run_index import RunIndex
from moodgauge.llm.tokens import encoder
from moodgauge.llm.wavelet import WaveletMatrix

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = [*"ab TheΣσς.,'s!?\n\n  \t\r\x0b\x1c\x85\xa0 　́éİ中1½-_", "<|endoftext|>", "the ", "'ll", " don't", "각"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=40).map("".join)


def made_up_texts(n=3000):
    pick = random.Random(7)
    texts = ["".join(pick.choice(PIECES) for _ in range(pick.randint(0, 40))) for _ in range(n)]
    return [*texts, "", " ", "a" * 3000, " " * 2000 + "x", "ab" * 1500, "\n" * 99]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_word_cache_encodes_like_the_library(path):
    texts, encode = made_up_texts(), encoder(path)
    for text, expected in zip(texts, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encode(text), "<u4").tolist() == expected.ids, text


def test_backtracking_encodes_and_decodes_like_the_library():
    encode, texts_of, decimals = bpe.codec(BYTES)
    library, texts = Tokenizer.from_file(BYTES), made_up_texts()
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = np.frombuffer(encode(text), "<u4")
        assert ids.tolist() == expected.ids, text
        assert texts_of.join(ids).decode() == text
        assert decimals.join(ids)[:-1].decode() == ",".join(map(str, expected.ids))


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 70_000), max_size=300))
def test_wavelet_matrix_round_trip_and_search(ids):
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(np.array(ids, "<u4")).to_bytes())
    assert matrix.ids().tolist() == ids == [matrix[i] for i in range(len(ids))]
    for token in {*ids[:5], 3}:
        assert matrix.count(token) == ids.count(token)
        assert matrix.count(token, len(ids) // 3, len(ids) // 2) == ids[len(ids) // 3 : len(ids) // 2].count(token)
        assert list(matrix.places(token)) == [i for i, x in enumerate(ids) if x == token]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 300), max_size=60))
def test_packing_covers_every_token_once_without_padding(lengths):
    pieces = packing.pack(lengths, 64)
    filled, starts = {}, dict.fromkeys(range(len(lengths)), 0)
    for doc, start, length, sequence, offset in sorted(pieces, key=lambda p: (p[3], p[4])):
        assert length > 0 and offset == filled.get(sequence, 0)
        filled[sequence] = offset + length
    for doc, start, length, *_ in sorted(pieces):
        assert start == starts[doc]
        starts[doc] += length
    assert list(starts.values()) == lengths
    assert all(n == 64 or n < 64 and n & n - 1 == 0 for n in filled.values())


def test_packing_balances_cost():
    pick = random.Random(3)
    lengths = [pick.randint(20, 1200) for _ in range(4000)]
    cost, filled = {}, {}
    for _, _, length, sequence, _ in packing.pack(lengths):
        cost[sequence] = cost.get(sequence, 0) + length + length * length / packing.QUADRATIC_FROM
        filled[sequence] = filled.get(sequence, 0) + length
    full = sorted(cost[s] for s in cost if filled[s] == packing.SEQUENCE_TOKENS)
    assert full[len(full) * 9 // 10] < 1.2 * full[len(full) // 10]


def brute_figures(text):
    space = " \t\n\r\x0b\x0c"
    words = "".join("\0" if c in space else c for c in text).split("\0")
    words = [w for w in words if w]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if any(c not in space for c in x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)


@settings(deadline=None)
@given(st.lists(st.sampled_from(["a", "b ", "é#", "\n", " ", "\x85", "a b a b c\n", "\x1c", "|"]), max_size=60).map("".join))
def test_quality_figures_match_brute_force(text):
    assert quality.text_figures(text) == brute_figures(text)


def test_licence_phrases_overlap_and_count_words():
    words = licenses.words_of("CC-BY-NC, cc by nc; Under the MIT license. not under the mit licenses")
    assert licenses.phrase_places(words, licenses.PHRASES) == {"cc-by-nc": [0, 3], "mit": [6]}


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sampled_from("released under the mit license gnu general public and other words version 3 licensed".split()), max_size=150))
def test_template_index_finds_every_block_that_a_full_search_finds(words):
    words = [w.encode() for w in words]
    index = licenses.TemplateIndex(licenses.TEMPLATES, {b"the": 9, b"under": 5, b"license": 2})
    expected = set()
    for start in range(0, max(len(words), 1), licenses.BLOCK_WORDS // 2):
        block = set(words[start : start + licenses.BLOCK_WORDS])
        for text, label in licenses.TEMPLATES:
            own = set(licenses.words_of(text))
            if 100 * len(own & block) >= licenses.CONTAINED * len(own):
                expected.add((label, start, len(own & block) / len(own)))
    assert set(index.blocks(words)) == expected


def test_toxicity_learns_word_families_and_ignores_copies():
    # "grob..." stands for insults; a harmless text is copied many times among the toxic ones.
    pick = random.Random(5)
    plain = ["".join(pick.choice("abcdefghilmnoprstu") for _ in range(pick.randint(2, 9))) for _ in range(400)]
    say = lambda: [pick.choice(plain) for _ in range(60)]
    insult = lambda: " ".join(w if pick.random() > 0.1 else "grob" + pick.choice(["ian", "heit", "er", "st"]) for w in say())
    copied = " ".join(say())
    toxic = [insult() + " " + copied for _ in range(300)]
    model = toxicity.fit(toxic, [" ".join(say()) for _ in range(300)], 0.3)
    assert np.mean([model.score(insult()) >= 0.3 for _ in range(50)]) > 0.9
    assert np.mean([model.score(" ".join(say())) >= 0.3 for _ in range(50)]) < 0.1
    assert 0 <= model.score("") < 0.3
    assert toxicity.fit([], ["a"], 0.0).score("x") < 0.3


@settings(deadline=None, max_examples=40)
@given(st.lists(st.lists(st.sampled_from(["x" * 30, "y" * 20, "abcdefghij" * 5, "klm", "é"]), max_size=8).map("".join), min_size=1, max_size=6))
def test_equal_strings_match_brute_force(texts):
    data = [t.encode() for t in texts]
    if data:
        docs = np.arange(len(data)) // 2
        places = list(zip(*(x.tolist() for x in RunIndex(data, docs, 50).repeated())))
        for i, text in enumerate(data):
            expected = [k for k in range(len(text) - 49) if any(docs[j] < docs[i] and text[k : k + 50] in data[j] for j in range(len(data)))]
            assert [k for j, k in places if j == i] == expected
