"""Column functions against plain Python: exact share rounding, banding and decoding."""

import random
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodgauge.functions.rounding import percent
from moodgauge.functions.scoring import band_rank, decode, known_code
from moodgauge.sources.instrument import load_instrument
from moodgauge.spec import DIMENSIONS


def _rounded(n, total, digits, mode):
    """``100 * n / total`` rounded at ``digits`` decimals on the exact fraction."""
    if total == 0:
        return None
    scaled = Fraction(100 * n, total) * 10**digits
    q, r = divmod(scaled.numerator, scaled.denominator)
    if 2 * r > scaled.denominator or (2 * r == scaled.denominator and (mode == "half_up" or q % 2 == 1)):
        q += 1
    return q / 10**digits


def _pairs():
    rnd = random.Random(5)
    pairs = [(0, 0), (0, 1), (1, 1), (1, 32), (3, 32), (1, 8), (1, 16), (5, 16), (1, 3), (2, 3), (19, 51)]
    # Exact ties at the rounding digit: 100 * n / total ends in ...5 just past it.
    pairs += [(k, 2**e) for e in range(3, 12) for k in (1, 3, 5, 7, 2**e - 1)]
    pairs += [(k, 4 * 10**e) for e in range(1, 9) for k in (1, 3, 10**e + 1)]
    for _ in range(3000):
        total = rnd.choice([rnd.randint(1, 100), rnd.randint(1, 10**6), rnd.randint(1, 10**12)])
        pairs.append((rnd.randint(0, total), total))
    return pairs


@pytest.mark.parametrize("digits,mode", [(2, "half_even"), (2, "half_up"), (0, "half_even"), (1, "half_up")])
def test_percent_rounds_the_exact_fraction(spark, digits, mode):
    pairs = _pairs()
    df = spark.createDataFrame(pairs, "n long, total long")
    got = [r.pct for r in df.select(percent("n", "total", digits, mode).alias("pct")).collect()]
    expected = [_rounded(n, t, digits, mode) for n, t in pairs]
    bad = [(p, g, e) for p, g, e in zip(pairs, got, expected) if g != e]
    assert not bad, bad[:5]


def _table_rank(bands, preset, scale, score):
    """Rank from the band rows themselves; overlapping rows resolve to the highest start, then the narrowest."""
    if score is None:
        return None
    rows = bands[(bands.preset == preset) & (bands.scale == scale)].drop_duplicates()
    hits = [
        r for r in rows.itertuples()
        if (pd.isna(r.low_score) or score >= r.low_score) and (pd.isna(r.high_score) or score <= r.high_score)
    ]
    if not hits:
        return None
    hits.sort(key=lambda r: (
        -(r.low_score if not pd.isna(r.low_score) else -1e18),
        (r.high_score if not pd.isna(r.high_score) else 1e18),
    ))
    return int(hits[0].level_rank)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_band_rank_follows_band_rows(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    inst = load_instrument(spark, folder)
    bands = pd.read_parquet(f"{folder}/severity_bands.parquet")
    scores = list(range(-20, 200)) + [None]
    df = spark.createDataFrame([(s,) for s in scores], "score int")
    for preset in sorted(bands.preset.unique()):
        for scale in inst.scales:
            got = [r.rank for r in df.select(band_rank(F.col("score"), inst.scale_bands(preset, scale)).alias("rank")).collect()]
            expected = [_table_rank(bands, preset, scale, s) for s in scores]
            assert got == expected, (preset, scale)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_decode_follows_codebook_rows(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    inst = load_instrument(spark, folder)
    book = pd.read_parquet(f"{folder}/codebook_entries.parquet").drop_duplicates(["dimension", "code"])
    codes = list(range(-3, 80)) + [None]
    df = spark.createDataFrame([(c,) for c in codes], "code int")
    for dim in DIMENSIONS:
        entries = book[book.dimension == dim]
        labels = dict(zip(entries.code, entries.label))
        rows = df.select(
            decode(F.col("code"), inst.codebook(dim)).alias("label"),
            known_code(F.col("code"), inst.codebook(dim)).alias("known"),
        ).collect()
        assert [r.label for r in rows] == [labels.get(c) for c in codes], dim
        assert [bool(r.known) for r in rows] == [c in labels for c in codes], dim
