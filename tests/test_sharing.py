"""The shareable copy of the answers singles nobody out and publishes the most that it can."""

from collections import Counter
from itertools import combinations

import pytest

from moodgauge.operators.sharing import TRAITS, shareable
from moodgauge.plans import intake

ITEMS = ("q1a",)
SCHEMA = "response_id bigint, country string, age int, gender int, religion int, orientation int, married int, education int, q1a int"


def brute_force(people, k=5):
    """Published rows by trying every set of traits; ``people`` are tuples of the traits and the answers."""
    best = None
    for size in range(1, len(TRAITS) + 1):
        for traits in combinations(range(len(TRAITS)), size):
            counts = Counter(tuple(p[t] for t in traits) for p in people)
            value = size * sum(n for n in counts.values() if n >= k)
            if value and (best is None or value > best[0]):
                best = value, traits, counts
    rows = []
    for p in people:
        safe = best and best[2][tuple(p[t] for t in best[1])] >= k
        rows.append((*[p[t] if safe and t in best[1] else None for t in range(len(TRAITS))], *p[len(TRAITS):]))
    hidden = [r for r in rows if not any(v is not None for v in r[:len(TRAITS)])]
    return Counter(r for r in rows if len(hidden) >= k or r not in hidden)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_brute_force(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    curated = intake.corrected_responses(spark, folder).select(*TRAITS, *[f"q{i}a" for i in range(1, 43)]).collect()
    people = []
    for row in curated:
        country = (row.country or "").strip(" ").upper()
        people.append((None if country in ("", "NONE") else country, *tuple(row)[1:]))
    got = Counter(tuple(r) for r in intake.shareable_responses(spark, folder).collect())
    assert got == brute_force(people)
    assert min(Counter(r[:7] for r in got.elements()).values()) >= 5


@pytest.mark.parametrize("sizes", [[], [3], [5], [6, 4], [6, 5, 2], [9, 1, 1, 1, 1, 1]])
def test_small_groups(spark, sizes):
    # Made-up groups of respondents that agree on all traits; the first one has no known trait but the country.
    people = [(f"C{g}", *[None if g == 0 else g] * 6, n % 4) for g, size in enumerate(sizes) for n in range(size)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(people)], SCHEMA)
    assert Counter(tuple(r) for r in shareable(table, ITEMS).collect()) == brute_force(people)
