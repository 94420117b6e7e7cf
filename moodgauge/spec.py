"""Declarative description of a questionnaire instrument.

An :class:`Instrument` says which answer columns form each scale, how a
scale score is cut into ordered severity levels (one band list per preset),
and how the coded demographic columns are labelled.  Operators compile it
into native Spark expressions (sums and ``CASE WHEN`` chains), so scoring
and banding stay inside whole-stage code generation and never need a join.

The instrument is reference data of fixed, small size (tens of rows); it is
either read from the ``instrument_items``, ``severity_bands`` and
``codebook_entries`` tables (see :mod:`moodgauge.sources.instrument`) or
taken from the built-in DASS-42 preset below.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Preferred display order of the three DASS scales; other scales follow by name.
SCALE_ORDER = ("depression", "anxiety", "stress")

# The coded demographic dimensions that reports cross with severity levels.
DIMENSIONS = ("gender", "religion", "orientation", "married", "education")

# Levels at or above this rank count as "severe or worse".
SEVERE_MIN_RANK = 4


@dataclass(frozen=True)
class Item:
    item_no: int
    column: str
    scale: str
    answer_min: int = 1
    answer_max: int = 4


@dataclass(frozen=True)
class Band:
    """Inclusive score interval mapped to a level; ``None`` bounds are open."""

    scale: str
    low: int | None
    high: int | None
    rank: int
    level: str

    def holds(self, score: int | None) -> bool:
        if score is None:
            return False
        return (self.low is None or score >= self.low) and (
            self.high is None or score <= self.high
        )


@dataclass(frozen=True)
class Code:
    code: int
    label: str
    rank: int


@dataclass(frozen=True)
class Instrument:
    items: tuple[Item, ...]
    bands: dict[str, tuple[Band, ...]] = field(default_factory=dict)
    codebooks: dict[str, tuple[Code, ...]] = field(default_factory=dict)

    @property
    def scales(self) -> tuple[str, ...]:
        names = {i.scale for i in self.items}
        first = [s for s in SCALE_ORDER if s in names]
        return tuple(first + sorted(names - set(first)))

    def scale_items(self, scale: str) -> tuple[Item, ...]:
        return tuple(sorted((i for i in self.items if i.scale == scale), key=lambda i: i.item_no))

    @property
    def item_columns(self) -> tuple[str, ...]:
        return tuple(i.column for i in sorted(self.items, key=lambda i: i.item_no))

    def scale_bands(self, preset: str, scale: str) -> tuple[Band, ...]:
        if preset not in self.bands:
            raise KeyError(f"unknown band preset {preset!r}; have {sorted(self.bands)}")
        # Most specific band first: when bands overlap (an open bound where a
        # closed one was meant), the band starting highest, then the narrowest,
        # decides.  Repeated band rows collapse into one.
        return tuple(
            sorted(
                set(b for b in self.bands[preset] if b.scale == scale),
                key=lambda b: (
                    -(b.low if b.low is not None else -(2**31)),
                    b.high if b.high is not None else 2**31,
                    b.rank,
                ),
            )
        )

    def levels(self, preset: str = "compat") -> tuple[tuple[int, str], ...]:
        """Distinct ``(rank, level)`` pairs of a preset, by rank."""
        return tuple(sorted({(b.rank, b.level) for b in self.bands[preset]}))

    def codebook(self, dimension: str) -> tuple[Code, ...]:
        return tuple(sorted(self.codebooks.get(dimension, ()), key=lambda c: (c.rank, c.code)))

    def shared_labels(self, dimension: str) -> dict[int, int]:
        """Codes whose label an earlier code of the codebook has, each with that earlier code."""
        first: dict[str, int] = {}
        groups = {c.code: first.setdefault(c.label, c.code) for c in self.codebook(dimension)}
        return {code: group for code, group in groups.items() if code != group}

    def band_rank(self, preset: str, scale: str, score: int | None) -> int | None:
        """Plain-Python banding, used to check the Spark expressions."""
        for b in self.scale_bands(preset, scale):
            if b.holds(score):
                return b.rank
        return None


def _bands(scale: str, limits: list[tuple[int | None, int | None, int]]) -> list[Band]:
    names = {1: "Normal", 2: "Mild", 3: "Moderate", 4: "Severe", 5: "Extremely severe"}
    return [Band(scale, lo, hi, rank, names[rank]) for lo, hi, rank in limits]


def dass42() -> Instrument:
    """The DASS-42 instrument as the analysis uses it (answers 1-4).

    Item keys: the 14 items summed into each scale score.
    """
    keys = {
        "depression": [3, 5, 10, 13, 16, 17, 21, 24, 26, 31, 34, 37, 38, 42],
        "anxiety": [2, 4, 7, 9, 15, 19, 20, 23, 25, 28, 30, 36, 40, 41],
        "stress": [1, 6, 8, 11, 12, 14, 18, 22, 27, 29, 32, 33, 35, 39],
    }
    items = tuple(
        sorted(
            (Item(n, f"q{n}a", scale) for scale, nums in keys.items() for n in nums),
            key=lambda i: i.item_no,
        )
    )
    # Severity bands as (low, high, rank), inclusive, None open.  "compat" are the
    # cut-offs of the original analysis: depression 24 is Normal, and stress 40
    # is Extremely severe while 41-47 is Severe.  "published" are the manual's
    # cut-offs shifted by 14 for answers coded 1-4.
    compat = (
        _bands("depression", [(None, 24, 1), (25, 27, 2), (28, 34, 3), (35, 41, 4), (42, None, 5)])
        + _bands("anxiety", [(None, 21, 1), (22, 23, 2), (24, 28, 3), (29, 33, 4), (34, None, 5)])
        + _bands(
            "stress",
            [(None, 28, 1), (29, 32, 2), (33, 39, 3), (41, 47, 4), (40, 40, 5), (48, None, 5)],
        )
    )
    published = (
        _bands("depression", [(None, 23, 1), (24, 27, 2), (28, 34, 3), (35, 41, 4), (42, None, 5)])
        + _bands("anxiety", [(None, 21, 1), (22, 23, 2), (24, 28, 3), (29, 33, 4), (34, None, 5)])
        + _bands("stress", [(None, 28, 1), (29, 32, 2), (33, 39, 3), (40, 47, 4), (48, None, 5)])
    )
    # Demographic codebooks: code -> label; the rank is the code.
    labels = {
        "gender": ["Male", "Female", "Other"],
        "religion": [
            "Agnostic", "Atheist", "Buddhist", "Christian (Catholic)", "Christian (Mormon)",
            "Christian (Protestant)", "Christian (Other)", "Hindu", "Jewish", "Muslim", "Sikh",
            "Other",
        ],
        "orientation": ["Heterosexual", "Bisexual", "Homosexual", "Asexual", "Other"],
        "married": ["Never married", "Married", "Divorced"],
        "education": ["Primary", "Secondary", "Bachelor", "Master"],
    }
    codebooks = {
        dim: tuple(Code(i + 1, label, i + 1) for i, label in enumerate(names))
        for dim, names in labels.items()
    }
    return Instrument(items, {"compat": tuple(compat), "published": tuple(published)}, codebooks)
