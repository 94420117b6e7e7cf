"""Build an :class:`~moodgauge.spec.Instrument` from the instrument tables.

The three tables are reference data of fixed size (42 items, a few dozen
bands, a few dozen codes).  They are brought to the driver once, behind a
hard row limit, and compiled into column expressions; the response data
itself never leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from moodgauge.sources.tables import (
    CODEBOOK_ENTRIES,
    INSTRUMENT_ITEMS,
    SEVERITY_BANDS,
    read_table,
)
from moodgauge.spec import Band, Code, Instrument, Item

# Upper bound on the rows of any instrument table; more means the input is not
# an instrument definition and must not be pulled to the driver.
MAX_INSTRUMENT_ROWS = 10_000


def _bounded_rows(df, what: str):
    rows = df.limit(MAX_INSTRUMENT_ROWS + 1).collect()
    if len(rows) > MAX_INSTRUMENT_ROWS:
        raise ValueError(f"{what} has more than {MAX_INSTRUMENT_ROWS} rows; not an instrument table")
    return rows


def load_instrument(spark: SparkSession, folder: str) -> Instrument:
    """Read items, severity bands and codebooks from ``folder``."""
    items_rows = _bounded_rows(
        read_table(spark, folder, INSTRUMENT_ITEMS).select(
            "item_no", "column_name", "scale", "answer_min", "answer_max"
        ),
        INSTRUMENT_ITEMS,
    )
    items = tuple(
        sorted(
            (
                Item(
                    int(r.item_no),
                    r.column_name.strip().lower(),
                    r.scale.strip().lower(),
                    int(r.answer_min),
                    int(r.answer_max),
                )
                for r in items_rows
            ),
            key=lambda i: i.item_no,
        )
    )

    band_rows = _bounded_rows(
        read_table(spark, folder, SEVERITY_BANDS).select(
            "preset", "scale", "low_score", "high_score", "level_rank", "level"
        ),
        SEVERITY_BANDS,
    )
    bands: dict[str, set[Band]] = {}
    for r in band_rows:
        bands.setdefault(r.preset, set()).add(
            Band(r.scale.strip().lower(), r.low_score, r.high_score, int(r.level_rank), r.level)
        )

    code_rows = _bounded_rows(
        read_table(spark, folder, CODEBOOK_ENTRIES).select("dimension", "code", "label", "label_rank"),
        CODEBOOK_ENTRIES,
    )
    codebooks: dict[str, dict[int, Code]] = {}
    for r in code_rows:
        # Rows equal in (dimension, code) are copies; keep one.
        codebooks.setdefault(r.dimension.strip().lower(), {})[int(r.code)] = Code(
            int(r.code), r.label, int(r.label_rank)
        )

    return Instrument(
        items,
        {p: tuple(sorted(b, key=lambda x: (x.scale, x.rank, x.low or -1))) for p, b in bands.items()},
        {d: tuple(sorted(c.values(), key=lambda x: x.code)) for d, c in codebooks.items()},
    )
