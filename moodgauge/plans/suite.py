"""The whole analysis as one job: read, score, label, write every result table.

Steps:

1. optionally erase responses whose consent was withdrawn (the erasure
   audit is written beside the results);
2. build the respondent table - one row per response with scores, ranks and
   raw codes - and write it once.  This is the only pass over the raw data
   and the only de-duplication shuffle; reading the written table back cuts
   the lineage, so a lost executor re-reads stored files instead of
   recomputing from the raw submissions;
3. derive the seventeen reports from that table (all small aggregates except
   the two respondent-level tables) and write each to its own folder, a few
   jobs at a time;
4. return a manifest: report name, path and row count.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.operators import consent, corrections
from moodgauge.operators.linkage import merge_sources
from moodgauge.operators.respondents import RAW_DEMOGRAPHICS, RESPONSE_KEY, decode_codes, scored, with_levels
from moodgauge.plans import reports as R
from moodgauge.plans.comparisons import age_adjusted_prevalence
from moodgauge.plans.survey import Survey
from moodgauge.session import scratch_folder
from moodgauge.sources import tables
from moodgauge.sources.export_files import ingest_export_lines
from moodgauge.sources.instrument import load_instrument
from moodgauge.sources.survey_files import parse_survey_lines, read_survey_lines
from moodgauge.spec import DIMENSIONS, Instrument

SUITE_VIEW = "suite_labelled_respondents"


def report_tables(spark: SparkSession, resp: DataFrame, instrument) -> dict[str, DataFrame]:
    """The analysis's seventeen result tables from a respondent table."""
    labelled = decode_codes(with_levels(resp, instrument), instrument)
    per_scale = [c for s in instrument.scales for c in (s, f"{s}_rank", f"{s}_level")]
    key = [RESPONSE_KEY] if RESPONSE_KEY in resp.columns else []
    labelled = labelled.select(*key, *per_scale, *DIMENSIONS, "age")
    R.register_view(labelled, SUITE_VIEW)
    return {
        "scored_respondents": resp.select(*key, *instrument.scales, *RAW_DEMOGRAPHICS),
        "labelled_respondents": labelled,
        "severity_distribution": R.severity_distribution_of(resp, instrument),
        "severe_share_by_scale": R.severe_share_by_scale_of(resp, instrument),
        "anxiety_by_orientation": R.shares_report_of(resp, instrument, "anxiety", "orientation"),
        "severe_anxiety_by_orientation": R.prevalence_report_of(resp, instrument, "anxiety", "orientation"),
        "anxiety_by_gender": R.counts_report_of(resp, instrument, "anxiety", "gender"),
        "anxiety_by_education": R.ranked_counts_report_of(resp, instrument, "anxiety", "education"),
        "anxiety_by_marital_status": R.counts_report_of(resp, instrument, "anxiety", "married"),
        "severe_anxiety_by_age": spark.sql(R.severe_by_age_sql(SUITE_VIEW, "anxiety")),
        "depression_by_gender": R.counts_report_of(resp, instrument, "depression", "gender"),
        "depression_by_religion": R.shares_report_of(resp, instrument, "depression", "religion"),
        "severe_depression_by_religion": R.prevalence_report_of(resp, instrument, "depression", "religion"),
        "depression_by_marital_status": R.counts_report_of(resp, instrument, "depression", "married"),
        "stress_by_education": R.ranked_counts_report_of(resp, instrument, "stress", "education"),
        "stress_by_religion": R.shares_report_of(resp, instrument, "stress", "religion"),
        "severe_stress_by_religion": R.prevalence_report_of(resp, instrument, "stress", "religion"),
    }


ROW_LEVEL = ("scored_respondents", "labelled_respondents")


def run_report_suite(spark: SparkSession, folder: str, out: str, erase_withdrawn: bool = True,
                     parallel_writes: int = 4) -> DataFrame:
    """Write the respondent table and all seventeen reports under ``out``; return the manifest."""
    s = Survey(spark, folder)
    responses = s.responses
    if erase_withdrawn:
        audit = consent.erasure_audit(responses, tables.response_changes(spark, folder))
        audit.write.mode("overwrite").parquet(f"{out}/erasure_audit")
        audit = spark.read.parquet(f"{out}/erasure_audit")
        responses = consent.erase(responses, audit)
    copy_tables(spark, folder, f"{out}/instrument")
    return write_reports(responses, s.instrument, out, parallel_writes)


def write_reports(responses: DataFrame, instrument: Instrument, out: str, parallel_writes: int = 4) -> DataFrame:
    """Score ``responses`` once, write the seventeen report tables under ``out`` and return the manifest."""
    spark = responses.sparkSession
    respondents = scored(responses, instrument, keep=RAW_DEMOGRAPHICS, preset="compat")
    respondents.write.mode("overwrite").parquet(f"{out}/respondents")
    resp = spark.read.parquet(f"{out}/respondents")
    return write_tables(report_tables(spark, resp, instrument), out, parallel_writes)


def erase_from_reports(spark: SparkSession, stored: str, changes: DataFrame, out: str) -> DataFrame:
    """A stored suite without the responses whose consent was withdrawn since; returns the new manifest.

    ``stored`` is a folder that :func:`run_report_suite` filled.  Its respondent table is copied to ``out`` without
    these responses, and every score and report is written anew from the copy.  The erasure audit is
    ``out/erasure_audit``.  Delete ``stored`` once ``out`` is in use; this function leaves it as it is.
    """
    respondents = spark.read.parquet(f"{stored}/respondents")
    consent.erasure_audit(respondents, changes).write.parquet(f"{out}/erasure_audit")
    kept = consent.erase(respondents, spark.read.parquet(f"{out}/erasure_audit"))
    kept.write.parquet(f"{out}/respondents")
    instrument = load_instrument(spark, f"{stored}/instrument")
    copy_tables(spark, f"{stored}/instrument", f"{out}/instrument")
    return write_tables(report_tables(spark, spark.read.parquet(f"{out}/respondents"), instrument), out)


def write_tables(reports: dict[str, DataFrame], out: str, parallel_writes: int = 4) -> DataFrame:
    """Write each report to its own folder under ``out``; return name, path and row count of each."""
    spark = next(iter(reports.values())).sparkSession

    def write(item):
        name, df = item
        path = f"{out}/{name}"
        # Report tables are small and ordered; one ordered file each keeps them readable.
        (df if name in ROW_LEVEL else df.coalesce(1)).write.mode("overwrite").parquet(path)
        return name, path, spark.read.parquet(path).count()

    # The reports are independent jobs over one stored table; submitting a few at once keeps
    # the cluster busy while small jobs finish their last tasks.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        manifest = list(pool.map(write, reports.items()))
    return spark.createDataFrame(manifest, "report string, path string, rows long")


def notebook_report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole analysis into a fresh folder under the session's checkpoint folder."""
    return run_report_suite(spark, folder, scratch_folder(spark, "report-suite"))


#: The scale that each report is about; the other reports have a ``scale`` column or are row-level tables.
REPORT_SCALES = {
    "anxiety_by_orientation": "anxiety",
    "severe_anxiety_by_orientation": "anxiety",
    "anxiety_by_gender": "anxiety",
    "anxiety_by_education": "anxiety",
    "anxiety_by_marital_status": "anxiety",
    "severe_anxiety_by_age": "anxiety",
    "depression_by_gender": "depression",
    "depression_by_religion": "depression",
    "severe_depression_by_religion": "depression",
    "depression_by_marital_status": "depression",
    "stress_by_education": "stress",
    "stress_by_religion": "stress",
    "severe_stress_by_religion": "stress",
}


def stacked_reports(spark: SparkSession, out: str) -> DataFrame:
    """The fifteen aggregated reports written under ``out`` as one table; columns that a report lacks are NULL."""
    stacked = None
    for name in ("severity_distribution", "severe_share_by_scale", *REPORT_SCALES):
        report = spark.read.parquet(f"{out}/{name}")
        group = next((c for c in (*DIMENSIONS, "age") if c in report.columns), None)
        columns = {
            "scale string": F.lit(REPORT_SCALES[name]) if name in REPORT_SCALES else F.col("scale"),
            "value string": F.col(group) if group else F.lit(None),
            **{c: F.col(c.split()[0]) if c.split()[0] in report.columns else F.lit(None)
               for c in ("level string", "level_rank int", "n bigint", "total bigint", "pct double")},
        }
        rows = report.select(F.lit(name).alias("report"), *[
            value.cast(c.split()[1]).alias(c.split()[0]) for c, value in columns.items()])
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


def run_file_suite(spark: SparkSession, path: str, instrument: Instrument, out: str) -> DataFrame:
    """All report tables from tab-separated survey files at ``path``; returns the manifest."""
    return write_reports(parse_survey_lines(read_survey_lines(spark, path), instrument), instrument, out)


def raw_file_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The whole analysis on survey files without a respondent key: each line counts as one respondent."""
    instrument, out = load_instrument(spark, folder), scratch_folder(spark, "file-reports")
    lines = tables.read_table(spark, folder, tables.SURVEY_FILE_LINES)
    write_reports(parse_survey_lines(lines, instrument), instrument, out)
    return stacked_reports(spark, out)


#: Batch severity reports beside those of the suite; each reads its respondents from a folder of tables.
FURTHER_REPORTS = (
    R.published_severity_distribution, R.level_counts_by_dimension, R.level_shares_by_dimension,
    R.group_prevalence_by_dimension, R.prevalence_profile, R.prevalence_gaps, R.extreme_groups,
    R.severity_by_country, R.monthly_prevalence_trend, R.prevalence_by_gender_and_education,
    R.severe_share_by_age_all_scales, R.comorbidity_patterns, R.band_preset_disagreements,
    R.prevalence_by_channel, age_adjusted_prevalence,
)


INSTRUMENT_TABLES = (tables.INSTRUMENT_ITEMS, tables.SEVERITY_BANDS, tables.CODEBOOK_ENTRIES)


def copy_tables(spark: SparkSession, folder: str, out: str, names: tuple[str, ...] = INSTRUMENT_TABLES) -> None:
    """Write small tables of ``folder`` to ``out``, so that reports can run on what is stored there."""
    for name in names:
        tables.read_table(spark, folder, name).write.mode("overwrite").parquet(f"{out}/{name}")


def write_corrected_reports(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write every severity report on curated responses under ``out``: withdrawals left out, corrections applied.

    The curated responses are written beside copies of the instrument and collector tables, so that any query can
    run on that folder; the further reports are written there too.
    """
    instrument = load_instrument(spark, folder)
    curated = f"{out}/tables"
    copy_tables(spark, folder, curated, (*INSTRUMENT_TABLES, tables.COLLECTORS))
    changes = tables.response_changes(spark, folder)
    corrections.apply_corrections(tables.responses(spark, folder), changes, instrument).write.parquet(f"{curated}/responses")
    write_reports(tables.responses(spark, curated), instrument, out)
    write_tables({report.__name__: report(spark, curated) for report in FURTHER_REPORTS}, out)
    return stacked_reports(spark, out)


def corrected_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen aggregated reports on the curated responses, as one table."""
    return write_corrected_reports(spark, folder, scratch_folder(spark, "corrected-reports"))


def write_all_sources(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the curated submissions of the form and of the export files as ``out/responses``.

    The instrument tables are written beside them, so every report on severity runs on ``out``, with offline
    respondents included.  ``out`` must not hold these tables yet.
    """
    instrument = load_instrument(spark, folder)
    columns = ["collector_id", "submitted_at", "country", *instrument.item_columns,
               "education", "gender", "age", "religion", "orientation", "married", "major"]
    exports = ingest_export_lines(tables.export_lines(spark, folder)).parsed
    merged = merge_sources(tables.responses(spark, folder), exports, columns)
    curated = corrections.correct_rows(merged, tables.response_changes(spark, folder), instrument).drop("corrections_applied")
    copy_tables(spark, folder, out)
    curated.write.parquet(f"{out}/responses")
    return spark.read.schema(curated.schema).parquet(f"{out}/responses")


def all_source_responses(spark: SparkSession, folder: str) -> DataFrame:
    """All submissions, from the form and the offline export files, written as one curated table."""
    return write_all_sources(spark, folder, scratch_folder(spark, "all-sources"))
