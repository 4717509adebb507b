"""The batch report job and the file round trips around it.

:func:`write_reports` answers the five standard questions and writes the five
report files into one new run folder.  The folder counts as a complete set only
once its ``_SUCCESS`` file exists, which is written last, so a failed run (an
unknown taxonomy code, a malformed date in the headcount cohort) leaves the
earlier runs untouched and nothing that readers accept.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provider_analytics.operators import classifications as cls
from provider_analytics.operators import cohorts, lifecycle, practices
from provider_analytics.operators.registry import latest_records
from provider_analytics.plans import tables
from provider_analytics.plans.classification_queries import top_classification_per_state
from provider_analytics.plans.cohort_queries import most_psychologists
from provider_analytics.plans.headcount_queries import cohort_events, daily_headcount_series, daily_physician_headcount
from provider_analytics.plans.practice_queries import practice_size_distribution, practices_with_3_physicians
from provider_analytics.schema import ADDRESS_COLUMNS, REPORT_STATES, SIZE_BUCKETS, TAXONOMY_SLOTS, WINDOW_END, WINDOW_START
from provider_analytics.session import output_path, scratch_path
from provider_analytics.sinks import files
from provider_analytics.sinks import reports as rep
from provider_analytics.sinks.files import write_single_text
from provider_analytics.sources.csv import read_csv_strings, write_csv
from provider_analytics.sources.registry import load_taxonomy


def report_frames(
    providers: DataFrame,
    taxonomy: DataFrame,
    start: dt.date = WINDOW_START,
    end: dt.date = WINDOW_END,
    states=REPORT_STATES,
    sizes: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The five answers as lazy frames, keyed by report file name.

    ``sizes`` (the practice aggregation) feeds two reports; pass a stored copy
    to compute it once.
    """
    psych_counts = cohorts.count_by_state(cohorts.psychologists(providers, columns=["state"]))
    if sizes is None:
        sizes = practices.practice_sizes(cohorts.physicians(providers, columns=ADDRESS_COLUMNS))
    slots = cohorts.physicians(providers, columns=["npi", "state", *TAXONOMY_SLOTS])
    counts = cls.classification_counts(slots, load_taxonomy(taxonomy))
    series = lifecycle.headcount_series(lifecycle.window_summary(cohort_events(providers, states), start, end), start)
    return {
        "sizes": sizes,
        rep.MOST_PSYCHOLOGISTS: cohorts.global_top(psych_counts),
        rep.PRACTICES_WITH_3: practices.count_of_size(sizes, 3),
        rep.TOP_CLASSIFICATIONS: cls.top_classification_per_state(counts),
        rep.SIZE_DISTRIBUTION: practices.practice_size_distribution(sizes, states),
        rep.DAILY_SERIES: series,
    }


def report_figures(providers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The answers but for the daily series, one figure a row: report, state, item, figure.

    ``item`` is the classification or the size bucket that a figure counts.
    """
    frames = report_frames(providers, taxonomy)
    none = F.lit(None).cast("string")
    figures = lambda report, answer, state, item, n: answer.select(F.lit(report).alias("report"), state.alias("state"), item.alias("item"), n.alias("figure"))
    buckets = F.array(*[F.struct(F.lit(b).alias("item"), F.col(b).alias("n")) for b, *_ in SIZE_BUCKETS])
    sizes = frames[rep.SIZE_DISTRIBUTION].select("state", F.inline(buckets))
    state, item, n = F.col("state"), F.col("item"), F.col("n")
    return reduce(DataFrame.union, [
        figures("most_psychologists", frames[rep.MOST_PSYCHOLOGISTS], state, none, n),
        figures("practices_with_3_physicians", frames[rep.PRACTICES_WITH_3], none, none, n),
        figures("top_classification_per_state", frames[rep.TOP_CLASSIFICATIONS], state, F.col("classification"), n),
        figures("practice_size_distribution", sizes, state, item, n),
    ])


def compared_figures(earlier: DataFrame, later: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """:func:`report_figures` of two extracts side by side as ``before`` and ``after``, null where an extract lacks the figure."""
    sides = [report_figures(df, taxonomy).withColumn("side", F.lit(name)) for name, df in (("before", earlier), ("after", later))]
    side = lambda name: F.max(F.when(F.col("side") == name, F.col("figure"))).alias(name)
    return sides[0].union(sides[1]).groupBy("report", "state", "item").agg(side("before"), side("after"))


def write_reports(
    spark: SparkSession,
    providers: DataFrame,
    taxonomy: DataFrame,
    out_dir: str,
    start: dt.date = WINDOW_START,
    end: dt.date = WINDOW_END,
    states=REPORT_STATES,
) -> DataFrame:
    """Writes the five reports as a new run folder under ``out_dir``.

    Returns (report, data_rows), counting the data lines of each written file,
    header excluded, read back from the files.  The reports go
    to ``{out_dir}/run-<time>-<id>``, which is marked complete when all five are
    written; the newest complete folder (:func:`latest_reports`) supersedes the
    earlier ones.  No folder is renamed, which object stores do file by file.
    A failure removes only this run's folder.
    """
    n_days = lifecycle.window_days(start, end)
    run_dir = f"{out_dir}/{files.run_label()}"
    # The practice aggregation feeds two reports.  It is written once to the
    # shared checkpoint folder, so losing an executor later costs a re-read of
    # this table, not a new scan of the registry.
    sizes_path = scratch_path(spark, "practice-sizes")
    try:
        files.mkdirs(spark, run_dir)
        report_frames(providers, taxonomy, start, end, states)["sizes"].write.parquet(sizes_path)
        frames = report_frames(providers, taxonomy, start, end, states, sizes=spark.read.parquet(sizes_path))
        rep.write_literals(
            rep.literal_lines(frames[rep.MOST_PSYCHOLOGISTS], frames[rep.PRACTICES_WITH_3]), run_dir
        )
        rep.write_classifications(frames[rep.TOP_CLASSIFICATIONS], f"{run_dir}/{rep.TOP_CLASSIFICATIONS}")
        rep.write_size_distribution(frames[rep.SIZE_DISTRIBUTION], f"{run_dir}/{rep.SIZE_DISTRIBUTION}")
        rep.write_daily_series(frames[rep.DAILY_SERIES], f"{run_dir}/{rep.DAILY_SERIES}", start, n_days)
        files.touch(spark, f"{run_dir}/_SUCCESS")
    except Exception:
        files.remove_own(spark, run_dir)
        raise
    finally:
        files.remove_own(spark, sizes_path)
    return report_line_counts(spark, run_dir)


def latest_reports(spark: SparkSession, out_dir: str) -> str:
    """The newest complete run folder of :func:`write_reports` under ``out_dir``."""
    return files.latest_snapshot(spark, out_dir)


def report_line_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(report, data_rows) of the five files in ``out_dir``; a value with line breaks is still one row."""
    parts = [
        rep.read_literal(spark, out_dir, name)
        if name in (rep.MOST_PSYCHOLOGISTS, rep.PRACTICES_WITH_3)
        else read_csv_strings(spark, f"{out_dir}/{name}", multi_line=True)
        for name in rep.REPORT_FILES
    ]
    counts = [p.agg(F.count(F.lit(1)).alias("data_rows")).select(F.lit(n).alias("report"), "data_rows") for n, p in zip(rep.REPORT_FILES, parts)]
    return reduce(DataFrame.unionByName, counts)


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the batch report over a tables folder into a new output folder.

    The deactivation report is resolved by column name as an input check; no
    report uses its rows.
    """
    tables.deactivations(spark, tables_dir).select("npi", "deactivation_date")
    out_dir = output_path(spark, "reports")
    return write_reports(spark, tables.providers(spark, tables_dir), tables.taxonomy(spark, tables_dir), out_dir)


def _answered(answer: DataFrame, write: Callable[[DataFrame, str], None], report: str, out_dir: str | None) -> DataFrame:
    """Stores an answer once, writes its report from the stored rows and returns them."""
    spark = answer.sparkSession
    path = scratch_path(spark, "answer")
    answer.write.parquet(path)
    stored = spark.read.schema(answer.schema).parquet(path)
    write(stored, f"{out_dir or scratch_path(spark, 'report-files')}/{report}")
    return stored


def most_psychologists_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The state with the most psychologist rows, also written as the one-line report ``most_psychologists``."""
    write = lambda rows, path: write_single_text(rep.most_psychologists_line(rows).select("line"), path)
    return _answered(most_psychologists(spark, tables_dir), write, rep.MOST_PSYCHOLOGISTS, out_dir)


def practices_with_3_physicians_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The number of practices with exactly 3 physician rows, also written as a one-line report."""
    write = lambda rows, path: write_single_text(rows.select(F.col("n").cast("string")), path)
    return _answered(practices_with_3_physicians(spark, tables_dir), write, rep.PRACTICES_WITH_3, out_dir)


def top_classification_per_state_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each state's top classification, also written as CSV without the null state."""
    return _answered(top_classification_per_state(spark, tables_dir), rep.write_classifications, rep.TOP_CLASSIFICATIONS, out_dir)


def practice_size_distribution_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Practices by size for the report states, also written as ``dist.csv``."""
    return _answered(practice_size_distribution(spark, tables_dir), rep.write_size_distribution, rep.SIZE_DISTRIBUTION, out_dir)


def daily_physician_headcount_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily headcount per report state, also written wide as ``practices_over_time.csv``."""
    def write(rows: DataFrame, path: str) -> None:
        days = F.transform(F.array_sort(F.collect_list(F.struct("day", "headcount"))), lambda d: d["headcount"])
        series = rows.groupBy("state").agg(days.alias("daily_headcount"))
        rep.write_daily_series(series, path, WINDOW_START, lifecycle.window_days(WINDOW_START, WINDOW_END))

    return _answered(daily_physician_headcount(spark, tables_dir), write, rep.DAILY_SERIES, out_dir)


def write_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the two one-line reports; returns the lines read back."""
    frames = report_frames(tables.providers(spark, tables_dir), tables.taxonomy(spark, tables_dir))
    out_dir = scratch_path(spark, "report-files")
    rep.write_literals(rep.literal_lines(frames[rep.MOST_PSYCHOLOGISTS], frames[rep.PRACTICES_WITH_3]), out_dir)
    return rep.read_literal(spark, out_dir, rep.MOST_PSYCHOLOGISTS).unionByName(
        rep.read_literal(spark, out_dir, rep.PRACTICES_WITH_3)
    )


def write_classifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the top-classification report; returns its rows read back."""
    path = f"{scratch_path(spark, 'report-files')}/{rep.TOP_CLASSIFICATIONS}"
    rep.write_classifications(top_classification_per_state(spark, tables_dir), path)
    return rep.read_counts_csv(spark, path, ["count"])


def write_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes dist.csv; returns its rows read back."""
    path = f"{scratch_path(spark, 'report-files')}/{rep.SIZE_DISTRIBUTION}"
    rep.write_size_distribution(practice_size_distribution(spark, tables_dir), path)
    return rep.read_counts_csv(spark, path, ["sole", "small", "medium", "large"])


def write_daily_series(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Writes practices_over_time.csv; returns (state, daily_headcount) read back."""
    path = f"{scratch_path(spark, 'report-files')}/{rep.DAILY_SERIES}"
    rep.write_daily_series(daily_headcount_series(spark, tables_dir, start, end), path, start, lifecycle.window_days(start, end))
    return rep.read_daily_series(spark, path)


def read_report_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the two wide reports, then reads them back as long labelled series."""
    out_dir = scratch_path(spark, "chart-data")
    dist_path = f"{out_dir}/{rep.SIZE_DISTRIBUTION}"
    series_path = f"{out_dir}/{rep.DAILY_SERIES}"
    rep.write_size_distribution(practice_size_distribution(spark, tables_dir), dist_path)
    rep.write_daily_series(
        daily_headcount_series(spark, tables_dir), series_path, WINDOW_START, lifecycle.window_days(WINDOW_START, WINDOW_END)
    )
    return rep.read_report_series(spark, dist_path, rep.SIZE_DISTRIBUTION).unionByName(
        rep.read_report_series(spark, series_path, rep.DAILY_SERIES)
    )


CSV_SCAN_COLUMNS = [
    "npi",
    "entity_type_code",
    "organization_name",
    "last_name",
    "first_name",
    "credential",
    "mailing_address_line1",
    "mailing_city",
    "address_line1",
    "address_line2",
    "city",
    "state",
    "postal_code",
    "country_code",
    "practice_phone",
    "taxonomy_code_1",
    "primary_taxonomy_switch_1",
    "enumeration_date",
    "last_update_date",
    "deactivation_date",
    "reactivation_date",
]


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip: the whole registry written as headered CSV and read back as text."""
    path = scratch_path(spark, "registry-csv")
    write_csv(tables.providers(spark, tables_dir), path)
    return read_csv_strings(spark, path, columns=CSV_SCAN_COLUMNS, multi_line=True)


LATEST_RECORD_COLUMNS = [
    "npi",
    "entity_type_code",
    "organization_name",
    "last_name",
    "first_name",
    "address_line1",
    "address_line2",
    "city",
    "state",
    "postal_code",
    "country_code",
    "taxonomy_code_1",
    "taxonomy_code_2",
    "taxonomy_code_3",
    "enumeration_date",
    "last_update_date",
    "deactivation_reason_code",
    "deactivation_date",
    "reactivation_date",
]


def registry_latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the current-record table (all columns) as a new snapshot, which
    supersedes the previous one, and returns its report columns read back."""
    path = files.write_snapshot(
        latest_records(tables.providers(spark, tables_dir)), output_path(spark, "registry_latest_records")
    )
    return spark.read.parquet(path).select(*LATEST_RECORD_COLUMNS)
