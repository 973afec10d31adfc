"""Queries that run the file-based jobs and stores end to end in scratch directories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotravel.defaults import PAIR_THRESHOLD
from cotravel.functions import formats
from cotravel.functions.parsing import LineLayout
from cotravel.jobs import prepare, reports
from cotravel.jobs.full_run import log_to_convoys
from cotravel.jobs.pair_totals import PairTotals
from cotravel.jobs.sighting_store import PrunedLog, SightingStore
from cotravel.keys import PAIR_KEY, SIGHTING_KEY
from cotravel.operators.sightings import distinct, with_day
from cotravel.plans.inputs import load_full_log, load_feed, restore_text_files
from cotravel.scratch import scratch_path
from cotravel.sources.day_folders import read_day_partitions_in_order
from cotravel.sources.feed import iter_daily_batches
from cotravel.sources.lines import read_lines
from cotravel.sources.logs import parse_log
from cotravel.sources.reports import parse_pair_report
from cotravel.sources.tables import read_table


def pair_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the pair report from a padded daily file and read it back."""
    source, report_path, quarantine = _prepare_job_paths(spark, data_dir, "day_lines")
    reports.report_pairs(
        spark,
        source,
        report_path,
        PAIR_THRESHOLD,
        layout=LineLayout.PADDED,
        quarantine_path=quarantine,
    )
    report_df = parse_pair_report(read_lines(spark, report_path))
    return report_df.select(*PAIR_KEY, "repeat_num", F.col("line").alias("report_line"))


def car_lookup_job(spark: SparkSession, data_dir: str, car_id: int = 1) -> DataFrame:
    """Return all sightings of one car from the raw log."""
    source, _, quarantine = _prepare_job_paths(spark, data_dir, "log_lines")
    return prepare.look_up_car(spark, source, car_id, quarantine_path=quarantine)


def daily_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw log into sorted daily partitions and return their rows in file order."""
    source, output_path, quarantine = _prepare_job_paths(spark, data_dir, "log_lines")
    prepare.split_days(spark, source, output_path, quarantine_path=quarantine)
    return read_day_partitions_in_order(spark, output_path)


def prune_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the raw log and read the output back as the pair job would."""
    source, output_path, quarantine = _prepare_job_paths(spark, data_dir, "log_lines")
    prepare.prune_log(spark, source, output_path, quarantine_path=quarantine)
    pruned_df = parse_log(read_lines(spark, output_path), LineLayout.PADDED)
    return with_day(pruned_df).select("day_no", *SIGHTING_KEY)


def convoy_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored pair report into convoys, excluding pairs with the lowest count."""
    source, report_path, quarantine = _prepare_job_paths(spark, data_dir, "pair_lines")
    convoys = reports.report_convoys(
        spark, source, report_path, quarantine_path=quarantine
    )
    return convoys.withColumn("report_line", formats.format_convoy_line())


def log_to_convoys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw log to convoy report and read the report back."""
    source, work_dir, quarantine = _prepare_job_paths(spark, data_dir, "log_lines")
    return log_to_convoys(
        spark, source, work_dir, PAIR_THRESHOLD, quarantine_path=quarantine
    )


def frequent_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report car groups that appear in at least 1% of the raw log's closed baskets."""
    source, report_path, quarantine = _prepare_job_paths(spark, data_dir, "log_lines")
    groups = reports.report_groups(
        spark, source, report_path, quarantine_path=quarantine
    )
    return groups.withColumn("report_line", formats.format_group_line())


def frequent_cars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cars that appear in at least five of the raw log's closed baskets."""
    source, report_path, quarantine = _prepare_job_paths(spark, data_dir, "log_lines")
    supports = reports.report_cars(
        spark, source, report_path, quarantine_path=quarantine
    )
    return supports.withColumn("report_line", formats.format_support_line())


def typed_load_job(
    spark: SparkSession, data_dir: str, name: str = "typed_log"
) -> DataFrame:
    """Load the raw log into a typed table, then query the table by name for all rows."""
    lines = read_table(spark, data_dir, "log_lines")
    prepare.load_typed(lines, scratch_path(spark, "typed"), name)
    return spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": name})


def log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each raw file by validation status."""
    lines = read_table(spark, data_dir, "log_lines")
    return prepare.validate_log(lines, scratch_path(spark, "quarantine"))


def day_extract(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2023, 8, 31),
    utc_offset_s: int = 0,
) -> DataFrame:
    """Write one day of the typed log as text and read it back."""
    path = scratch_path(spark, "day")
    prepare.extract_day(load_full_log(spark, data_dir), day, path, utc_offset_s)
    return parse_log(read_lines(spark, path)).select(*SIGHTING_KEY, "line")


def feed_merge_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily feed batches into the deduplicated log store and reconcile daily row counts."""
    store = SightingStore(spark, scratch_path(spark, "store"))
    store.load(distinct(load_full_log(spark, data_dir)))
    for batch_no, batch_df in iter_daily_batches(load_feed(spark, data_dir)):
        store.merge(batch_no, batch_df)
    return store.balance()


def pair_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pair totals from daily feed batches and return pairs that qualify as companions."""
    totals = PairTotals(spark, scratch_path(spark, "totals"))
    for batch_no, batch_df in iter_daily_batches(load_feed(spark, data_dir)):
        totals.apply(batch_no, batch_df)
    return totals.companions()


def pruned_log_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the pruned log from the feed and return the days and cars that changed."""
    store = SightingStore(spark, scratch_path(spark, "store"))
    store.load(load_full_log(spark, data_dir))
    pruned_log = PrunedLog(spark, scratch_path(spark, "pruned"), store)
    pruned_log.rebuild()
    return pruned_log.refresh(1, load_feed(spark, data_dir))


def _prepare_job_paths(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[str, str, str]:
    """Stage a job's input files and return their path, plus unused output and quarantine paths."""
    source = restore_text_files(spark, data_dir, table)
    return source, scratch_path(spark, "output"), scratch_path(spark, "quarantine")
