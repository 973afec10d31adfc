"""Path-based CLI wrappers for jobs that take DataFrames. Tables are Parquet files or folders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cotravel.defaults import GAP_S, MIN_BASKETS, PAIR_THRESHOLD, PREVIEW_CARS
from cotravel.folders import require_disjoint_paths
from cotravel.jobs import prepare
from cotravel.jobs.pair_totals import PairTotals
from cotravel.jobs.reports import report_cars
from cotravel.jobs.sighting_store import PrunedLog, SightingStore
from cotravel.learning import classifier
from cotravel.operators.groups import top_cars_by_support
from cotravel.operators.pairs import companion_pairs
from cotravel.operators.pruning import prune
from cotravel.operators.views import register_views
from cotravel.plans import named_queries
from cotravel.sources.feed import stream_feed
from cotravel.sources.lines import read_numbered_lines
from cotravel.streaming.ingest import LogIngest, stream_lines
from cotravel.streaming.monitors import BusiestRoads, DelayMonitor, DistinctSightings
from cotravel.streaming.pairs import LiveConvoys, PairAlerts
from cotravel.streaming.pruning import DailyPrune
from cotravel.streaming.sessions import FrequentCars, RoadSessions
from cotravel.streaming.watchlist import WatchlistAlerts

STREAM_JOBS = {
    "ingest": LogIngest,
    "delays": DelayMonitor,
    "distinct": DistinctSightings,
    "roads": BusiestRoads,
    "prune": DailyPrune,
    "sessions": RoadSessions,
    "cars": FrequentCars,
    "alerts": PairAlerts,
    "convoys": LiveConvoys,
    "watchlist": WatchlistAlerts,
}


def validate(spark: SparkSession, input_path: str, quarantine_path: str) -> DataFrame:
    """Count the lines of raw log files by validation status, and quarantine invalid lines."""
    require_disjoint_paths(spark, input_path, quarantine_path)
    counts = prepare.validate_log(
        read_numbered_lines(spark, input_path), quarantine_path
    )
    return counts.orderBy("file_name", "status")


def load(spark: SparkSession, input_path: str, table_path: str, name: str) -> DataFrame:
    """Load raw log files into a typed catalog table, including invalid lines."""
    require_disjoint_paths(spark, input_path, table_path)
    prepare.load_typed(
        read_numbered_lines(spark, input_path), table_path, name, in_catalog=True
    )
    return spark.table(name)


def extract(
    spark: SparkSession,
    log_table: str,
    output_path: str,
    day: date,
    utc_offset_s: int = 0,
) -> None:
    """Write one day (YYYY-MM-DD) of a typed log as text."""
    require_disjoint_paths(spark, log_table, output_path)
    prepare.extract_day(spark.read.parquet(log_table), day, output_path, utc_offset_s)


def cars(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_count: int = MIN_BASKETS,
    gap_s: int = GAP_S,
    keep_last_session: bool = False,
    quarantine_path: str | None = None,
) -> None:
    """Report frequent cars by basket support, and show the top 100 and the total count."""
    supports = report_cars(
        spark,
        input_path,
        output_path,
        min_count,
        gap_s=gap_s,
        keep_last_session=keep_last_session,
        quarantine_path=quarantine_path,
    )
    top_cars_by_support(supports).show(PREVIEW_CARS)


def sql(
    spark: SparkSession,
    log_table: str,
    statement: str,
    threshold: int = PAIR_THRESHOLD,
    pruned: bool = True,
) -> DataFrame:
    """Run a SQL statement against the sightings, encounters and pairs views of a typed log."""
    log = spark.read.parquet(log_table)
    register_views(prune(log) if pruned else log, threshold)
    return spark.sql(statement)


def store(
    spark: SparkSession, log_table: str, store_path: str, pruned_path: str | None = None
) -> None:
    """Initialize a day-partitioned store from a typed log, and optionally build its pruned log."""
    require_disjoint_paths(spark, log_table, store_path, pruned_path)
    sighting_store = SightingStore(spark, store_path)
    sighting_store.load(spark.read.parquet(log_table))
    if pruned_path:
        PrunedLog(spark, pruned_path, sighting_store).rebuild()


def merge(
    spark: SparkSession,
    deliveries_table: str,
    store_path: str,
    batch_no: int,
    pruned_path: str | None = None,
) -> DataFrame:
    """Merge a batch of deliveries into the store, and optionally refresh its pruned log."""
    sighting_store = SightingStore(spark, store_path)
    deliveries = spark.read.parquet(deliveries_table)
    if pruned_path:
        return PrunedLog(spark, pruned_path, sighting_store).refresh(
            batch_no, deliveries
        )
    sighting_store.merge(batch_no, deliveries)
    return sighting_store.merges.read([batch_no])


def totals(
    spark: SparkSession,
    deliveries_table: str,
    totals_path: str,
    batch_no: int,
    threshold: int = PAIR_THRESHOLD,
) -> DataFrame:
    """Add a batch of deliveries to the running pair totals."""
    pair_totals = PairTotals(spark, totals_path, threshold)
    pair_totals.apply(batch_no, spark.read.parquet(deliveries_table))
    return pair_totals.companions()


def watch(
    spark: SparkSession, log_table: str, folder: str, threshold: int = PAIR_THRESHOLD
) -> DataFrame:
    """Prune a typed log and save its companion pairs for the ``watchlist`` streaming job."""
    require_disjoint_paths(spark, log_table, folder)
    job = WatchlistAlerts(spark, folder)
    job.watch(companion_pairs(prune(spark.read.parquet(log_table)), threshold))
    return job.watched.read()


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    folder: str,
    every_s: int | None = None,
    finish: bool = False,
) -> DataFrame:
    """Run a streaming job on an input directory, either once or at a fixed trigger interval.

    The ``ingest`` job reads text files. The delays, distinct, roads, prune, sessions, cars,
    alerts, convoys and watchlist jobs read Parquet feed files; ``watchlist`` requires a folder
    initialized by the ``watch`` command. ``--finish`` signals that no more files will arrive.
    """
    stream_job = _get_option(STREAM_JOBS, job)(spark, folder)
    source = (stream_lines if isinstance(stream_job, LogIngest) else stream_feed)(
        spark, inbox
    )
    if every_s is None:
        stream_job.catch_up(source)
    else:
        stream_job.start(source, processingTime=f"{every_s} seconds")
        spark.streams.awaitAnyTermination()
    if finish:
        stream_job.finish()
    return stream_job.result()


def train(
    spark: SparkSession, log_table: str, reviews_table: str, model_path: str
) -> None:
    """Train a companion classifier on reviewed pairs and save the model."""
    require_disjoint_paths(spark, log_table, reviews_table, model_path)
    reviews = spark.read.parquet(reviews_table)
    log = spark.read.parquet(log_table)
    classifier.train(classifier.with_features(reviews, log), model_path)


def score(
    spark: SparkSession,
    log_table: str,
    pairs_table: str,
    model_path: str,
    output_path: str,
) -> None:
    """Score (car_id1, car_id2) pairs with a saved model and write the result to a new table."""
    pairs = spark.read.parquet(pairs_table)
    log = spark.read.parquet(log_table)
    scored = classifier.score_pairs(classifier.with_features(pairs, log), model_path)
    scored.write.parquet(output_path)


def query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a named query on a data directory, optionally writing the result to a new table."""
    result = _get_option(named_queries(), name)(spark, data_dir)
    if output_path is None:
        return result
    result.write.parquet(output_path)
    return spark.read.parquet(output_path)


def _get_option[T](options: dict[str, T], name: str) -> T:
    if name not in options:
        raise ValueError(f"{name!r} is not one of: {', '.join(options)}")
    return options[name]
