"""Schemas and a reader for the tables in a data directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SIGHTING_SCHEMA = "car_id BIGINT, road_id BIGINT, ts BIGINT"
FEED_SCHEMA = f"delivery_id BIGINT, received_ts BIGINT, {SIGHTING_SCHEMA}"

SCHEMAS = {
    "sightings": SIGHTING_SCHEMA,
    "sighting_feed": FEED_SCHEMA,
    "log_lines": "line_id BIGINT, file_name STRING, line STRING",
    "day_lines": "line_id BIGINT, line STRING",
    "pair_lines": "line_id BIGINT, line STRING",
    "pair_reviews": "review_id BIGINT, car_id1 BIGINT, car_id2 BIGINT, verdict INT, "
    "held_out BOOLEAN",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
