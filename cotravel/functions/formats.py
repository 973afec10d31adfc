"""Line formatters for the log and the four reports. Output excludes line terminators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_sighting_line() -> Column:
    """``car,road,time``"""
    return F.concat_ws(",", "car_id", "road_id", "ts")


def format_pair_line() -> Column:
    """Format a pair as ``[car,car,count]``."""
    return F.format_string("[%s,%s,%s]", "car_id1", "car_id2", "repeat_num")


def format_convoy_line() -> Column:
    """Format a convoy as ``[car,car,car]count``."""
    return F.format_string("[%s]%s", _format_car_list(","), "repeat_num")


def format_group_line() -> Column:
    """Format a frequent group as ``[[car, car]],count``."""
    return F.format_string("[[%s]],%s", _format_car_list(", "), "freq")


def format_support_line() -> Column:
    """Format a car's support as ``(car,count)``."""
    return F.format_string("(%s,%s)", "car_id", "support")


def _format_car_list(separator: str) -> Column:
    return F.array_join(F.col("cars").cast("array<string>"), separator)
