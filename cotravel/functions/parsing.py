"""Parse numbers and tokens from text lines. Unparseable fields become null."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses of parsed lines.
GOOD = "good"
MALFORMED = "malformed"
SELF_PAIR = "self_pair"

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_PAIR_LINE_PATTERN = r"\A\[(-?[0-9]++,-?[0-9]++,-?[0-9]++)\]\r?\z"


class LineLayout(StrEnum):
    """The dialects in which cameras export ``car,road,time`` lines.

    ``PADDED`` puts one pad character after the time, and ``SPACED`` may put spaces anywhere, even
    inside a number. All of them allow further fields after the time.
    """

    PLAIN = "plain"
    PADDED = "padded"
    SPACED = "spaced"


def parse_integer(field: Column) -> Column:
    """Parse a 64-bit integer, allowing surrounding spaces. A plain cast would also accept tabs."""
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast("long"))


def parse_sighting_fields(line: Column, layout: LineLayout) -> dict[str, Column]:
    """Parse ``car_id``, ``road_id`` and ``ts`` independently from a log line."""
    if layout == LineLayout.SPACED:
        line = F.replace(line, F.lit(" "), F.lit(""))
    fields = F.split(line, ",", 4)
    car, road, ts = (F.get(fields, index) for index in range(3))
    if layout == LineLayout.PADDED:
        ts = F.left(ts, F.length(ts) - 1)
    return {
        "car_id": parse_integer(car),
        "road_id": parse_integer(road),
        "ts": parse_integer(ts),
    }


def parse_pair_fields(line: Column) -> dict[str, Column]:
    """Parse ``car_id1``, ``car_id2`` and ``repeat_num`` from a ``[car,car,count]`` line."""
    fields = F.split(F.regexp_extract(line, _PAIR_LINE_PATTERN, 1), ",")
    names = ("car_id1", "car_id2", "repeat_num")
    return {
        name: F.get(fields, index).try_cast("long") for index, name in enumerate(names)
    }


def parse_convoy_fields(line: Column) -> dict[str, Column]:
    """Parse ``repeat_num``, ``convoy_id`` and ``cars`` from a ``[car,car,car]count`` line."""
    cars = F.split(F.substring_index(F.ltrim(line, F.lit("[")), "]", 1), ",")
    cars = cars.try_cast("array<bigint>")
    count = F.substring_index(line, "]", -1).try_cast("long")
    return {"repeat_num": count, "convoy_id": F.array_min(cars), "cars": cars}


def tokens(line: Column) -> Column:
    """Split a line on commas, dropping trailing empty tokens. An empty line yields one token."""
    trimmed = F.rtrim(line, F.lit(","))
    return F.when((trimmed != "") | (line == ""), F.split(trimmed, ",")).otherwise(
        F.array()
    )
