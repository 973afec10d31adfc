"""Find cars that travel together in logs of ``(car, crossing, time)`` sightings, using Spark."""

__version__ = "0.1.0"
