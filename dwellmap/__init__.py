"""Reader segmentation and per-segment article scoring from dwell time, on Apache Spark."""

__version__ = "0.1.0"
