"""City telemetry analytics on Spark: buses, smart meters, air sensors and traffic signals."""

__version__ = "0.1.0"
