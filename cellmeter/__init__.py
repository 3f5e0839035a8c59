"""Mobile network traffic metering, quota checks and antenna analytics on Apache Spark."""

__version__ = "0.1.0"
