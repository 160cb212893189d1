"""Mobile network usage metering with Spark: streaming jobs, hourly batch jobs, reports and models."""

__version__ = "0.1.0"
