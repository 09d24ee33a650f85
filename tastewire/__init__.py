"""Rating analytics, alerting and recommendation on Apache Spark."""

__version__ = "0.1.0"
