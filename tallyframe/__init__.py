"""Sales, workforce, support and retail analytics as Spark jobs."""

__version__ = "0.1.0"
