"""Rating analytics and baseline recommenders on Apache Spark."""

__version__ = "0.1.0"
