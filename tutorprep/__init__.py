"""Build training tables from a tutoring system's transaction log with Apache Spark."""
