"""A retail sales warehouse on Apache Spark: from raw extracts to clean tables and reports."""
