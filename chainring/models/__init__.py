"""Models built on the clean tables. Each trains on historical data only and scores later data."""
