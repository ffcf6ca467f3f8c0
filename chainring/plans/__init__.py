"""Medallion layers of the warehouse: raw data (bronze), clean tables (silver), reports (gold)."""
