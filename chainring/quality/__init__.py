"""Data quality audits of source data, rejected rows and their impact on the reports."""
