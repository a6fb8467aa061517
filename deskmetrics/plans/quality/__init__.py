"""Data quality checks on the source tables, and audits of how issues affect the reports."""
