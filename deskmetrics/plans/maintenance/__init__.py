"""Idempotent jobs that keep stored tables up to date from change feeds and logs."""
