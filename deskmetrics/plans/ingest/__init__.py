"""Ingestion of raw files, messages and lists into typed tables."""
