"""Ticket arrival patterns for shift planning and incident detection."""
