"""Help desk table readers, output sinks and demo data generation."""
