"""Member analytics: support reach, contact frequency and repeat contacts."""
