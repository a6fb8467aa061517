"""The wide table and the standard reports behind the operations dashboard."""
