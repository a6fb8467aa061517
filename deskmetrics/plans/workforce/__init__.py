"""Agent performance, workload and hand-off metrics."""
