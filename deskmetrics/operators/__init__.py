"""DataFrame operators shared by the jobs. All are designed to handle skewed keys."""
