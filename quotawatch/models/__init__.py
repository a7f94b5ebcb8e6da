"""Statistical models of the snapshots. Spark does the fitting; only coefficients are collected."""
