"""Distributed algorithms shared across jobs: running totals, skewed joins, partial AUC and image batching."""
