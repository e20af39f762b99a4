"""DataFrame operators of the planning pipeline, grouped by the table they start from."""
