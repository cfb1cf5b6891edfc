"""DataFrame operators of the retention workflow."""
