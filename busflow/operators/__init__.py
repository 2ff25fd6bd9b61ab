"""DataFrame operators: delivery dedupe, routing, windows, scale-safe scans, user functions."""
