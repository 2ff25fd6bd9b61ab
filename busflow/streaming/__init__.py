"""Long-running jobs: the router, the windowed word count and subscription drains."""
