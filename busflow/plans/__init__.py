"""Ready-made queries over the message tables, each a function of (spark, data_dir)."""
