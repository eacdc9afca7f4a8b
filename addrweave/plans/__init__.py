"""Named jobs over a folder of tables, each a function of (spark, data_dir)."""
