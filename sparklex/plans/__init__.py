"""Jobs of the lexicon workload; each takes (spark, data_dir)."""
