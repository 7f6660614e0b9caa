"""DataFrame -> DataFrame steps of the lexicon workload."""
