"""Jobs of the dispatch service, each a DataFrame plan over the input tables."""
