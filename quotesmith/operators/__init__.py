"""DataFrame-to-DataFrame operators: cleaning, keyed selection, ranking, sequences and analytics."""
