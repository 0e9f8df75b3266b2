"""DataFrame operators: enrichment, encoding, ordering, models, selection, geo."""
