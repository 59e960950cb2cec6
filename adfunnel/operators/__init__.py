"""DataFrame operators: facts, registries, enrichment, reports, shaping, warehouse."""
