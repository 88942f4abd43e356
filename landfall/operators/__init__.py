"""DataFrame operators: property shaping, lineage, merges, maps, masking, sinks, graphs."""
