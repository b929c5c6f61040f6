"""Domain-agnostic DataFrame operators: merges, lookups, hierarchies and graphs."""
