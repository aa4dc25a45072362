"""DataFrame operators: line parsing and checks, report aggregation, ordering and ranking."""
