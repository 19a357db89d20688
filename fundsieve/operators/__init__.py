"""Entity-agnostic DataFrame operators for features, scoring, ranking, ordering and graphs."""
