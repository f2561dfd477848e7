"""Query plans that stay parallel under heavy key skew: joins, ordered scans and graph traversals."""
