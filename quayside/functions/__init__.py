"""Domain-independent utilities: cell parsing, measures, row numbering and graph algorithms."""
