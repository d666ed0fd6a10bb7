"""Generic DataFrame operators: keyed lookups, dense numbering, ranking and exact statistics."""
