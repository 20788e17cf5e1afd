"""The feature store: keyed tables with merges, lookups, serving copies and file maintenance."""
