"""Change data capture (CDC): merge feeds into stored tables, track history and rescore."""
