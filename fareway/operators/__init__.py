"""DataFrame operators: joins, aggregates, ordered scans, cleaning, profiles, duplicates and sketches."""
