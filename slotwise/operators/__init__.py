"""DataFrame-to-DataFrame operators: cleaning, catalog lookups, interval
joins, clashes, validation, first-come-first-served admission, timelines,
listings, messages and global positions."""
