"""DataFrame operators: deduplication, aggregation, lookups, running aggregates, routing,
validation, outcomes, sequence checks, approximate counts and user-function adapters."""
