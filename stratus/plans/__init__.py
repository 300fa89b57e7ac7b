"""Load plans: daily and backfill loads, rebuilds and repairs of the lakehouse."""
