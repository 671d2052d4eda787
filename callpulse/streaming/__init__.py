"""Incremental jobs: the revenue mart and hourly call counts as Structured Streaming queries, and the
batch refresh that folds newly ingested records into a stored mart."""
