"""Structured Streaming versions of the cleaning jobs: exactly-once tables kept up to date as events arrive."""
