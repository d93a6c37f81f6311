"""Composed jobs: layer builds, the daily run, backfills and dashboard refresh."""
