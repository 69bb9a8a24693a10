"""Batch jobs: collection, daily scoring, backfill and training."""
