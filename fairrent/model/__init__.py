"""The rent model: scoring, fitting, tuning and evaluation."""
