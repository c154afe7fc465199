"""Distributed learners. Fitting scans all rows and collects only model-sized aggregates."""
