"""Vectorised helpers for processing Arrow batches inside Spark tasks."""
