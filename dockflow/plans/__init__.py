"""Batch jobs that compose operators into pipelines from source folders to stored tables."""
