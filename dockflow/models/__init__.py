"""Demand models. Fitted models are stored in a table and scored by joining against it."""
