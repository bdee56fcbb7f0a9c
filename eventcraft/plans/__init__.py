"""Composed plans: the model graph, end-to-end jobs and named queries over input tables."""
