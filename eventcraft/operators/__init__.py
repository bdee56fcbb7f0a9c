"""DataFrame-to-DataFrame transforms for every layer of the pipeline."""
