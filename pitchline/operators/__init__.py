"""DataFrame-to-DataFrame building blocks: current rows, timelines, sequencing, as-of joins,
aggregates, evaluation metrics and simulation."""
