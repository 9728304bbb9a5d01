"""DataFrame operators: joins, quality checks, metrics, history and sketches."""
