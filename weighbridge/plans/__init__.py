"""Report functions that take (spark, sources) and return a result without publishing it."""
