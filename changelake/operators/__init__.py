"""Table operators: merging, capture, source-table rules, history and monitoring."""
