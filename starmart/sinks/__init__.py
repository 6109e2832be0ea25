"""Table sinks and the lease that enforces a single writer."""
