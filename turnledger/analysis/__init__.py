"""Cost, context size, latency, tool, error, agent and user reports over the full event log."""
