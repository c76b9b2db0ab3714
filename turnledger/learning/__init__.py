"""Models trained on the event log: latency, failure risk, routing, token demand, topics and anomalies."""
