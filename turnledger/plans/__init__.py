"""The analytic views over the event log, as DataFrames and as catalog views."""
