"""Cost, latency and conversation analytics for LLM agent event logs, built on Apache Spark."""

from turnledger.plans.telemetry import Telemetry
from turnledger.session import build_session
from turnledger.sources.data_folder import DataFolder
from turnledger.sources.event_log import read_event_log

__all__ = ["DataFolder", "Telemetry", "build_session", "read_event_log"]
