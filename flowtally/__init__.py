"""End-to-end message delivery monitoring on Spark: reconcile the messages entering and leaving a flow."""

from flowtally.model import Client, InvalidMonitor, Monitor

__all__ = ["Client", "InvalidMonitor", "Monitor"]
