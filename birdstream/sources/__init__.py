"""Sources and sinks: topic archives, landed feed files and topics."""
