"""Sources and sinks: the bronze area, the weather service and the lakehouse tables."""
