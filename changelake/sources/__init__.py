"""Sources and sinks: the landed change topic and the partitioned lake table."""
