"""Sources and sinks: the landing zone, bronze snapshots, quarantine and partitioned tables."""
