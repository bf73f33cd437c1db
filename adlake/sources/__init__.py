"""Sources and sinks: captured tables, raw JSON landing, ORC lake, warehouse tables, metric store."""
