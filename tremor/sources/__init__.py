"""Sources and sinks: tables in a folder, the keyed event log, the raw feed and the journal."""
