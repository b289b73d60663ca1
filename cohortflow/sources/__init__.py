"""Sources and sinks: record readers, lookup readers, CSV and versioned writers, stores."""
