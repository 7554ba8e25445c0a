"""Sources and sinks: file tables, city files, weather service, landing, topic, database."""
