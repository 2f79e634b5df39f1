"""Sources and sinks: raw landing feeds, headered CSV seeds and JDBC tables."""
