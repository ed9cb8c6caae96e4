"""Data sources and sinks: tables, raw log files, the app store and versioned job outputs."""
