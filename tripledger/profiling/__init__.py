"""Data profiling of raw trips before quarantine, used to justify the Silver quality rules."""
