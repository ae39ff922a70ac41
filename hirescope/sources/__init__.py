"""Data sources and sinks: the listing API, input tables, the raw zone and persisted tables."""
