"""Jobs that write to a store: archive and batch ingestion, sweeps, side tables and recovery."""
