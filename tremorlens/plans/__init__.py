"""Model runs: full builds, high-water incremental runs and affected-event refreshes."""
