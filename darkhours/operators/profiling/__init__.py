"""Data profiling for raw releases. Covers all published rows, even undated and duplicate ones."""
