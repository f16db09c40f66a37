"""File I/O for releases, stored tables, the run ledger and exports."""
