"""Jobs that chain the operators: ingest, aggregate, detect, report and export."""
