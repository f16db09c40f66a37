"""Build the queue, bulletin, ranking and drill-down reports from detections and indicators."""
