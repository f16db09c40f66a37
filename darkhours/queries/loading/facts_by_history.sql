-- uses: loaded_rows
SELECT * FROM loaded_rows
QUALIFY load_order = max(load_order) OVER (
    PARTITION BY history, utility_id, outage_code, unit_id, feeder, started_at, seq)
