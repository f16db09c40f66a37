-- uses: outage_facts
SELECT layout, * EXCLUDE (layout, minutes, excluded) FROM outage_facts
