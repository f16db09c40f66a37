-- uses: absent_units, utility_dimension
SELECT a.*,
       CASE absence_reason WHEN 'utility_absent' THEN last_submission
                           WHEN 'unit_retired' THEN last_seen END AS since,
       printf('%04d-%02d', since // 100, since % 100) AS label,
       CASE absence_reason
           WHEN 'utility_absent' THEN 'The utility has sent nothing since ' || label
                                      || '. Data is missing; there may have been outages.'
           WHEN 'unit_retired' THEN 'The unit has no records since ' || label
                                    || '. Its code has probably been retired.'
           ELSE 'The unit had no outages in this period.' END AS note
FROM absent_units a
JOIN utility_dimension USING (utility_id)
