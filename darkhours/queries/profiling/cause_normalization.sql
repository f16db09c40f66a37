-- uses: yearly_rows
SELECT cause,
       array_to_string(
           regexp_split_to_array(upper(strip_accents(cause)), '[\s\v]*[;-][\s\v]*'), '|')
           AS normalized,
       count(*) AS row_count, count(*) OVER (PARTITION BY normalized) AS spellings
FROM yearly_rows
WHERE layout = 'legacy' AND cause IS NOT NULL
GROUP BY cause
