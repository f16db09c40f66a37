-- uses: aggregate_indicators
SELECT unit_id, period, dec_approx FROM aggregate_indicators WHERE period % 100 = 7
