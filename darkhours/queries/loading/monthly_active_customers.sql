-- uses: customers_by_history
SELECT * EXCLUDE (history) FROM customers_by_history WHERE history = 'yearly'
