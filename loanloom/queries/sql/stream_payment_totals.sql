-- uses: payment_totals
SELECT * FROM payment_totals
