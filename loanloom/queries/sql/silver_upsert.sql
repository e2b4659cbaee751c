-- uses: changed_clients, external_credit_totals, payment_totals
SELECT changed_clients.* EXCLUDE (origin),
    rank() OVER (PARTITION BY region_population_relative ORDER BY amt_credit DESC)::INTEGER
        AS rank_credit_region,
    nb_credits_externes, total_days_credit, avg_payment, nb_paiements, origin
FROM changed_clients
LEFT JOIN external_credit_totals USING (sk_id_curr)
LEFT JOIN payment_totals USING (sk_id_curr)
