SELECT sk_id_curr, avg(amt_payment) AS avg_payment, count(sk_id_prev) AS nb_paiements
FROM installments_payments
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
