SELECT sk_id_curr, count(sk_id_bureau) AS nb_credits_externes, sum(days_credit)::BIGINT AS total_days_credit
FROM bureau
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
