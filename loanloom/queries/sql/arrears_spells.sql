-- uses: loan_months
WITH late AS (
    SELECT *, month - 1 IS DISTINCT FROM lag(month) OVER (PARTITION BY product, sk_id_prev ORDER BY month)
        AS is_start
    FROM loan_months WHERE dpd > 0
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY product, sk_id_prev ORDER BY month) AS spell_no
    FROM late
), spells AS (
    SELECT product, sk_id_prev, min(month)::INTEGER AS first_month, max(month)::INTEGER AS last_month,
        count(*) AS n_months, max(dpd) AS peak_dpd
    FROM numbered GROUP BY product, sk_id_prev, spell_no
)
SELECT *, EXISTS (
    SELECT 1 FROM loan_months
    WHERE product = spells.product AND sk_id_prev = spells.sk_id_prev AND month - 1 = last_month) AS is_cured
FROM spells
