-- uses: valid_applications
WITH RECURSIVE signatures AS (
    SELECT sk_id_bureau, sk_id_curr FROM bureau UNION SELECT sk_id_bureau, sk_id_curr FROM bureau_parties
), partners AS (
    SELECT DISTINCT one.sk_id_curr AS client, other.sk_id_curr AS partner
    FROM signatures AS one JOIN signatures AS other USING (sk_id_bureau)
    WHERE one.sk_id_curr <> other.sk_id_curr
), reachable AS (
    FROM partners
    UNION
    SELECT reachable.client, partners.partner FROM reachable JOIN partners ON partners.client = reachable.partner
), members AS (
    SELECT client AS sk_id_curr, min(partner) AS group_id FROM reachable GROUP BY client
)
SELECT sk_id_curr, group_id, count(*) OVER same_group AS n_members,
    coalesce(sum(amt_credit) OVER same_group, 0) AS group_credit,
    coalesce(sum(target) OVER same_group, 0)::BIGINT AS group_defaults
FROM members LEFT JOIN valid_applications USING (sk_id_curr)
WINDOW same_group AS (PARTITION BY group_id)
