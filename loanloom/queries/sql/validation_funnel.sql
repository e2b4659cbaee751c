-- uses: ruled_applications
SELECT rule::INTEGER AS rule_no,
    (SELECT count(*) FROM ruled_applications WHERE coalesce(rule_no, 6) >= rule) AS rows_in,
    (SELECT count(*) FROM ruled_applications WHERE rule_no = rule) AS rows_dropped,
    (SELECT count(*) FROM ruled_applications WHERE coalesce(rule_no, 6) > rule) AS rows_out
FROM range(1, 6) AS rules(rule)
