-- uses: ruled_applications
SELECT * EXCLUDE (rule_no) FROM ruled_applications WHERE rule_no IS NULL
