-- uses: ruled_applications
SELECT * FROM ruled_applications WHERE rule_no IS NOT NULL
