-- uses: risk_mart_all_pages
SELECT * EXCLUDE (page_no) FROM risk_mart_all_pages WHERE page_no = 2
