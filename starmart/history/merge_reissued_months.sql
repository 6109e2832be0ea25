SELECT * EXCLUDE (is_reissue)
FROM issue_facts
QUALIFY rank() OVER (PARTITION BY source_period ORDER BY issue_no DESC, is_reissue) = 1
