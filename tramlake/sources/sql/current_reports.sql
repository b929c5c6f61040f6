-- Each report at its highest revision.
SELECT * FROM malfunction_reports
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY revision DESC) = 1
