-- The refused lines of both kinds of file.
SELECT 'trams' AS source, file_name, line_no, line_text, reason
FROM {judged_tram_lines} WHERE reason IS NOT NULL
UNION ALL
SELECT 'malfunctions', file_name, line_no, line_text, reason
FROM {judged_malfunction_lines} WHERE reason IS NOT NULL
