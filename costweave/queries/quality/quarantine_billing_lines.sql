WITH $judged
SELECT file_name, line_no, reason, raw_line FROM judged WHERE reason IS NOT NULL
