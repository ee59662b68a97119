WITH $judged
SELECT file_name, count(*) AS line_count, count(reason) AS bad_lines FROM judged GROUP BY ALL
