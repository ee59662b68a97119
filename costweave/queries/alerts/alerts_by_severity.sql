WITH $export, $lines, $daily, $history, $scored, $flagged
SELECT usage_date, severity, color, count(*) AS alert_count FROM flagged GROUP BY ALL
