WITH $export, $lines, $daily, $history, $scored, $anomalies
SELECT * FROM anomalies
