WITH $export, $lines, $daily, $history, $scored, $flagged
SELECT * FROM flagged
