WITH $all_exports, $lines, $daily, $allocation, $history, $scored, $view_totals
SELECT * FROM view_totals
