WITH $plan
SELECT * REPLACE (cost::DOUBLE AS cost) FROM plan
