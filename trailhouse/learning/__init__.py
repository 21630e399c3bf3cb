"""ML models that infer missing data: sport categories, ride power, athlete segments and gear wear."""
