WITH counted_visits AS ${offered_visits}
SELECT * FROM ${layer_results}
