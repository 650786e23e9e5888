-- The offered and the held visits in one table.
SELECT 'source' AS side, * FROM ${offered_visits}
UNION ALL SELECT 'target', * FROM ${held_visits}
