-- after merge_split
SELECT * FROM batch
UNION ALL
SELECT * FROM target t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.id = t.id)
