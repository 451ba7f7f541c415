-- after merge_split
SELECT * FROM target
UNION ALL
SELECT * FROM batch b WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.id = b.id)
