-- Even and odd levels as two branches.
SELECT 'even' AS branch, reading_id, vc FROM readings WHERE ((vc % 2) + 2) % 2 = 0
UNION ALL SELECT 'odd', reading_id, vc FROM readings WHERE ((vc % 2) + 2) % 2 = 1
