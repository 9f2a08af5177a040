-- The promotion of every line that has a pillar and a snapshot.
SELECT * EXCLUDE (fate) FROM ({operators/promoted}) WHERE pillar IS NOT NULL
