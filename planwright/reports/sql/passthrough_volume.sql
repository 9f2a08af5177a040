-- The promoted rows that keep their entered volume.
SELECT * EXCLUDE (fate) FROM ({operators/promoted}) WHERE fate = 'passed'
