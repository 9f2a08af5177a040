-- The promoted rows of the split customer.
SELECT * EXCLUDE (fate) FROM ({operators/promoted}) WHERE fate = 'split'
