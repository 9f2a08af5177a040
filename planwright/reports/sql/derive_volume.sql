-- The promoted rows whose volume comes from the price list.
SELECT * EXCLUDE (fate) FROM ({operators/promoted}) WHERE fate = 'priced'
