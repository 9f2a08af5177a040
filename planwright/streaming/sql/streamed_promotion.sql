-- However the lines are batched, the stream ends with what one promotion of all slices gives.
SELECT * FROM ({plans/all_slices_promoted})
