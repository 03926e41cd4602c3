-- Complete rows of the three rule questions as sorted '<COL>_<raw value>' arrays.
SELECT resp_id,
       list_sort(['QE_I57_' || qe_i57, 'QE_I30_' || qe_i30, 'QE_I56_' || qe_i56]) AS items
FROM perception_answers
WHERE qe_i57 IS NOT NULL AND qe_i30 IS NOT NULL AND qe_i56 IS NOT NULL
