-- However the quotes arrive, the table ends up as the batch job would compute it.
-- uses: slice_volumes
SELECT * FROM slice_volumes
