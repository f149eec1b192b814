-- However the requests arrive, each gets the answer of the batch job.
-- uses: recommend_from_stored_models
SELECT * FROM recommend_from_stored_models
