-- Looking advice up gives the same answers as working it out.
-- uses: recommend_from_stored_models
SELECT * FROM recommend_from_stored_models
