-- uses: typed_chain
SELECT *, coalesce(c_volume, 0) + coalesce(p_volume, 0) AS overall_volume
FROM typed_chain
WHERE dte >= 30
