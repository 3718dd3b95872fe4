-- The cases with 16 finite features.
SELECT *
FROM case_vectors
WHERE len(features) = 16 AND len(list_filter(features, lambda x: isfinite(x))) = 16
