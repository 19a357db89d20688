-- One row per entry of a user's profile that has a metric and a weight.
SELECT * FROM (SELECT profile, spec_no, unnest(weights, recursive := true) FROM profile_specs)
WHERE metric IS NOT NULL AND weight IS NOT NULL
