-- The storage format makes no difference.
-- uses: rank_profiles
SELECT * FROM rank_profiles
