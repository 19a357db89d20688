-- uses: rank_profiles
SELECT * EXCLUDE (score_conservative, rank_conservative, score_balanced, rank_balanced,
    score_institutional, rank_institutional)
FROM rank_profiles
