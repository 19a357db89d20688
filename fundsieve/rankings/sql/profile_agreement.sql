-- uses: ranked_profiles
WITH placed AS (
    SELECT *, avg(place) OVER (PARTITION BY period, profile, profile_rank) AS mean_place
    FROM ranked_profiles
)
SELECT period, a.profile AS profile_a, b.profile AS profile_b, count(*) AS n_funds,
    nullif(corr(a.mean_place, b.mean_place), 'NaN') AS rank_correlation,
    count(*) FILTER (a.place <= 20 AND b.place <= 20) AS top_overlap
FROM placed a JOIN placed b USING (cnpj_fundo_classe, period)
WHERE a.profile < b.profile GROUP BY ALL
