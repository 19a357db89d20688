-- uses: ranked_profiles, rankings_monthly
WITH months AS (
    SELECT period, row_number() OVER (ORDER BY period) AS month_no
    FROM rankings_monthly GROUP BY period
),
ranks AS (
    SELECT *, profile_rank <= 10 AS is_top,
        month_no - row_number() OVER (
            PARTITION BY cnpj_fundo_classe, profile, is_top ORDER BY period
        ) AS run
    FROM ranked_profiles JOIN months USING (period)
)
SELECT cnpj_fundo_classe, period, profile, profile_rank, previous_rank,
    previous_rank - profile_rank AS places_gained,
    min(profile_rank) OVER (PARTITION BY cnpj_fundo_classe, profile ORDER BY period) AS best_rank,
    count(*) FILTER (is_top) OVER (PARTITION BY cnpj_fundo_classe, profile, is_top, run
        ORDER BY period) AS top_streak
FROM ranks
LEFT JOIN (
    SELECT cnpj_fundo_classe, profile, month_no + 1 AS month_no, profile_rank AS previous_rank
    FROM ranks
) USING (cnpj_fundo_classe, profile, month_no)
