-- uses: ranked_criteria, rankings_monthly
SELECT * FROM ranked_criteria WHERE period = (SELECT max(period) FROM rankings_monthly)
