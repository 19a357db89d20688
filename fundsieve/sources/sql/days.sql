-- Every reported day that is a real date, with its value.
SELECT text, try_cast(text AS DATE) AS day
FROM (SELECT dt_comptc AS text FROM fund_holdings UNION SELECT dt_comptc FROM fund_quotes)
WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
