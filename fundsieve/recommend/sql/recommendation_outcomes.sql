-- uses: traceable_events, stream_conversions
WITH credits AS (
    SELECT arg_max(shown_id, (micros, shown_id)) AS event_id, invested_id, c.amount AS invested
    FROM stream_conversions c JOIN traceable_events ON event_id = shown_id
    GROUP BY invested_id, c.amount
)
SELECT strftime(make_timestamp(micros), '%Y%m') AS event_month,
    coalesce(profile, 'unknown') AS profile, coalesce(slot, 0) AS slot,
    count(DISTINCT event_id) AS n_shown,
    count(DISTINCT event_id) FILTER (invested_id IS NOT NULL) AS n_converted,
    n_converted / n_shown AS conversion_rate,
    coalesce(sum(invested) FILTER (NOT isnan(invested)), 0) AS amount
FROM traceable_events LEFT JOIN credits USING (event_id)
WHERE event_kind = 'shown' GROUP BY 1, 2, 3
