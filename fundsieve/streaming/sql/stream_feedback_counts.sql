SELECT cnpj_fundo_classe, make_timestamp(epoch_us(event_time))::DATE AS event_day,
    count(*) FILTER (event_kind = 'shown' AND NOT is_late) AS n_shown,
    count(*) FILTER (event_kind = 'opened' AND NOT is_late) AS n_opened,
    count(*) FILTER (event_kind = 'invested' AND NOT is_late) AS n_invested,
    count(*) FILTER (event_kind = 'dismissed' AND NOT is_late) AS n_dismissed,
    count(*) FILTER (is_late) AS n_late
FROM (
    SELECT DISTINCT *, epoch_us(received_at) - epoch_us(event_time) > 48 * 3600000000 AS is_late
    FROM fund_feedback WHERE cnpj_fundo_classe IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY ALL
