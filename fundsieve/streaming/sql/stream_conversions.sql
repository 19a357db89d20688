-- uses: traceable_events
SELECT s.event_id AS shown_id, i.event_id AS invested_id, investor_id, cnpj_fundo_classe,
    (i.micros - s.micros) // 1000000 AS delay_seconds, i.amount
FROM traceable_events s JOIN traceable_events i USING (investor_id, cnpj_fundo_classe)
WHERE s.event_kind = 'shown' AND i.event_kind = 'invested'
    AND i.micros - s.micros BETWEEN 0 AND 168 * 3600000000
