SELECT DISTINCT event_id, investor_id, cnpj_fundo_classe, event_kind, profile, slot, amount,
    epoch_us(event_time) AS micros
FROM fund_feedback
WHERE investor_id IS NOT NULL AND cnpj_fundo_classe IS NOT NULL AND event_time IS NOT NULL
