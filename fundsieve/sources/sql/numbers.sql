-- Every text in the numeric columns that is a number, with its value.
SELECT text, text::DOUBLE AS number
FROM (
    SELECT unnest([vl_patrim_liq, qt_pos_final, vl_merc_pos_final]) AS text FROM fund_holdings
    UNION
    SELECT unnest([vl_quota, vl_patrim_liq, captc_dia, resg_dia, nr_cotst]) FROM fund_quotes
)
WHERE regexp_full_match(text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(try_cast(text AS DOUBLE))
