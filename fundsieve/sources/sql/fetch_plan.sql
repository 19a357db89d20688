SELECT source_id, dataset, period,
    base_url || replace(filename_template, '{period}', period) AS url
FROM (SELECT *, unnest(periods) AS period FROM fetch_sources)
WHERE period IS NOT NULL
