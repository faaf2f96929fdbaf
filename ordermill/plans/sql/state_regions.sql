SELECT unnest(string_split(states, ' ')) AS state, macro_region
FROM (VALUES
    ('Norte', 'AC AP AM PA RO RR TO'),
    ('Nordeste', 'AL BA CE MA PB PE PI RN SE'),
    ('Centro-Oeste', 'DF GO MT MS'),
    ('Sudeste', 'ES MG RJ SP'),
    ('Sul', 'PR RS SC')
) AS listed (macro_region, states)
