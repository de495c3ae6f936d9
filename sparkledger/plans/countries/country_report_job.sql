SELECT code, concat_ws(chr(10),
    'Country Code: ' || code,
    'Country Name: ' || coalesce(country_name, 'null'),
    'Population: ' || coalesce(population::VARCHAR, 'null'),
    'Capital: ' || coalesce(capital, 'null'),
    'Currency: ' || coalesce(currency, 'null'),
    repeat('-', 31)) AS report_block
FROM countries
