-- Every row of every legacy publication, under the common field names.
SELECT release_name, 'legacy' AS layout,
       numcpfcnpj AS utility_id, sigagente AS utility_code, nomagenteregulado AS utility_name,
       ideconjuntounidadeconsumidora AS unit_id, dscconjuntounidadeconsumidora AS unit_name,
       numordeminterrupcao AS outage_code, dscalimentadorsubestacao AS feeder,
       datiniciointerrupcao AS started_at, datfiminterrupcao AS ended_at,
       strftime(datiniciointerrupcao, '%Y%m')::INTEGER AS period,
       numunidadeconsumidora AS affected, numconsumidorconjunto AS active,
       dsctipointerrupcao AS outage_type, dscfatogeradorinterrupcao AS cause,
       idemotivointerrupcao AS motive
FROM (SELECT 'outages_2024' AS release_name, * FROM outages_2024
      UNION ALL BY NAME SELECT 'outages_2025' AS release_name, * FROM outages_2025
      UNION ALL BY NAME SELECT 'outages_2025_prior' AS release_name, * FROM outages_2025_prior)
