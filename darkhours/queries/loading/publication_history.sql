WITH published AS (
    SELECT publication, numcnpjdistribuidora AS utility_id, codinterrupcao AS outage_code,
           codconjunidadeconsumidora AS unit_id, coalesce(codalimentador, '') AS feeder,
           datiniciointerrupcao AS started_at, 1 AS seq,
           {ended_at: datfiminterrupcao, period: (anocompetencia * 100 + mescompetencia)::INTEGER,
            affected: qtdconsumidoresafetados,
            municipality: IF(codmunicipioibge BETWEEN 1000000 AND 9999999, codmunicipioibge, NULL),
            outage_type: dscfatogeradortipo,
            cause: concat_ws(' - ', dscfatogeradororigem, dscfatogeradortipo, dscfatogeradorcausa,
                             dscfatogeradordetalhe),
            exclusion_reason: dscmotivoexpurgo, event_code: codevento,
            occurrence_code: codocorrencia} AS content
    FROM (SELECT 1 AS publication, *, o AS source_row FROM outages_2026_first o
          UNION ALL SELECT 2, *, o FROM outages_2026_prior o
          UNION ALL SELECT 3, *, o FROM outages_2026 o)
    WHERE datiniciointerrupcao IS NOT NULL AND datfiminterrupcao IS NOT NULL
      AND anocompetencia BETWEEN 1 AND 9999 AND mescompetencia BETWEEN 1 AND 12
    QUALIFY row_number() OVER (
        PARTITION BY publication, numcnpjdistribuidora, codinterrupcao, datiniciointerrupcao
        ORDER BY second(datfiminterrupcao) <> 0 DESC, datfiminterrupcao DESC, source_row) = 1),
versions AS (
    SELECT * EXCLUDE (publication), min(publication) AS valid_from,
           nullif(max(publication) + 1, 4) AS valid_to
    FROM (SELECT *, publication - row_number() OVER (
                     PARTITION BY utility_id, outage_code, unit_id, feeder, started_at, content
                     ORDER BY publication) AS run
          FROM published)
    GROUP BY ALL)
SELECT utility_id, outage_code, unit_id, feeder, started_at, seq, valid_from, valid_to,
       CASE WHEN row_number() OVER same_fact = 1 THEN 'inserted'
            WHEN lag(valid_to) OVER same_fact = valid_from THEN 'corrected'
            ELSE 'restored' END AS opened_by,
       CASE WHEN valid_to IS NULL THEN NULL
            WHEN lead(valid_from) OVER same_fact = valid_to THEN 'corrected'
            ELSE 'withdrawn' END AS closed_by,
       content.*
FROM versions
WINDOW same_fact AS (
    PARTITION BY utility_id, outage_code, unit_id, feeder, started_at ORDER BY valid_from)
