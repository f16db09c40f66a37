-- Every row of the two sound new-layout publications, under the common field names.
SELECT release_name, 'new' AS layout,
       numcnpjdistribuidora AS utility_id, sigagente AS utility_code, nomagente AS utility_name,
       codconjunidadeconsumidora AS unit_id, dscconjuntounidadeconsumidora AS unit_name,
       codinterrupcao AS outage_code, codalimentador AS feeder,
       datiniciointerrupcao AS started_at, datfiminterrupcao AS ended_at,
       CASE WHEN anocompetencia BETWEEN 1 AND 9999 AND mescompetencia BETWEEN 1 AND 12
            THEN (anocompetencia * 100 + mescompetencia)::INTEGER END AS period,
       qtdconsumidoresafetados AS affected, qtdconsumidoresativos AS active,
       dscfatogeradororigem AS cause_origin, dscfatogeradortipo AS outage_type,
       dscfatogeradorcausa AS cause_group, dscfatogeradordetalhe AS cause_detail,
       concat_ws(' - ', cause_origin, outage_type, cause_group, cause_detail) AS cause,
       codmunicipioibge AS municipality, dscmotivoexpurgo AS exclusion_reason,
       codevento AS event_code, codocorrencia AS occurrence_code,
       row_number() OVER (
           PARTITION BY release_name, numcnpjdistribuidora, codinterrupcao, datiniciointerrupcao
           ORDER BY second(datfiminterrupcao) <> 0 DESC, datfiminterrupcao DESC, source_row
       ) AS preference
FROM (SELECT 'outages_2026' AS release_name, *, o AS source_row FROM outages_2026 o
      UNION ALL SELECT 'outages_2026_prior', *, o FROM outages_2026_prior o)
