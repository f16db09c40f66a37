-- The fields that validation looks at, for every publication including the faulty one.
-- uses: raw_rows
SELECT release_name, utility_id, unit_id, outage_code, affected, municipality,
       period IS NOT NULL AS valid_period, dated AS has_times, false AS bad_time
FROM raw_rows
UNION ALL
SELECT 'outages_2026_faulty', numcnpjdistribuidora, codconjunidadeconsumidora, codinterrupcao,
       qtdconsumidoresafetados, codmunicipioibge,
       coalesce(anocompetencia BETWEEN 1 AND 9999 AND mescompetencia BETWEEN 1 AND 12, false),
       datiniciointerrupcao IS NOT NULL AND datfiminterrupcao IS NOT NULL,
       len([moment FOR moment IN [datiniciointerrupcao, datfiminterrupcao]
            IF moment IS DISTINCT FROM
               strftime(try_strptime(moment, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')]) > 0
FROM outages_2026_faulty
