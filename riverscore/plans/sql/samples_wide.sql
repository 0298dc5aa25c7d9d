-- One row per sample key with the nine scored parameters; SINitrogen = Ammonia + Nitrite.
SELECT site_name, region, site, time, project, sample_id,
       turbidity, ammonia + nitrite AS sinitrogen, phosphorus, ecoli, ph, oxygen, temperature, ammonia, nitrate
FROM (
    SELECT site_name, region, site, time, project, sample_id,
        max(CASE WHEN parameter = 'Turbidity' THEN value END) AS turbidity,
        max(CASE WHEN parameter = 'Nitrite' THEN value END) AS nitrite,
        max(CASE WHEN parameter = 'Phosphorus' THEN value END) AS phosphorus,
        max(CASE WHEN parameter = 'Ecoli' THEN value END) AS ecoli,
        max(CASE WHEN parameter = 'pH' THEN value END) AS ph,
        max(CASE WHEN parameter = 'Oxygen' THEN value END) AS oxygen,
        max(CASE WHEN parameter = 'Temperature' THEN value END) AS temperature,
        max(CASE WHEN parameter = 'Ammonia' THEN value END) AS ammonia,
        max(CASE WHEN parameter = 'Nitrate' THEN value END) AS nitrate
    FROM typed_readings
    GROUP BY site_name, region, site, time, project, sample_id
)
