SELECT CASE WHEN GROUPING(province) = 1 THEN 'all' ELSE 'province' END AS scope,
       province,
       count(*) FILTER (WHERE schools_per_1000 IS NOT NULL AND libraries_per_1000 IS NOT NULL)::BIGINT AS departments,
       CASE WHEN NOT isnan(corr(schools_per_1000, libraries_per_1000))
            THEN corr(schools_per_1000, libraries_per_1000) END AS correlation
FROM ({rates})
GROUP BY ROLLUP (province)
