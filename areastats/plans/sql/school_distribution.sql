SELECT q.province_id, q.province,
       CASE q.province WHEN 'Ciudad Autónoma de Buenos Aires' THEN 'CABA'
                       WHEN 'Santiago del Estero' THEN 'Sgo. Estero'
                       WHEN 'Tierra del Fuego' THEN 'TDF' ELSE q.province END AS label,
       q.n::BIGINT AS n, q.mean, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
       (SELECT coalesce(list(o.v::BIGINT ORDER BY o.v), []::BIGINT[])
        FROM obs o
        WHERE o.province_id = q.province_id AND (o.v < w.whisker_low OR o.v > w.whisker_high)) AS outliers
FROM (
    SELECT province_id, province, count(*) AS n, avg(v)::DOUBLE AS mean,
           quantile_cont(v, 0.25)::DOUBLE AS q1, quantile_cont(v, 0.5)::DOUBLE AS median,
           quantile_cont(v, 0.75)::DOUBLE AS q3
    FROM obs GROUP BY province_id, province
) q
JOIN (
    SELECT q2.province_id,
           least(min(CASE WHEN o.v >= q2.q1 - 1.5 * (q2.q3 - q2.q1) THEN o.v END), q2.q1)::DOUBLE AS whisker_low,
           greatest(max(CASE WHEN o.v <= q2.q3 + 1.5 * (q2.q3 - q2.q1) THEN o.v END), q2.q3)::DOUBLE AS whisker_high
    FROM (SELECT province_id, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM obs GROUP BY province_id) q2
    JOIN obs o ON o.province_id = q2.province_id
    GROUP BY q2.province_id, q2.q1, q2.q3
) w ON w.province_id = q.province_id
