SELECT *, n_snapshots / sum(n_snapshots) OVER (PARTITION BY city) AS share,
    count(*) OVER (PARTITION BY station) AS n_cities,
    NOT contains(lower(station), lower(trim(city, ' '))) AS mismatch
FROM (SELECT city, aqicn.station, count(*) AS n_snapshots FROM _snapshots GROUP BY ALL)
WHERE station IS NOT NULL
