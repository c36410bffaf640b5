-- Weekly price index per brand over adverts seen in two successive weeks.
WITH t AS (
    SELECT id, source_url, scraped_at, date_trunc('week', scraped_at)::DATE AS week_start, nullif(trim(raw_data->>'brand'), '') AS brand,
           TRY_CAST(trim(CASE WHEN coalesce(trim(raw_data->>'price_usd'), '') = '' THEN json_extract_string(raw_data, '$.extra_data.json_ld.offers.price')
                              ELSE raw_data->>'price_usd' END) AS DECIMAL(10,2)) AS price
    FROM bronze_listings
), latest AS (
    SELECT * FROM t WHERE brand IS NOT NULL AND price BETWEEN 500 AND 500000
    QUALIFY row_number() OVER (PARTITION BY source_url, week_start ORDER BY scraped_at DESC, id DESC) = 1
), moves AS (
    SELECT a.brand, a.week_start, count(*) AS matched, avg(ln(a.price::DOUBLE) - ln(b.price::DOUBLE)) AS move
    FROM latest a JOIN latest b ON a.source_url = b.source_url AND a.brand = b.brand AND a.week_start = b.week_start + 7
    GROUP BY ALL
), weeks AS (
    SELECT brand, unnest(generate_series(min(week_start)::TIMESTAMP, max(week_start)::TIMESTAMP, INTERVAL 7 DAY))::DATE AS week_start
    FROM latest GROUP BY brand
)
SELECT brand, week_start, coalesce(matched, 0)::BIGINT AS matched,
       100 * exp(sum(coalesce(move, 0)) OVER (PARTITION BY brand ORDER BY week_start)) AS price_index
FROM weeks LEFT JOIN moves USING (brand, week_start)
