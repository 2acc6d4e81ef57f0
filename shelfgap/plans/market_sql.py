"""DuckDB reference SQL for the market queries over sightings."""

from shelfgap.plans.shared_sql import AMOUNT, KEY, SIGHTINGS, coalesce_to_empty

VALIDATE_ENRICHED_ADS = rf"""
WITH {SIGHTINGS},
checked AS (
    SELECT sighting_id, unnest([
        if(regexp_full_match(ad_id, ' *'), 'blank_id', NULL),
        if(regexp_full_match(coalesce(title, ''), ' *'), 'blank_title', NULL),
        if(url <> '' AND NOT (url ^@ '/' OR url ^@ 'http://' OR url ^@ 'https://'),
           'bad_url', NULL),
        if(day <> '' AND NOT (regexp_full_match(day, '\d{{4}}-\d\d-\d\d')
                              AND coalesce(try_cast(day AS DATE) >= DATE '0001-01-01', false)),
           'bad_day', NULL),
        if([{KEY}] = ['', '', ''], 'unclassified', NULL),
        if(group0 = '' AND group1 || group2 <> '' OR group1 = '' AND group2 <> '',
           'skipped_level', NULL),
        if(title <> '' AND raw_item <> '' AND title <> raw_item, 'echo_mismatch', NULL)
    ]) AS rule_name
    FROM sightings
)
SELECT * FROM checked WHERE rule_name IS NOT NULL
"""

LISTING_PRICE_HISTORY = f"""
WITH {SIGHTINGS},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY site, ad_id ORDER BY seen_at, sighting_id) AS place,
        row_number() OVER (PARTITION BY site, ad_id, price ORDER BY seen_at, sighting_id) AS nth
    FROM (SELECT * REPLACE ({coalesce_to_empty("price")}) FROM sightings)
)
SELECT site, ad_id, (row_number() OVER in_order)::INT AS version_no, price,
    min(seen_at) AS valid_from, lead(min(seen_at)) OVER in_order AS valid_to,
    count(*) AS n_sightings
FROM runs GROUP BY site, ad_id, price, place - nth
WINDOW in_order AS (PARTITION BY site, ad_id ORDER BY min(place))
"""

BRAND_CATEGORY_STATS = f"""
WITH {SIGHTINGS},
labelled AS (
    SELECT site, ad_id, group0, {coalesce_to_empty("marka")},
        if(model <> '', [coalesce(marka, ''), model], NULL) AS machine
    FROM sightings
)
SELECT CASE WHEN marka IS NULL THEN if(group0 IS NULL, 'all', 'category')
            ELSE if(group0 IS NULL, 'brand', 'both') END AS grain,
    marka, group0, count(*) AS n_sightings, count(DISTINCT (site, ad_id)) AS n_ads,
    count(DISTINCT machine) AS n_models
FROM labelled GROUP BY CUBE (marka, group0)
"""

PRICE_STATS_BY_KEY = f"""
WITH {SIGHTINGS},
ads AS (
    SELECT {KEY}, {AMOUNT} AS amount FROM sightings
    QUALIFY row_number() OVER (PARTITION BY site, ad_id ORDER BY seen_at DESC, sighting_id DESC) = 1
)
SELECT {KEY}, count(*) AS n_ads, count(amount) AS n_priced, min(amount) AS min_amount,
    median(amount) AS median_amount, max(amount) AS max_amount
FROM ads GROUP BY ALL
"""

REPOST_CLUSTERS = """
WITH RECURSIVE offers AS (
    SELECT DISTINCT [site, ad_id] AS ad,
        nullif(title, '') AS title, nullif(region, '') AS region, nullif(price, '') AS price
    FROM enriched_ads WHERE NOT regexp_full_match(ad_id, ' *')
),
links AS (
    SELECT DISTINCT one.ad, other.ad AS repost
    FROM offers AS one JOIN offers AS other USING (title, region, price)
),
reachable AS (
    SELECT ad, ad AS repost FROM offers
    UNION
    SELECT reachable.ad, links.repost FROM reachable JOIN links ON reachable.repost = links.ad
)
SELECT ad[1] AS site, ad[2] AS ad_id, min(repost)[1] AS root_site, min(repost)[2] AS root_ad_id,
    count(*) AS cluster_size
FROM reachable GROUP BY ad
"""
