"""DuckDB reference SQL for the coverage queries."""

from shelfgap.plans.shared_sql import COVERAGE, KEY, coalesce_to_empty

_CALENDAR = f"""{COVERAGE},
calendar AS (
    SELECT unnest(generate_series(min(seen_at)::DATE, max(seen_at)::DATE, INTERVAL 1 DAY))::DATE
        AS seen_date
    FROM sightings
),
key_days AS (
    SELECT DISTINCT {KEY}, seen_at::DATE AS seen_on FROM sightings SEMI JOIN wanted USING ({KEY})
)"""


def _catalog_percentage_sql(count_sql: str) -> str:
    return f"coalesce({count_sql} / nullif((SELECT count(*) FROM wanted), 0) * 100, 0)"


COVERAGE_GAPS = f"""
WITH {COVERAGE}
SELECT DISTINCT {KEY}, nullif(marka, '') AS marka, nullif(model, '') AS model,
    'отсутствует' AS reason, frequency
FROM catalog JOIN missing USING ({KEY})
"""

COVERAGE_REPORT = f"""
WITH {COVERAGE}
SELECT (SELECT count(*) FROM wanted) AS total_combinations,
    count(*) AS covered_combinations,
    (SELECT count(*) FROM missing) AS missing_combinations,
    printf('%.2f', {_catalog_percentage_sql("count(*)")})::DOUBLE AS coverage_percentage
FROM wanted SEMI JOIN sightings USING ({KEY})
"""

MISSING_KEYS = f"WITH {COVERAGE} SELECT * FROM missing"

COVERED_KEYS = f"WITH {COVERAGE} SELECT * FROM wanted SEMI JOIN sightings USING ({KEY})"

GAPS_BY_BRAND_MODEL = f"""
WITH {COVERAGE}
SELECT *, 'отсутствует' AS reason, count(*) AS frequency
FROM (SELECT {KEY}, {coalesce_to_empty("marka", "model")} FROM catalog)
ANTI JOIN (SELECT {KEY}, {coalesce_to_empty("marka", "model")} FROM sightings) USING ({KEY}, marka, model)
GROUP BY ALL
"""

GAPS_TOP_N = f"""
SELECT (row_number() OVER (
    ORDER BY frequency DESC, {KEY}, marka NULLS FIRST, model NULLS FIRST
))::INT AS priority, *
FROM ({COVERAGE_GAPS}) QUALIFY priority <= 100
"""

CATALOG_KEY_STATUS = f"""
WITH {COVERAGE}
SELECT {KEY}, frequency, count(DISTINCT (site, ad_id)) FILTER (site IS NOT NULL) AS n_ads,
    CASE WHEN n_ads = 0 THEN 'missing' WHEN n_ads < 3 THEN 'thin' ELSE 'covered' END AS status,
    max(seen_at) AS last_seen_at
FROM wanted LEFT JOIN sightings USING ({KEY}) GROUP BY {KEY}, frequency
"""

COVERAGE_ROLLUP = f"""
WITH {COVERAGE},
flagged AS (
    SELECT wanted.*, missing.frequency IS NULL AS covered
    FROM wanted LEFT JOIN missing USING ({KEY})
)
SELECT (2 - grouping(group0) - grouping(group1))::INT AS depth, group0, group1,
    count(*) AS total_keys,
    count(*) FILTER (covered) AS covered_keys,
    count(*) FILTER (NOT covered) AS missing_keys,
    coalesce(covered_keys / nullif(total_keys, 0) * 100, 0) AS coverage_percentage,
    coalesce(sum(frequency), 0)::BIGINT AS total_entries,
    coalesce(sum(frequency) FILTER (covered), 0)::BIGINT AS covered_entries
FROM flagged GROUP BY ROLLUP (group0, group1)
"""


def _key_choice_report_sql(key_choice: str, key_columns: str) -> str:
    keys_sql = coalesce_to_empty(*key_columns.split(", "))
    return f"""
    SELECT '{key_choice}' AS key_choice, count(*) AS total_combinations,
        count(listed) AS covered_combinations, count(*) - count(listed) AS missing_combinations,
        coalesce(count(listed) / nullif(count(*), 0) * 100, 0) AS coverage_percentage
    FROM (SELECT DISTINCT {keys_sql} FROM target_catalog)
    LEFT JOIN (SELECT DISTINCT {keys_sql}, true AS listed FROM enriched_ads) USING ({key_columns})
    """


COVERAGE_BY_KEY_CHOICE = "UNION ALL".join(
    [
        _key_choice_report_sql("levels_1", "group0"),
        _key_choice_report_sql("levels_2", "group0, group1"),
        _key_choice_report_sql("levels_3", KEY),
        _key_choice_report_sql("levels_4", f"{KEY}, group3"),
        _key_choice_report_sql("levels_5", f"{KEY}, group3, group4"),
        _key_choice_report_sql("brand", f"{KEY}, marka"),
        _key_choice_report_sql("brand_model", f"{KEY}, marka, model"),
    ]
)

COVERAGE_BY_BRAND = f"""
WITH {COVERAGE},
brand_keys AS (SELECT {KEY}, {coalesce_to_empty("marka")}, count(*) AS n FROM catalog GROUP BY ALL),
listed AS (SELECT {KEY}, list(DISTINCT coalesce(marka, '')) AS brands FROM sightings GROUP BY ALL)
SELECT marka, sum(n)::BIGINT AS n_entries, count(*) AS total_keys,
    count(brands) AS covered_any_brand,
    count(*) FILTER (list_contains(brands, marka)) AS covered_same_brand,
    covered_same_brand / total_keys * 100 AS coverage_percentage
FROM brand_keys LEFT JOIN listed USING ({KEY}) GROUP BY marka
"""

COVERAGE_BY_REGION = f"""
WITH {COVERAGE},
regional AS (
    SELECT {coalesce_to_empty("region")}, site, ad_id, if(frequency > 0, [{KEY}], NULL) AS wanted_key,
        count(DISTINCT coalesce(region, '')) OVER (PARTITION BY {KEY}) AS n_regions
    FROM sightings LEFT JOIN wanted USING ({KEY})
)
SELECT region, count(DISTINCT (site, ad_id)) AS n_ads, count(DISTINCT wanted_key) AS covered_keys,
    (SELECT count(*) FROM wanted) - covered_keys AS missing_keys,
    count(DISTINCT wanted_key) FILTER (n_regions = 1) AS sole_keys,
    {_catalog_percentage_sql("covered_keys")} AS coverage_percentage
FROM regional GROUP BY region
"""

CHANNEL_GAPS = f"""
WITH {COVERAGE},
supply AS (
    SELECT {KEY}, count(DISTINCT site) AS n_sites, count(DISTINCT (site, ad_id)) AS n_ads
    FROM sightings GROUP BY ALL
),
possible AS (SELECT * FROM (SELECT DISTINCT site FROM sightings), wanted)
SELECT site, {KEY}, frequency,
    coalesce(n_sites, 0) AS n_other_sites, coalesce(n_ads, 0) AS n_ads_elsewhere,
    row_number() OVER (PARTITION BY site ORDER BY frequency DESC, {KEY}) AS priority
FROM possible ANTI JOIN sightings USING (site, {KEY}) LEFT JOIN supply USING ({KEY})
"""

TOP_GAPS_PER_CATEGORY = f"""
WITH {COVERAGE}
SELECT {KEY},
    (row_number() OVER (PARTITION BY group0 ORDER BY frequency DESC, {KEY}))::INT AS priority,
    frequency, count(DISTINCT nullif(marka, '')) AS n_brands
FROM missing JOIN catalog USING ({KEY}) GROUP BY {KEY}, frequency QUALIFY priority <= 5
"""

UNCATALOGUED_KEYS = f"""
WITH {COVERAGE}
SELECT {KEY}, count(*) AS n_sightings, count(DISTINCT (site, ad_id)) AS n_ads,
    max(seen_at) AS last_seen_at,
    CASE WHEN [group0, group1] IN (SELECT [group0, group1] FROM wanted) THEN 2
         WHEN group0 IN (SELECT group0 FROM wanted) THEN 1
         ELSE 0 END AS shared_levels
FROM sightings ANTI JOIN wanted USING ({KEY}) GROUP BY {KEY}
"""

_NORMALISED_KEY = rf"""list_transform([{KEY}], lambda level: trim(regexp_replace(
    replace(lower(nfc_normalize(level)), 'ё', 'е'), '[\pZ\t-\r\x85]+', ' ', 'g')))"""

NEAR_MISS_GAPS = f"""
WITH {COVERAGE},
listed AS (
    SELECT {_NORMALISED_KEY} AS folded, group0 AS listed_group0, group1 AS listed_group1,
        group2 AS listed_group2, count(DISTINCT (site, ad_id)) AS n_ads
    FROM sightings GROUP BY {KEY}
)
SELECT * EXCLUDE (folded)
FROM (SELECT {_NORMALISED_KEY} AS folded, {KEY} FROM missing) JOIN listed USING (folded)
"""

COVERAGE_OVER_TIME = f"""
WITH {_CALENDAR},
first_days AS (SELECT min(seen_on) AS first_on FROM key_days GROUP BY {KEY})
SELECT seen_date, count(*) FILTER (first_on = seen_date) AS newly_covered,
    count(first_on) AS covered_keys,
    (SELECT count(*) FROM wanted) - covered_keys AS missing_keys,
    {_catalog_percentage_sql("covered_keys")} AS coverage_percentage
FROM calendar LEFT JOIN first_days ON first_on <= seen_date GROUP BY seen_date
"""

ROLLING_COVERAGE = f"""
WITH {_CALENDAR},
recent AS (
    SELECT seen_date, max(seen_on) > seen_date - 7 AS live, min(seen_on) < seen_date AS was_live
    FROM calendar LEFT JOIN key_days ON seen_on BETWEEN seen_date - 7 AND seen_date
    GROUP BY seen_date, {KEY}
)
SELECT seen_date, count(*) FILTER (live) AS live_keys,
    count(*) FILTER (live AND NOT was_live) AS gained_keys,
    count(*) FILTER (was_live AND NOT live) AS lost_keys,
    {_catalog_percentage_sql("live_keys")} AS coverage_percentage
FROM recent GROUP BY seen_date
"""

GAP_SPELLS = f"""
WITH {_CALENDAR},
unlisted AS (
    SELECT *, seen_date - (row_number() OVER (PARTITION BY {KEY} ORDER BY seen_date))::INT AS spell
    FROM (SELECT {KEY}, seen_date FROM wanted, calendar EXCEPT SELECT * FROM key_days)
),
ends AS (SELECT min(seen_date) AS opens, max(seen_date) AS closes FROM calendar)
SELECT {KEY}, min(seen_date) AS first_date, max(seen_date) AS last_date, count(*)::INT AS n_days,
    CASE WHEN first_date = opens AND last_date = closes THEN 'never_listed'
         WHEN first_date = opens THEN 'before_first'
         WHEN last_date = closes THEN 'lapsed'
         ELSE 'interruption' END AS kind
FROM unlisted, ends GROUP BY {KEY}, spell, opens, closes HAVING count(*) >= 14
"""

GAP_CHANGES = f"""
WITH {COVERAGE},
weekly AS (
    SELECT {KEY}, frequency, site, ad_id,
        ((SELECT max(seen_at) FROM sightings)::DATE - seen_at::DATE) // 7 AS weeks_ago,
        max(seen_at) AS last_seen_at
    FROM sightings JOIN wanted USING ({KEY}) GROUP BY {KEY}, frequency, site, ad_id, weeks_ago
)
SELECT {KEY}, frequency, if(weeks_ago = 0, 'closed', 'opened') AS change_kind,
    count(*) OVER of_key AS n_ads, site, ad_id, last_seen_at
FROM weekly WHERE weeks_ago <= 1
WINDOW of_key AS (PARTITION BY {KEY})
QUALIFY min(weeks_ago) OVER of_key = max(weeks_ago) OVER of_key
"""


def _tokenise_sql(column: str) -> str:
    return rf"regexp_extract_all(replace(lower({column}), 'ё', 'е'), '[\pL\pM]+|\p{{Nd}}+')"


GAP_SEARCH_EVIDENCE = f"""
WITH {COVERAGE},
worded AS (
    SELECT *, list_filter([{_tokenise_sql("group2")}, {_tokenise_sql("group1")}, {_tokenise_sql("group0")}],
                          lambda words: len(words) > 0) AS levels,
        coalesce(array_to_string(levels[1], ' '), '') AS phrase,
        [''] || list_filter(flatten(levels[2:]), lambda w: NOT list_contains(levels[1], w)) AS wider
    FROM wanted
),
options AS (
    SELECT *, count(*) OVER (PARTITION BY phrase, qualifier) AS n_keys
    FROM (SELECT *, unnest(list_distinct(wider)) AS qualifier FROM worded)
),
phrased AS (
    SELECT {KEY}, frequency, phrase, qualifier, n_keys > 1 OR phrase = '' AS is_ambiguous
    FROM options SEMI JOIN missing USING ({KEY})
    QUALIFY row_number() OVER (
        PARTITION BY {KEY} ORDER BY n_keys, list_position(wider, qualifier)) = 1
),
searches AS (
    SELECT site, fetched_at, ' ' || array_to_string({_tokenise_sql("search_text")}, ' ') || ' ' AS words
    FROM page_snapshots
)
SELECT phrased.*, count(site) AS n_pages, count(DISTINCT site) AS n_sites,
    max(fetched_at) AS last_searched_at
FROM phrased
LEFT JOIN searches ON phrase <> '' AND contains(words, ' ' || phrase || ' ')
    AND (qualifier = '' OR contains(words, ' ' || qualifier || ' '))
GROUP BY ALL
"""
