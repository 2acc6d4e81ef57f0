"""DuckDB reference SQL for the catalog entry queries."""

from shelfgap.columns import LABEL_COLUMNS
from shelfgap.plans.shared_sql import KEY, coalesce_to_empty

_NUMBERS = """list_filter(
    string_split(upper(regexp_replace(catalog_number, '[^A-Za-z0-9,]', '', 'g')), ','),
    lambda piece: piece <> '')"""

_NUMBERED = f"""
wanted AS (SELECT entry_id, unnest({_NUMBERS}) AS number FROM target_catalog),
offered AS (SELECT site, ad_id, seen_at, unnest({_NUMBERS}) AS number FROM enriched_ads)"""

VALIDATE_CATALOG = rf"""
WITH entries AS (SELECT entry_id, {coalesce_to_empty("title", *LABEL_COLUMNS)} FROM target_catalog),
checked AS (
    SELECT entry_id, min(entry_id) OVER (PARTITION BY title, {", ".join(LABEL_COLUMNS)}) AS first_id,
        unnest([
            if(regexp_full_match(title, ' *'), 'blank_title', NULL),
            if([{KEY}] = ['', '', ''], 'unclassified', NULL),
            if(group0 = '' AND group1 || group2 <> '' OR group1 = '' AND group2 <> '',
               'skipped_level', NULL),
            if(list_bool_or([regexp_matches(level, '^[ \xA0]|[ \xA0]$') FOR level IN [{KEY}]]),
               'padded_level', NULL),
            if(marka = '' AND model <> '', 'model_without_brand', NULL),
            'repeat'
        ]) AS rule_name
    FROM entries
)
SELECT entry_id, rule_name, if(rule_name = 'repeat', first_id, NULL) AS repeat_of
FROM checked WHERE rule_name <> 'repeat' OR rule_name = 'repeat' AND first_id < entry_id
"""

CATALOG_NUMBER_COVERAGE = f"""
WITH {_NUMBERED}
SELECT entry_id, count(DISTINCT (site, ad_id)) FILTER (site IS NOT NULL) AS n_ads,
    count(DISTINCT site) AS n_sites, max(seen_at) AS last_seen_at
FROM wanted LEFT JOIN offered USING (number) GROUP BY entry_id
"""

INTERCHANGEABLE_NUMBER_COVERAGE = f"""
WITH RECURSIVE {_NUMBERED},
lists AS (
    SELECT {_NUMBERS} AS numbers FROM target_catalog UNION SELECT {_NUMBERS} FROM enriched_ads
),
together AS (
    SELECT DISTINCT number, unnest(numbers) AS relative
    FROM (SELECT numbers, unnest(numbers) AS number FROM lists)
),
reachable AS (
    SELECT * FROM together
    UNION
    SELECT reachable.number, together.relative
    FROM reachable JOIN together ON reachable.relative = together.number
)
SELECT reachable.number AS part_number, min(relative) AS family,
    count(DISTINCT relative) AS family_size,
    CASE WHEN bool_or(offered.number = reachable.number) THEN 'directly'
         WHEN count(site) > 0 THEN 'by_family'
         ELSE 'no' END AS listed,
    count(DISTINCT (site, ad_id)) FILTER (site IS NOT NULL) AS n_ads
FROM reachable SEMI JOIN wanted USING (number) LEFT JOIN offered ON offered.number = relative
GROUP BY reachable.number
"""
