-- Each base with the smallest base that a chain of handed-over trips leads to.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT
        nullif(upper(trim(dispatching_base_num, ' ')), '') AS one,
        nullif(upper(trim(originating_base_num, ' ')), '') AS other
    FROM trips
), links AS (
    SELECT unnest([one, other]) AS base_num, unnest([other, one]) AS partner FROM pairs
), reached (base_num, member) AS (
    SELECT base_num, base_num FROM links WHERE base_num IS NOT NULL
    UNION
    SELECT reached.base_num, partner
    FROM reached JOIN links ON links.base_num = member
    WHERE partner IS NOT NULL
)
SELECT base_num, min(member) AS network_id, count(*) AS network_size FROM reached GROUP BY ALL
