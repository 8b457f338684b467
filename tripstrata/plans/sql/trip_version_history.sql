-- Each unbroken stretch of editions in which a trip has the same values.
WITH published AS (
    SELECT * FROM trips UNION ALL BY NAME SELECT * FROM reissued_trips
), editions AS (
    SELECT *, row_number() OVER in_order AS edition, lead(issued_at) OVER in_order AS next_issue
    FROM (SELECT DISTINCT source_month, issued_at FROM published)
    WINDOW in_order AS (PARTITION BY source_month ORDER BY issued_at NULLS FIRST)
), numbered AS (
    SELECT *, dense_rank() OVER (
        ORDER BY source_month, dispatching_base_num, request_datetime, pickup_datetime, dropoff_datetime
    ) AS trip
    FROM published
), held AS (
    SELECT n.* EXCLUDE (record_id, issued_at), edition
    FROM numbered AS n JOIN editions AS e
        ON n.source_month = e.source_month AND n.issued_at IS NOT DISTINCT FROM e.issued_at
    QUALIFY row_number() OVER (PARTITION BY trip, edition ORDER BY record_id DESC) = 1
), variants AS (
    SELECT * EXCLUDE (edition), list(edition) AS held_in FROM held GROUP BY ALL
), stretches AS (
    SELECT
        * EXCLUDE (held_in),
        unnest(list_sort([e FOR e IN held_in IF NOT list_contains(held_in, e - 1)])) AS opening,
        unnest(list_sort([e FOR e IN held_in IF NOT list_contains(held_in, e + 1)])) AS closing
    FROM variants
)
SELECT
    s.source_month,
    (row_number() OVER in_order)::INT AS version_no,
    first.issued_at AS valid_from,
    last.next_issue AS valid_to,
    CASE
        WHEN lead(opening) OVER in_order = closing + 1 THEN 'corrected'
        WHEN last.next_issue IS NOT NULL THEN 'withdrawn'
    END AS ended_by,
    s.* EXCLUDE (source_month, trip, opening, closing)
FROM stretches AS s
JOIN editions AS first ON first.source_month = s.source_month AND first.edition = opening
JOIN editions AS last ON last.source_month = s.source_month AND last.edition = closing
WINDOW in_order AS (PARTITION BY trip ORDER BY opening)
